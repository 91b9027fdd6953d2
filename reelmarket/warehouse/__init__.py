"""Publish, build, update, audit and export warehouse tables."""
