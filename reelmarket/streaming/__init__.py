"""Structured Streaming pipelines that update tables incrementally.

Each pipeline takes streams and returns a writer, so the caller chooses the source and the trigger.
No pipeline sets a watermark, because price lines can arrive months late and must not be dropped.
"""
