"""Reproducible statistical models of prices, releases and the catalogue."""
