"""Warehouse transformations. Each takes DataFrames and returns one, independent of storage paths."""
