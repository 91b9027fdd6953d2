"""Readers for raw tables, directories of CSV files and ZIP archives."""
