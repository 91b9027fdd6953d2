"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- A null text has no words or lines. Texts are never truncated.
- Reports have one row per input row, so an empty input produces an empty report.
- Rows with the same ID and text get the same result. Each operator documents its null ID handling.

Intermediate results are materialized in the session's shared directory, so operators trigger Spark
jobs and losing an executor reruns at most one step. No other library code imports this package.
"""
