"""Reference implementations of reports in plain DuckDB SQL, not intended to scale."""

from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"

REPEATED_LINES = (_FOLDER / "repeated_lines.sql").read_text(encoding="utf-8")
REPEATED_PASSAGES = (_FOLDER / "repeated_passages.sql").read_text(encoding="utf-8")
