"""Parse RFC 4180 CSV text into records and fields.

Spark's CSV reader applies one schema to all files by position and cannot distinguish missing
fields from empty ones. Ingestion needs each file's own header and exact field counts, so files
are parsed with regular expressions, which keeps the work in the JVM. Every quantifier is
possessive, so matching takes linear time and constant stack space for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from reelmarket.functions.columns import ColumnOrName, as_column

_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = _QUOTED + r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"(?:\A\uFEFF)?+(?!\r?\n|\r?\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(text: ColumnOrName) -> Column:
    """Split a file into records, dropping line endings, blank lines and the byte order mark."""
    text = as_column(text)
    regex_records = regexp_extract_all(text, lit(_RECORD), 1)
    plain_lines = array_remove(split(text, "\n"), "")
    needs_regex = text.contains('"') | text.contains("\r") | text.startswith("\N{BOM}")
    return when(needs_regex, regex_records).otherwise(plain_lines)


def first_record(text: ColumnOrName) -> Column:
    """Return the first record of a file without parsing the rest, or null if there is none."""
    return nullif(regexp_extract(text, _RECORD, 1), lit(""))


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes.

    Unquoting every field would require a lambda, which Spark's code generation does not support,
    so callers apply ``unquote`` to only the fields they use.
    """
    record = as_column(record)
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_QUOTED}[^,]*+)"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, without trimming whitespace."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
