"""Data quality checks for delivered CSV files. ``records`` come from ``sources.csv_records``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    count,
    count_if,
    every,
    inline,
    isnotnull,
    isnull,
    size,
    when,
)

from reelmarket.functions.csv_text import unquote
from reelmarket.sources import layouts
from reelmarket.sources.csv_records import FILE_KEYS

# Strings treated as missing values during type inference.
NULL_MARKERS = ("", "NaN", "NA", "n/a", "null")

_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def audit_records(records: DataFrame, layout: layouts.Layout) -> DataFrame:
    """Aggregate each file to one row of counts, plus one row per malformed record.

    A record is malformed if it has too many fields or an invalid date. The file summary and the
    malformed record report both derive from this result, so the files are parsed only once.
    """
    has_invalid_date = layouts.is_data() & isnull(
        layouts.to_column_name(layout.date_heading)
    )
    reason = when(layouts.is_long(), "long_record").when(has_invalid_date, "bad_date")
    is_malformed = isnotnull("reason")
    return (
        layout.parse(records, layout.date_heading)
        .withColumn("reason", reason)
        .groupBy(
            *FILE_KEYS,
            size("header").alias("header_fields"),
            layout.accepts_header().alias("header_ok"),
            "reason",
            when(is_malformed, col("record_no")).alias("record_no"),
            when(is_malformed, array_join("fields", ",")).alias("record"),
        )
        .agg(
            count_if(~layouts.is_header()).alias("records"),
            count_if(layouts.is_short()).alias("short_records"),
        )
    )


def summarize_file_audit(audit_df: DataFrame) -> DataFrame:
    """Return each file's header status and record counts by error type."""
    source = col("origin").alias("source")
    return audit_df.groupBy(source, "file_path", "header_fields", "header_ok").agg(
        F.sum("records").alias("records"),
        F.sum("short_records").alias("short_records"),
        count_if(col("reason") == "long_record").alias("long_records"),
        count_if(col("reason") == "bad_date").alias("bad_dates"),
    )


def faulty_records(audit_df: DataFrame) -> DataFrame:
    """Return the raw text of each malformed record, with its file, record number and reason."""
    return audit_df.dropna(subset="reason").select(
        *FILE_KEYS, "record_no", "reason", "record"
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer each file's column types from all its values, and count the files per type.

    A column is ``bigint`` if all values are integers and none is missing, ``double`` if all
    non-missing values are numeric, and ``string`` otherwise.
    """
    cells = records.filter(layouts.is_data()).select(
        *FILE_KEYS, inline(arrays_zip("header", "fields")).alias("column_name", "text")
    )
    cells = cells.withColumn("text", unquote(col("text")))
    text = col("text")
    is_missing = text.isNull() | text.isin(*NULL_MARKERS)
    all_integers = every(~is_missing & text.rlike(rf"\A{_INTEGER_PATTERN}\z"))
    all_numeric = every(is_missing | text.rlike(rf"\A{_DECIMAL_PATTERN}\z"))
    inferred_type = (
        when(all_integers, "bigint").when(all_numeric, "double").otherwise("string")
    )
    column_types_df = cells.groupBy(*FILE_KEYS, "column_name").agg(
        inferred_type.alias("inferred_type"), count_if(is_missing).alias("missing")
    )
    return column_types_df.groupBy(
        col("origin").alias("source"), "column_name", "inferred_type"
    ).agg(count("*").alias("file_count"), F.sum("missing").alias("missing_values"))
