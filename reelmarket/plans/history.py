"""Slowly changing dimension (SCD) Type 2 history, built without a per-key window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from reelmarket.operators.joins import lookup_join
from reelmarket.operators.numbering import number_rows
from reelmarket.scratch import materialize, materialize_and_measure


def build_scd2_history(
    records: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one version per change in a key's ``tracked_columns``, with its validity interval.

    Records are ordered by ``from_update_id``, nulls first, and ``valid_from`` is their arrival
    time. Adjacent records are matched by a self-join on a global row number, which avoids skew
    even when a hot key holds a third of all updates.
    """
    with_sort_keys = records.withColumns(
        {
            "is_update": isnotnull("from_update_id"),
            "turn": coalesce("from_update_id", lit(0)),
        }
    )
    numbered = _with_row_number(with_sort_keys, [key, "is_update", "turn"], "place")
    state = struct(key, *tracked_columns)
    previous = numbered.select(
        (col("place") + 1).alias("place"), state.alias("previous")
    )
    changed = numbered.join(previous, "place", "left").filter(
        ~state.eqNullSafe(col("previous"))
    )

    changes = _with_row_number(changed.drop("previous"), ["place"], "change")
    first_changes = materialize(
        changes.groupBy(key).agg(F.min("change").alias("first_change"))
    )
    next_changes = changes.select(
        key,
        (col("change") - 1).alias("change"),
        col("from_update_id").alias("to_update_id"),
        col("valid_from").alias("valid_to"),
    )
    history = lookup_join(changes, first_changes, key).join(
        next_changes, [key, "change"], "left"
    )
    version = (col("change") - col("first_change") + 1).cast("int")
    return history.withColumns(
        {"version": version, "is_current": isnull("to_update_id")}
    )


def _with_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    df, row_count = materialize_and_measure(df, count("*"))
    return materialize(number_rows(df, order_by, name, row_count))
