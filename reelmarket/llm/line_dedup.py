"""Deduplicate spans of lines across the corpus, such as boilerplate and quoted posts.

Every sliding window of consecutive lines is hashed to 128 bits. A partial aggregate finds the first
occurrence of each duplicate window, and a salted join flags the later ones, which avoids skew even
if a third of all documents share a window. Only hashes are shuffled until the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelmarket.functions.columns import with_pushdown_barrier
from reelmarket.llm.documents import join_sparse_results, select_key_and_text
from reelmarket.llm.tasks import store
from reelmarket.operators.joins import lookup_join


def find_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed``.

    Lines are split on line feeds and compared exactly. A line is removed if it is in a window that
    occurred earlier, either in a document with a smaller id or in the same document. Windows are
    computed on the original text. ``removed`` lists the merged, zero-based line ranges, from
    ``start`` (inclusive) to ``end`` (exclusive).

    All-blank windows are ignored. A text with fewer lines than a window is unchanged; a null text
    stays null and has no lines. Null ids sort last, and different texts with the same id are
    ordered by hash. Identical rows count as one document and are not deduplicated against each other.
    """
    return _remove_duplicate_windows(
        docs.select("doc_id", "text"), window_lines
    ).select("key.doc_id", "text", "n_lines", "n_removed", "removed")


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate texts as in ``find_repeated_lines`` and drop documents that become blank."""
    deduped = _remove_duplicate_windows(docs, window_lines)
    retained_docs = deduped.filter((col("n_removed") == 0) | _has_content(col("text")))
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return ``key``, ``start`` and the ``window`` hash for each non-blank window."""

    def hash_window(start: Column) -> Column:
        lines = [col("lines")[start + offset] for offset in range(window_lines)]
        hash_parts = [
            xxhash64(lit(part), *lines).alias(part) for part in ("high", "low")
        ]
        return when(exists(array(*lines), _has_content), struct(*hash_parts))

    doc_lines = select_key_and_text(docs).select(
        "key", with_pushdown_barrier(lines=split("text", "\n"))
    )
    windows = transform(sequence(lit(0), size("lines") - window_lines), hash_window)
    return (
        doc_lines.filter(size("lines") >= window_lines)
        .select("key", posexplode(windows).alias("start", "window"))
        .filter(col("window").isNotNull())
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the sorted ``starts`` of the duplicate windows for each affected ``key``."""
    windows = store(_hash_line_windows(docs, window_lines))
    position = struct("key", "start")
    first_occurrences = windows.groupBy("window").agg(
        F.min(position).alias("first"), count("*").alias("seen")
    )
    repeated_windows = store(first_occurrences.filter(col("seen") > 1).drop("seen"))
    duplicates = lookup_join(windows, repeated_windows, "window").filter(
        position != col("first")
    )
    return store(
        duplicates.groupBy("key").agg(sort_array(collect_set("start")).alias("starts"))
    )


def _merge_windows(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges. ``starts`` must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(right - left > window_lines, lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _remove_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    unaffected_docs, candidate_docs = join_sparse_results(
        docs, _find_duplicate_windows(docs, window_lines)
    )
    joined = candidate_docs.unionByName(unaffected_docs, allowMissingColumns=True)
    removed_ranges = coalesce(_merge_windows(col("starts"), window_lines), array())
    doc_lines = joined.select(
        "key",
        "row",
        with_pushdown_barrier(lines=split("row.text", "\n"), removed=removed_ranges),
    )
    removed_indices = flatten(
        transform("removed", lambda span: sequence(span.start, span.end - 1))
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), removed_indices
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return doc_lines.select(
        "key",
        "row",
        "removed",
        with_pushdown_barrier(
            text=when(size("removed") > 0, deduped_text).otherwise(col("row.text")),
            n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
            n_removed=size(removed_indices).cast("long"),
        ),
    )
