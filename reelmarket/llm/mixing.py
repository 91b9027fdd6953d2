"""Mix sources to target weights by Efraimidis-Spirakis sampling, using only DataFrame functions.

A source whose target exceeds its word count is repeated in full epochs. Its remaining budget is
sampled without replacement: each document gets an exponential random key divided by its quality,
and documents are selected in key order until their cumulative size fills that budget.

To avoid sorting a whole source in one task, its keys are bucketed by range. A running sum over the
bucket totals finds the bucket where the budget runs out, and only that bucket needs a running sum
per document. For a source with n documents, both windows cover about sqrt(n) rows.

The result is a *quota* per source: its epoch count and cutoff key. Documents are compared with the
quota map-side, so no text is shuffled as long as the quotas can be broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelmarket.functions.columns import with_pushdown_barrier
from reelmarket.llm.documents import document_key
from reelmarket.llm.tasks import store, uniform
from reelmarket.operators.joins import lookup_join
from reelmarket.operators.numbering import with_dense_id

# Minimum sampling weight, also used when a document's quality is null or not finite.
MIN_QUALITY = 1e-6

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs(doc_id, text, source)`` appears in the mix.

    A ``share`` of the total word count is allocated to the sources by ``weights(source, weight)``.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight. ``quality`` is a deterministic expression over ``docs`` and defaults to the text's
    lexical diversity.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (words across all copies). Documents are never split, so a source misses its target by
    at most half a document. The result depends on ``seed``, not on partitioning or row order.

    A null source is its own group, and sources without a positive weight are not sampled. Null and
    blank texts have size 0 and no copies. IDs may be null. Duplicate rows all count toward the
    totals and are selected or skipped together.
    """
    keyed_docs = store(_with_sampling_keys(docs, quality, seed).drop("row"))
    return _with_copies(
        keyed_docs, _compute_quotas(keyed_docs, weights, share, max_epochs)
    ).select(
        "key.doc_id",
        "origin.source",
        *("size", "source_size", "target", "copies"),
        (col("size") * col("copies")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the documents ``plan_mix`` selects, one row per copy, with a 1-based ``epoch``.

    An existing ``epoch`` column in ``docs`` is replaced.
    """
    keyed_docs = _with_sampling_keys(docs, quality, seed)
    quotas = _compute_quotas(store(keyed_docs.drop("row")), weights, share, max_epochs)
    sampled = _with_copies(keyed_docs, quotas).filter(col("copies") > 0)
    epoch = explode(sequence(lit(1), "copies")).alias("epoch")
    return sampled.withColumn("row", col("row").dropFields("epoch")).select(
        "row.*", epoch
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = with_dense_id(store(docs.select("source").distinct()), "source", "rank")
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(value) for value in cycle])[index].alias("weight")
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source")).alias("origin")


def _compute_quotas(
    keyed_docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's budget and ``cutoff`` from the full, materialized ``keyed_docs``."""
    if share < 0 or max_epochs < 1:
        raise ValueError("The share cannot be negative, and one epoch must be allowed.")
    budgets = store(_compute_budgets(keyed_docs, weights, share, max_epochs))
    bucketed = lookup_join(keyed_docs, budgets, "origin").select(
        "*", _sampling_key_bucket()
    )
    return store(budgets.join(_compute_cutoffs(bucketed), "origin", "left"))


def _sampling_key_bucket() -> Column:
    """Return the bucket index of a document's sampling key within its source.

    The log of an exponential variable has a density of at most 1/e regardless of scale, so the
    buckets stay small for any quality distribution.
    """
    return floor(col("log_key") * sqrt("documents")).alias("slice")


def _with_copies(keyed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Join each row to its source's quota and add its number of ``copies``."""
    is_sampled = struct(_sampling_key_bucket(), "log_key") <= col("cutoff")
    copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    return lookup_join(keyed_docs, quotas, "origin").withColumn(
        "copies", when(col("size") > 0, copies).otherwise(0).cast("int")
    )


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Return each ``row`` with ``key``, ``origin``, ``size`` and the log of its sampling key."""
    words = regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0)
    quality_cols = [] if quality is None else [quality.cast("double").alias("quality")]
    row = struct("*").alias("row")
    tokenized = docs.select(
        row,
        document_key(),
        _null_safe_source_key(),
        *quality_cols,
        with_pushdown_barrier(words=words),
    )
    weight = _lexical_diversity(col("words")) if quality is None else col("quality")
    clamped_weight = greatest(
        when(col("weight") < math.inf, col("weight")), lit(MIN_QUALITY)
    )
    log_key = log(-log(uniform(lit(seed), "key"))) - log(clamped_weight)
    weighted = tokenized.withColumns(
        {"size": F.size("words").cast("long"), "weight": weight}
    )
    return weighted.select("row", "key", "origin", "size", log_key.alias("log_key"))


def _lexical_diversity(words: Column) -> Column:
    """Score a text from 0 to 1 by Herdan's type-token ratio, which is nearly length-independent.

    Prose scores above 0.8, so the ratio is raised to a power to better separate repetitive texts.
    """
    return try_divide(log1p(F.size(array_distinct(words))), log1p(F.size(words))) ** 4


def _compute_budgets(
    keyed_docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``target``, split into full ``epochs`` and leftover words (``rest``)."""
    source_sizes = keyed_docs.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weight = col("weight")
    size = col("source_size")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
        F.max(weight.cast("double")).alias("weight")
    )
    sources = store(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )

    cap = size * max_epochs
    target = least(cap.cast("double"), weight * _words_per_weight(sources, cap, share))
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Compute words per unit of weight by water-filling, redistributing capped sources' excess."""
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * rate)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return rate
        rate = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _compute_cutoffs(bucketed: DataFrame) -> DataFrame:
    """Return the ``cutoff`` (last sampled bucket and key) of each source with a partial epoch."""

    def sum_preceding_words(order_col: str) -> Column:
        window = Window.partitionBy("origin").orderBy(order_col)
        return F.sum("size").over(window) - col("size")

    size = col("size")
    remainder = col("rest")
    preceding = col("before")
    bucket_sizes = bucketed.groupBy("origin", "slice", "rest").agg(
        F.sum("size").alias("size")
    )
    cutoff_buckets = store(
        bucket_sizes.withColumn("before", sum_preceding_words("slice"))
        .filter((preceding < remainder) & (remainder <= preceding + size))
        .select(
            "origin",
            col("slice").alias("last_slice"),
            (remainder - preceding).alias("room"),
        )
    )
    candidate_keys = (
        lookup_join(
            bucketed.select("origin", "slice", "log_key", "size"),
            cutoff_buckets,
            "origin",
        )
        .filter(col("slice") == col("last_slice"))
        .groupBy("origin", "slice", "room", "log_key")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", sum_preceding_words("log_key") + size / 2 <= col("room"))
    )
    cutoff_key = F.max(when(col("fits"), col("log_key")).otherwise(-math.inf))
    return candidate_keys.groupBy("origin").agg(
        struct(F.max("slice").alias("slice"), cutoff_key.alias("log_key")).alias(
            "cutoff"
        )
    )
