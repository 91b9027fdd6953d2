"""Queries that run each operator with production parameters on the corpus in a data directory.

The directory holds ``documents``, ``embeddings``, ``labels`` and ``benchmark`` as
``<name>.parquet``. Reports contain digests instead of texts, so two runs are cheap to compare.
Queries that train a model hold out a fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from reelmarket.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    pii,
    simhash,
    substring_dedup,
    toxicity,
)

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of the corpus."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual labels, excluding the 20% holdout fold."""
    return read(spark, data_dir, "labels").filter(~_in_fold(0, of=5))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity of at least 0.93."""
    return embedding_dedup.find_near_duplicates(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and report each document's result."""
    deduped = line_dedup.find_repeated_lines(
        read(spark, data_dir, "documents"), window_lines=3
    )
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document."""

    def format_spans(column: str) -> Column:
        entries = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span.kind == kind)).cast("long")

    docs = read(spark, data_dir, "documents")
    return pii.find_personal_data(docs, pii.fit(pii.weak_examples(docs))).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of 3-word shingles are within Hamming distance 2."""
    docs = read(spark, data_dir, "documents")
    clusters = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = language_model.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in 10-grams shared with benchmark items."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_names = sort_array(col("items").cast("array<string>"))
    return decontamination.contamination_report(
        docs, benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join(item_names, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources with the corpus size as the budget and at most three epochs each."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with filters trained on two thirds of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language_id.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using 80% of the manual labels for training."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and report each document's result."""
    deduped = substring_dedup.find_repeated_passages(
        read(spark, data_dir, "documents"), min_words=50
    )
    normalized = regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    digest = sha2(trim(normalized), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
