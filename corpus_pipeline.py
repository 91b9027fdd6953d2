"""Five-stage pipeline from raw documents to a training mix; each stage reads a persisted table.

Each stage takes the session, the previous stage's output and the data directory, from which it may
read ``labels`` or ``benchmark``. All stages except the last preserve the input columns, including
extra ones. Empty input produces empty output. Null and blank texts pass through the first two
stages, count as duplicates of each other in the third, and contribute nothing to the mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelmarket.llm import decontamination, line_dedup, mixing, simhash, toxicity
from reelmarket.llm.queries import SOURCE_WEIGHTS, read, training_labels
from reelmarket.llm.tasks import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Duplicate rows get the same result."""
    return toxicity.drop_toxic(docs, training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of three-line windows, drop emptied documents and recompute ``n_chars``."""
    deduplicated = line_dedup.remove_repeated_lines(docs, window_lines=3)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per ``epoch`` it is sampled in; null counts as its own source."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
