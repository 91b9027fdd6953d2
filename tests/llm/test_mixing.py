"""Tests for source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from reelmarket.llm import mixing
from reelmarket.llm.tasks import store
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, get_final_plan, to_tuples


def weights(spark, weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, [(1, "x", source) for source in (None, "a", "é", "B", "a", "")], "source"
    )
    expected = [("", 5.0), ("B", 2.0), ("a", 1.0), ("é", 5.0), (None, 2.0)]
    assert_same_rows(mixing.cyclic_weights(docs, (5, 2, 1)), expected)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, rng, no_broadcast):
    sources = ["tiny"] * 2 + ["small"] * 22 + ["large"] * 146 + [None] * 30
    docs = table(
        spark,
        [
            (doc_id, generate_text(rng, 10), source)
            for doc_id, source in enumerate(sources)
        ],
        "source",
    )
    source_weights = weights(
        spark, {"tiny": 5.0, "small": 2.0, "large": 1.0, None: 1.0}
    )
    plan = mixing.plan_mix(docs, source_weights)
    # Of the 2,000-word budget, "tiny" is capped at 60. "small" then gets 970, capped at 660.
    summary = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    expected = [
        ("tiny", 20, 60.0, 60, 3, 3),
        ("small", 220, 660.0, 660, 3, 3),
        ("large", 1460, 640.0, 640, 0, 1),
        (None, 300, 640.0, 640, 2, 3),
    ]
    assert_same_rows(summary, expected)


def test_meets_targets_regardless_of_partitioning(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(900)),
    ]
    docs = table(
        spark,
        [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)],
        "source",
    )
    source_weights = weights(spark, {"a": 5.0, "b": 2.0, "c": 1.0})
    plan = mixing.plan_mix(docs, source_weights)
    assert not any(
        keyword in get_final_plan(plan)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assert_same_rows(
        mixing.plan_mix(docs.repartition(7), source_weights), to_tuples(plan)
    )

    plan_pdf = plan.toPandas().sort_values("doc_id")
    assert plan_pdf["size"].tolist() == [len(brute_force.words(text)) for text in texts]
    for _, group in plan_pdf.groupby("source"):
        assert (
            abs(group["taken"].sum() - group["target"].max()) <= group["size"].max() / 2
        )


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("word").alias("text"), lit("a").alias("source")
    )
    quality = lit([1.0, 3.0, None, float("nan")])[(col("doc_id") % 4).cast("int")]
    # A sampling-key cutoff of ln 2 selects half of the weight-1 documents and 7/8 of weight-3 ones.
    mix = mixing.mix_sources(
        docs, weights(spark, {"a": 1.0}), (1 / 2 + 7 / 8) / 4, quality=quality
    )
    sampled_counts = Counter(row[0] % 4 for row in to_tuples(mix))
    assert sampled_counts.total() == 6875
    sampling_rates = [sampled_counts[group] / 5000 for group in range(4)]
    assert sampling_rates == pytest.approx([1 / 2, 7 / 8, 0, 0], abs=0.02)


def test_upsampling_repeats_full_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "b", None),
        (2, None, None),
        (1, "a", "unweighted"),
    ]
    docs = table(spark, rows, "source").withColumn("epoch", lit("replaced"))
    mix = mixing.mix_sources(docs, weights(spark, {None: 1.0}), share=1.5)
    assert mix.columns == docs.columns
    expected = [(*row, epoch) for row in rows[:3] for epoch in (1, 2)]
    assert_same_rows(mix.select("doc_id", "text", "source", "epoch"), expected)


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["quotas broadcast", "quotas joined"]
)
def test_mix_matches_plan_and_shuffles_only_without_broadcast(
    spark, rng, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(300)),
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    tags = create_map(lit("from"), "source")
    docs = store(table(spark, rows, "source").withColumn("tags", tags))
    source_weights = weights(spark, {"a": 5.0, "b": 2.0, None: 1.0})

    mix = mixing.mix_sources(docs, source_weights)
    assert mix.dtypes == [*docs.dtypes, ("epoch", "int")]
    assert ("Exchange hashpartitioning" in get_final_plan(mix)) == (threshold == "-1")
    planned_copies = (
        mixing.plan_mix(docs, source_weights)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    assert_same_rows(mix.groupBy("doc_id").count(), to_tuples(planned_copies))


def test_empty_input(spark):
    docs = table(spark, [], "source")
    source_weights = mixing.cyclic_weights(docs, (5, 2, 1))
    assert (
        to_tuples(mixing.plan_mix(docs, source_weights))
        == to_tuples(mixing.mix_sources(docs, source_weights))
        == []
    )
