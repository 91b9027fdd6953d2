"""End-to-end tests for the report queries and the corpus pipeline."""

import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from reelmarket.llm import definitions, queries
from reelmarket.llm.tasks import store
from tests.llm import brute_force
from tests.llm.corpora import generate_text, table
from tests.support import assert_same_rows, assert_same_table, to_tuples


@pytest.fixture(scope="module")
def documents(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.fixture(scope="module")
def pairs(documents):
    return list(zip(documents.doc_id, documents.text))


def hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_lines, definitions.REPEATED_LINES),
        (queries.repeated_passages, definitions.REPEATED_PASSAGES),
    ],
    ids=["lines", "passages"],
)
def test_report_matches_sql_definition(spark, medium_dir, documents, query, statement):
    connection = duckdb.connect().register("documents", documents)
    assert_same_table(query(spark, medium_dir), pa.table(connection.sql(statement)))


def test_embedding_duplicates(spark, medium_dir):
    embeddings = pd.read_parquet(f"{medium_dir}/embeddings.parquet")[
        ["vec_id", "embedding", "label"]
    ]
    expected = brute_force.cluster_by_cosine(embeddings.values.tolist(), 0.93)
    assert_same_rows(queries.embedding_duplicates(spark, medium_dir), expected)


def test_simhash_duplicates(spark, medium_dir, documents):
    fingerprints = [brute_force.compute_simhash(text) for text in documents.text]
    cluster_ids = brute_force.cluster_by_hamming(documents.doc_id, fingerprints, 2)
    expected = zip(
        documents.doc_id, (f"{value:016x}" for value in fingerprints), cluster_ids
    )
    assert_same_rows(
        queries.simhash_duplicates(spark, medium_dir).drop("kept"), expected
    )


def test_pii_report(spark, medium_dir, pairs):
    report = {
        row.doc_id: row for row in queries.pii_report(spark, medium_dir).collect()
    }
    for doc_id, text in pairs:
        spans, row = brute_force.find_strict_pii(text), report[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert [*row[1:6]] == [*counts, brute_force.sha256(",".join(serialized_spans))]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert (
        sum(bool(row.spans) and not any(row[1:5]) for row in report.values())
        <= len(pairs) / 200
    )


def test_text_probabilities(spark, medium_dir, pairs):
    train_texts = [text for doc_id, text in pairs if hash_bucket(doc_id, 10)]
    total_tokens = sum(len(brute_force.words(text)) + 1 for text in train_texts)
    expected = [
        (doc_id, not hash_bucket(doc_id, 10), n_tokens, n_known, total_tokens, score)
        for doc_id, n_tokens, n_known, score in brute_force.unigram_scores(
            train_texts, pairs
        )
    ]
    scores_df = store(queries.text_probabilities(spark, medium_dir))
    assert_same_rows(scores_df.drop("score"), expected)
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert scores_df.where("held_out").agg(gain_per_token).first()[0] > 0.2


def test_benchmark_overlap(spark, medium_dir, pairs):
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet")[
        ["item_id", "text"]
    ].values.tolist()
    expected = [
        (
            doc_id,
            n_words,
            n_hits,
            len(ids),
            brute_force.sha256(",".join(sorted(map(str, ids)))),
            n_hits > 0,
        )
        for doc_id, n_words, n_hits, ids in brute_force.find_contamination(
            pairs, items, 10
        )
    ]
    assert_same_rows(
        queries.benchmark_overlap(spark, medium_dir).drop("n_near_items"), expected
    )


def test_source_mix(spark, medium_dir, documents):
    mix_df = queries.source_mix(spark, medium_dir).toPandas().merge(documents)
    assert len(mix_df) == len(documents) and (mix_df.taken <= 3 * mix_df["size"]).all()
    sources = mix_df.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(mix_df["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_language_identification(spark, medium_dir, documents):
    predictions = queries.languages(spark, medium_dir).toPandas().merge(documents)
    assert predictions.held_out.tolist() == [
        hash_bucket(doc_id, 3) == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_toxicity_scores(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert scores_df.held_out.tolist() == [
        hash_bucket(doc_id, 5) == 0 for doc_id in scores_df.doc_id
    ]
    eval_df = scores_df[scores_df.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    true_positives = (eval_df.predicted & eval_df.toxic).sum()
    assert 2 * true_positives / (eval_df.predicted.sum() + eval_df.toxic.sum()) > 0.85


def test_each_stage_drops_only_expected_documents(spark, rng, tmp_path):
    lines = "\n".join(generate_text(rng, 6) for _ in range(3))
    post = generate_text(rng, 90)
    question = generate_text(rng, 14)
    texts = {doc_id: generate_text(rng, 40) for doc_id in range(100)}
    texts |= {
        100: f"{lines}\nfirst",
        101: f"{lines}\nsecond",
        102: lines,
        103: post,
        104: post.upper(),
    }
    texts |= {
        105: f"{generate_text(rng, 30_000)} {question}",
        106: None,
        107: "",
        None: generate_text(rng, 9),
    }
    # The toxic text is synthetic test data.
    texts |= {
        doc_id: f"{generate_text(rng, 30)} you stupid idiot, you moron"
        for doc_id in range(200, 215)
    }
    rows = [
        (doc_id, text, rng.choice(["a", "b", None])) for doc_id, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[0]], "source").withColumn(
        "n_chars", length("text")
    )
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    *filters, (_, mix) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        filters, [range(200, 215), [102], [104, 107], [105]], strict=True
    ):
        docs = store(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert {
            row.doc_id for row in docs.collect()
        } == remaining_ids and docs.dtypes == expected_dtypes
    assert docs.count() == len(remaining_ids)
    assert to_tuples(docs.where("doc_id = 101").select("text", "n_chars")) == [
        ("second", 6)
    ]
    epochs = dict(
        to_tuples(mix(spark, docs, str(tmp_path)).groupBy("source").agg(F.max("epoch")))
    )
    assert epochs["a"] > 1 and epochs[None] == 1


def test_pipeline_handles_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
