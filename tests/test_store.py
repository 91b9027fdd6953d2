"""Table publishing: commits are atomic and existing data files are never deleted."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from reelmarket import scratch
from reelmarket.sources import filesystem
from reelmarket.warehouse import store
from reelmarket.warehouse.formats import CSV, FileFormat
from reelmarket.warehouse.store import MissingTableError, VerificationError
from tests import datasets
from tests.support import assert_same_rows, to_tuples


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(0, 100, numPartitions=4).select(
        when(col("id") == 99, raise_error("power cut")).otherwise(col("id")).alias("id")
    )


def test_partial_write_is_not_published(spark, warehouse):
    with pytest.raises(Exception, match="power cut"):
        warehouse.replace("numbers", make_failing_df(spark))
    assert warehouse.tables() == []
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")


def test_failed_multi_table_replace_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace_together(
        {"a": lambda: spark.range(1), "b": lambda: spark.range(2)}
    )
    with pytest.raises(Exception, match="power cut"):
        warehouse.replace_together(
            {"a": lambda: spark.range(9), "b": lambda: make_failing_df(spark)}
        )
    assert [warehouse.read(name).count() for name in warehouse.tables()] == [1, 2]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    old_df = warehouse.replace("numbers", spark.range(5))
    old_dirs = warehouse.folders("numbers")
    new_df = warehouse.replace("numbers", old_df.filter("id > 2"))
    assert (old_df.count(), new_df.count()) == (5, 2)
    assert warehouse.superseded_folders("numbers") == old_dirs


def test_create_if_absent_skips_existing_table(spark, warehouse):
    warehouse.create_if_absent("numbers", lambda: spark.range(0))
    assert warehouse.create_if_absent("numbers", pytest.fail).count() == 0


def test_writes_are_idempotent_per_load_id(spark, warehouse):
    for load_id in ("first", "second", "first"):
        warehouse.create_empty("numbers", spark.range(0).schema)
        warehouse.append("numbers", spark.range(2), load_id)
    for _ in range(2):
        doubled_df = warehouse.read("numbers").withColumn("id", col("id") * 2)
        warehouse.revise("numbers", doubled_df, "third")
    assert_same_rows(warehouse.read("numbers"), [(0,), (0,), (2,), (2,)])


def test_compacted_table_still_ignores_replayed_batches(spark, warehouse):
    warehouse.create_empty("numbers", spark.range(0).schema)
    for batch_id in (0, 1, 1):
        warehouse.append(
            "numbers", spark.range(batch_id, batch_id + 1), "feed", batch_id
        )
        warehouse.compact("numbers")
    assert len(warehouse.folders("numbers")) == 1
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_rejects_operations_incompatible_with_table_partitioning(spark, warehouse):
    warehouse.replace("plain", spark.range(2))
    warehouse.replace("keyed", spark.range(2), col("id"))
    invalid_operations = [
        lambda: warehouse.replace_partitions("plain", spark.range(2), col("id")),
        lambda: warehouse.read("plain", ["0"]),
        lambda: warehouse.append("keyed", spark.range(2), "load"),
        lambda: warehouse.compact("keyed"),
    ]
    for operation in invalid_operations:
        with pytest.raises(ValueError, match="partitioned"):
            operation()


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(VerificationError, match="needs"):
        warehouse.append("numbers", spark.range(2).toDF("other"), "load")


def test_write_failing_verification_is_not_published(spark, warehouse):
    lossy_area = warehouse.area("lossy", FileFormat("csv", stores_types=False))
    with pytest.raises(VerificationError, match="Wrote 1 rows"):
        lossy_area.replace(
            "texts", spark.range(1).select(lit("two\nlines").alias("text"))
        )
    assert not lossy_area.exists("texts")


def test_partitions_are_overwritten_and_read_independently(spark, warehouse):
    keys = ["007", "7", "A+", "a b", "Z#", "é/%2F", "*", "..", ""]
    df = spark.createDataFrame(pa.table({"key": keys, "load": [1] * len(keys)}))
    warehouse.replace_partitions("keyed", df, col("key"))
    updates_df = df.filter("key = 'A+'").withColumn("load", col("load") + 1)
    expected = [(key, 2 if key == "A+" else 1) for key in keys]
    assert_same_rows(
        warehouse.replace_partitions("keyed", updates_df, col("key")), expected
    )
    assert [
        row for key in keys for row in to_tuples(warehouse.read("keyed", [key]))
    ] == expected


def test_sql_reads_latest_table_version(spark, warehouse):
    for row_count in (3, 4):
        warehouse.replace("numbers", spark.range(row_count))
        assert to_tuples(warehouse.sql("SELECT count(*) FROM numbers")) == [
            (row_count,)
        ]


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="Not a table name"):
        warehouse.replace("../outside", spark.range(1))


def test_csv_round_trip_preserves_values_except_empty_strings(spark, warehouse):
    rng = random.Random(2)
    # Fuzz with random strings of the characters that are special to a CSV parser.
    alphabet = 'a \t,"\\\r\n#\0é🎬\N{BOM}'
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(5_000)
    ]
    texts = [*datasets.EDGE_CASE_TEXTS, *random_texts]
    rows = [
        (
            text,
            rng.random() * 10 ** rng.randint(-300, 300),
            date(1, 2, 3),
            datasets.NOON,
            last_text,
        )
        for text, last_text in zip(texts, reversed(texts))
    ]
    columns = dict(
        zip(["first", "number", "day", "moment", "last"], map(list, zip(*rows)))
    )
    stored_df = warehouse.area("csv", CSV).replace(
        "texts", spark.createDataFrame(pa.table(columns))
    )
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_same_rows(stored_df, expected, tolerance=0)


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = scratch.create_scratch_dir(spark, "test")
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    assert Path(urlparse(scratch_dir).path).parent == Path(
        urlparse(checkpoint_dir).path
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_interrupted_multi_table_commit_keeps_previous_versions(
    spark, warehouse, monkeypatch, writes_before_stop
):
    def publish(row_count):
        warehouse.replace_together(
            dict.fromkeys(["dimension", "fact"], lambda: spark.range(row_count))
        )

    publish(1)
    writers = iter([filesystem.write_text] * writes_before_stop)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(filesystem, "write_text", lambda *args: next(writers)(*args))
        publish(2)
    assert [warehouse.read(name).count() for name in warehouse.tables()] == [1, 1]
    publish(3)
    assert [warehouse.read(name).count() for name in warehouse.tables()] == [3, 3]


def test_finds_latest_version_without_directory_listing(spark, warehouse, monkeypatch):
    for row_count in (1, 2):
        warehouse.replace("numbers", spark.range(row_count))
    table_dir = Path(urlparse(warehouse.root).path, "numbers")
    old_json, new_json = (
        (table_dir / f"version-{version}.json").read_text() for version in (1, 2)
    )
    for version in range(3, 3_001):
        (table_dir / f"version-{version}.json").write_text(
            new_json if version == 3_000 else old_json
        )
    monkeypatch.delattr(filesystem, "list_names")
    assert warehouse.read("numbers").count() == 2


@pytest.mark.parametrize("versions", [3, 3_000])
def test_repeated_version_lookup_has_constant_cost(warehouse, monkeypatch, versions):
    table_dir = Path(urlparse(warehouse.root).path, "numbers")
    table_dir.mkdir(parents=True)
    for version in range(1, versions + 1):
        (table_dir / f"version-{version}.json").touch()
    assert warehouse.version("numbers") == versions

    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    assert warehouse.version("numbers") == versions and exists_spy.call_count == 2


def test_reader_sees_commits_from_another_writer(spark, warehouse):
    writer = store.Warehouse(spark, warehouse.root)
    assert not warehouse.exists("numbers")
    for row_counts in ([1], [2, 3, 4]):
        for row_count in row_counts:
            writer.replace("numbers", spark.range(row_count))
        assert warehouse.read("numbers").count() == row_counts[-1]


def test_appends_trigger_tiered_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 2)
    warehouse.create_empty("numbers", spark.range(0).schema)
    for batch_id in [0, 1, 2, 3, 3, 4]:
        warehouse.append(
            "numbers", spark.range(batch_id, batch_id + 1), "stream", batch_id
        )
    assert len(warehouse.folders("numbers")) == 2
    assert sorted(row.id for row in warehouse.read("numbers").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_stream_setting_persists_after_restart_on_another_cluster(spark, warehouse):
    assert warehouse.fixed_setting("pairs", "day_splits", 8) == 8
    assert (
        store.Warehouse(spark, warehouse.root).fixed_setting(
            "pairs", "day_splits", 4_000
        )
        == 8
    )
