"""Test reading folders, large files and archives. The corrupt files are synthetic."""

import csv
import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, rank, transform

from reelmarket.functions.csv_text import unquote
from reelmarket.plans import deliveries
from reelmarket.scratch import materialize
from reelmarket.sources import archives, quoting
from reelmarket.sources.byte_ranges import read_blocks
from reelmarket.sources.csv_records import read_records
from reelmarket.sources.files import land_files, list_files
from reelmarket.sources.tables import MissingColumnsError, read_table
from tests import brute_force, datasets
from tests.support import assert_same_rows, to_tuples


def reindex_records(records_df):
    """Replace record numbers with a zero-based index per file; the header must already be 0."""
    index = rank().over(Window.partitionBy("file_path").orderBy("record_no")) - 1
    fields = transform("fields", unquote)
    return records_df.select(
        "file_path", index, col("record_no") == 0, "header", fields
    )


def expected_records(files) -> list[tuple]:
    return [
        (path, index, index == 0, header, fields)
        for path, text in files
        for header, records in [brute_force.split(text)]
        for index, fields in enumerate([header, *records])
    ]


def extract_archives(spark, folder, **size_options):
    blocks_df = materialize(archives.extract_blocks(spark, str(folder), **size_options))
    corrupt_df = archives.find_corrupt_archives(blocks_df)
    return archives.drop_corrupt_archive_blocks(blocks_df, corrupt_df), corrupt_df


def test_read_table_raises_on_missing_required_columns(spark, tmp_path):
    spark.range(1).toDF("row_id").write.parquet(str(tmp_path / "movie_rows.parquet"))
    with pytest.raises(MissingColumnsError, match="genre"):
        read_table(spark, str(tmp_path), "movie_rows", ["genre"])


def test_land_files_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../out.csv",
        "/root.csv",
        "a//b.csv",
        "_hidden/.x.csv",
        "50%:+ #é.csv",
        "%2E.csv",
    ]
    paths += ["[a]*{b}?.csv", "back\\slash.csv", "two\nlines.csv", "key=value/a.csv"]
    files_df = spark.createDataFrame(
        pa.table({"file_path": paths, "content": ["h\n"] * len(paths)})
    )
    landing_dir = land_files(files_df, str(tmp_path / "in box"))
    assert [entry.name for entry in tmp_path.iterdir()] == ["in box"]
    assert_same_rows(read_records(spark, landing_dir).select("file_path"), zip(paths))
    with pytest.raises(FileExistsError):
        land_files(files_df, landing_dir)


@pytest.mark.parametrize(
    ("name", "block_bytes"), [("movie_files", 701), ("price_files", 23)]
)
def test_splitting_files_into_blocks_preserves_records(
    spark, awkward_dir, tmp_path, name, block_bytes
):
    landing_dir = land_files(read_table(spark, awkward_dir, name), str(tmp_path))
    records_df = read_records(spark, landing_dir, block_bytes=block_bytes)
    expected = expected_records(brute_force.read_csv_files(awkward_dir, name))
    assert_same_rows(reindex_records(records_df), expected)


@pytest.mark.parametrize("block_bytes", [1, 1_000])
def test_byte_order_mark_is_stripped_from_header(spark, tmp_path, block_bytes):
    (tmp_path / "a.csv").write_text("Date\n1\n", encoding="utf-8-sig")
    records_df = read_records(spark, str(tmp_path), block_bytes=block_bytes)
    assert to_tuples(records_df.select("header")) == [(["Date"],)] * 2


def test_ticker_files_outside_allowlist_are_never_opened(spark, tmp_path):
    (tmp_path / "stocks").mkdir()
    for symbol in ("A+", "B"):
        (tmp_path / "stocks" / f"{symbol}.csv").write_text("Close\n1\n")
    allowlist_df = spark.createDataFrame(pa.table({"symbol": ["A+", "no file"]}))
    records_df = read_records(
        spark, str(tmp_path), deliveries.select_ticker_files(allowlist_df)
    )
    (tmp_path / "stocks" / "B.csv").unlink()
    assert to_tuples(
        deliveries.price_lines(records_df).select("stock_id", "close")
    ) == [("A+", 1)]


def test_allowlist_above_inline_limit_selects_same_files(
    spark, no_broadcast, awkward_dir, tmp_path
):
    landing_dir = land_files(
        read_table(spark, awkward_dir, "price_files"), str(tmp_path)
    )
    file_filter = deliveries.select_ticker_files(
        read_table(spark, awkward_dir, "sector_map"), max_inline=2
    )
    files = brute_force.read_csv_files(awkward_dir, "price_files")
    expected = brute_force.prices(files, brute_force.read_sector_map(awkward_dir))
    prices_df = deliveries.price_lines(
        read_records(spark, landing_dir, file_filter, block_bytes=500)
    )
    assert_same_rows(prices_df, [tuple(row.values()) for row in expected])


def test_splitting_archive_across_tasks_and_blocks_preserves_members(
    spark, awkward_dir, tmp_path
):
    members = dict(brute_force.read_csv_files(awkward_dir, "movie_files"))
    padding = {"padding.txt": "x" * 2_000_000, "last.txt": "checksummed"}
    valid_zip = datasets.make_zip_archive(members | padding, zipfile.ZIP_STORED)
    (tmp_path / "whole.zip").write_bytes(valid_zip)
    (tmp_path / "late_damage.zip").write_bytes(
        valid_zip.replace(b"checksummed", b"checksumbad")
    )
    blocks_df, corrupt_df = extract_archives(
        spark, tmp_path, share_bytes=1_000, block_bytes=300
    )

    expected = [
        (
            "whole.zip",
            path,
            "ok",
            len(text.encode()),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for path, text in members.items()
    ]
    expected.append(("late_damage.zip", "", "broken", None, None))
    assert_same_rows(archives.build_inventory(blocks_df, corrupt_df), expected)
    records_df = archives.parse_member_records(
        blocks_df, deliveries.select_movie_files()
    )
    assert_same_rows(reindex_records(records_df), expected_records(members.items()))


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archives_never_fail_job_or_yield_wrong_bytes(spark, tmp_path, method):
    text = "Date,Close\n" + "".join(
        f"{n},{random.Random(n).random()}\n" for n in range(5)
    )
    valid_zip = datasets.make_zip_archive({"a.csv": text}, method)
    for offset in range(len(valid_zip)):
        flipped_zip = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 0xFF])
            + valid_zip[offset + 1 :]
        )
        (tmp_path / f"flipped_{offset}.zip").write_bytes(flipped_zip)
        (tmp_path / f"cut_{offset}.zip").write_bytes(valid_zip[:offset])

    inventory = archives.build_inventory(*extract_archives(spark, tmp_path)).collect()
    assert {row.sha256 for row in inventory} == {
        None,
        hashlib.sha256(text.encode()).hexdigest(),
    }
    truncated_statuses = [
        row.status for row in inventory if row.zip_name.startswith("cut")
    ]
    assert truncated_statuses == ["broken"] * len(valid_zip)


@pytest.mark.parametrize("block_bytes", [5, 64, 100_000])
def test_quote_in_unquoted_field_does_not_split_records_or_enlarge_blocks(
    spark, tmp_path, block_bytes
):
    quoted_records = "".join(f'"two\nlines, ""{n}""",{n}\n' for n in range(30))
    text = 'Title,Year\nThe 12" Single,1\n' + "plain,2\n" * 100 + quoted_records
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies" / "a.csv").write_text(text)
    expected = expected_records([("movies/a.csv", text)])
    assert_same_rows(
        reindex_records(read_records(spark, str(tmp_path), block_bytes=block_bytes)),
        expected,
    )
    file_blocks_df = read_blocks(
        list_files(spark, str(tmp_path / "movies")), block_bytes, len(text)
    )

    (tmp_path / "a.zip").write_bytes(datasets.make_zip_archive({"movies/a.csv": text}))
    zip_blocks_df, _ = extract_archives(spark, tmp_path, block_bytes=block_bytes)
    records_df = archives.parse_member_records(
        zip_blocks_df, deliveries.select_movie_files()
    )
    assert_same_rows(reindex_records(records_df), expected)
    for blocks_df in (file_blocks_df, zip_blocks_df):
        assert blocks_df.agg(F.max(length("content"))).first()[0] <= block_bytes + 30


def test_quoting_state_machine_matches_csv_reader_at_any_split_offset():
    rng = random.Random(0)
    for _ in range(3_000):
        text = "".join(rng.choices('""a,\n', k=12)) + '\n,"x"\n'
        stream = io.StringIO(text)
        record_ends = [stream.tell() for _ in csv.reader(iter(stream.readline, ""))]
        offset = rng.randrange(12)
        state = quoting.advance_state(quoting.MAY_OPEN, text[:offset].encode())
        actual_end = offset + quoting.find_first_record_end(
            state, text[offset:].encode()
        )
        assert actual_end == min(end for end in record_ends if end > offset), text


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    paths = ["a.csv", "_b.csv", ".c.csv", "_old/deep/d.csv"]
    (tmp_path / "_old" / "deep").mkdir(parents=True)
    for path in paths:
        (tmp_path / path).write_text("Title\n")
    assert_same_rows(read_records(spark, str(tmp_path)).select("file_path"), zip(paths))


@pytest.mark.parametrize("block_bytes", [5, 64])
def test_unclosed_quote_is_literal_and_does_not_enlarge_blocks(
    spark, tmp_path, block_bytes
):
    text = 'Title,Year\n"a\nb\nc\nd\ne\nf\ng",0\n"Unfinished,1\n' + "plain,2\n" * 200
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies" / "a.csv").write_text(text)
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips" / "a.zip").write_bytes(
        datasets.make_zip_archive({"movies/a.csv": text})
    )
    unsplit_records = to_tuples(reindex_records(read_records(spark, str(tmp_path))))
    assert len(unsplit_records) == 203

    zip_blocks_df, _ = extract_archives(
        spark, tmp_path / "zips", block_bytes=block_bytes
    )
    assert_same_rows(
        reindex_records(
            archives.parse_member_records(
                zip_blocks_df, deliveries.select_movie_files()
            )
        ),
        unsplit_records,
    )
    assert_same_rows(
        reindex_records(read_records(spark, str(tmp_path), block_bytes=block_bytes)),
        unsplit_records,
    )
    file_blocks_df = read_blocks(
        list_files(spark, str(tmp_path / "movies")), block_bytes, len(text)
    )
    for blocks_df in (file_blocks_df, zip_blocks_df):
        assert (
            blocks_df.agg(F.max(length("content"))).first()[0] <= 2 * block_bytes + 30
        )
