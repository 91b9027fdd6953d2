"""Test the file and archive ingestion jobs against a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest

from reelmarket.cli import REPORT_QUERIES
from reelmarket.jobs import ingestion, streams
from reelmarket.plans.genre_flags import get_flag_columns
from reelmarket.warehouse import dashboard, studies
from reelmarket.warehouse.build import STAR_TABLES
from tests import brute_force, datasets
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    to_tuples,
)


def write_raw_tables(data_dir, output_dir, movie_files, price_files) -> str:
    """Parse the files in pure Python and write the raw tables that the SQL definitions read."""
    sector_by_symbol = brute_force.read_sector_map(data_dir)
    movies = brute_force.movies(movie_files)
    price_rows = brute_force.prices(price_files, sector_by_symbol)
    listings = [
        {
            "symbol": symbol,
            "security_name": name or None,
            "market_category": category or None,
        }
        for symbol, name, category in sorted(
            [
                listing.get(column, "")
                for column in ("Symbol", "Security Name", "Market Category")
            ]
            for listing in brute_force.parse_listings(price_files, sector_by_symbol)
        )
    ]
    tables = {
        "movie_rows": [
            dict(
                movie, row_id=movie["movie_id"], release_date=str(movie["release_date"])
            )
            for movie in movies
        ],
        "price_rows": [
            row
            | {"trade_date": str(row["trade_date"])}
            | {"volume": brute_force.parse_float(str(row["volume"]))}
            for row in price_rows
        ],
        "symbol_meta": list(
            {listing["symbol"]: listing for listing in listings}.values()
        ),
        "sector_map": brute_force.table(data_dir, "sector_map"),
        "watch_list": brute_force.table(data_dir, "watch_list"),
    }
    return datasets.write(output_dir, tables)


def test_unpack_archives_lists_members_and_corrupt_archives(spark, data_dir):
    expected = []
    for name, members in brute_force.extract_archives(data_dir).items():
        if members is None:
            expected.append((name, "", "broken", None, None))
        for path, data in (members or {}).items():
            expected.append(
                (name, path, "ok", len(data), hashlib.sha256(data).hexdigest())
            )
    assert_same_rows(ingestion.unpack_archives(spark, data_dir), expected)


def test_movie_files_are_staged_with_a_flag_per_genre(spark, data_dir, warehouse):
    files = brute_force.read_csv_files(data_dir, "movie_files")
    movies = brute_force.movies(files)
    staged_df = ingestion.ingest_movie_files(spark, data_dir, warehouse.root)
    assert_same_rows(staged_df, [tuple(movie.values()) for movie in movies])

    genres = {genre for movie in movies for genre in (movie["genre"] or "").split(", ")}
    assert list(get_flag_columns(warehouse.read("movies"))) == sorted(genres - {""})
    rejected_df = warehouse.area("intake").read("rejected_files").select("file_path")
    required = {"Release_Date", "Genre"}
    assert_same_rows(
        rejected_df,
        [(path,) for path, text in files if required - set(brute_force.split(text)[0])],
    )


def test_price_files_are_staged(spark, data_dir):
    files = brute_force.read_csv_files(data_dir, "price_files")
    price_rows = brute_force.prices(files, brute_force.read_sector_map(data_dir))
    expected = [tuple(row.values()) for row in price_rows]
    assert_same_rows(ingestion.ingest_price_files(spark, data_dir), expected)


def test_streamed_price_files_are_loaded_exactly_once(spark, data_dir):
    files = brute_force.read_csv_files(data_dir, "price_files")
    rows_by_symbol = defaultdict(list)
    for row in brute_force.prices(files, brute_force.read_sector_map(data_dir)):
        rows_by_symbol[row["symbol"]].append(row)

    def aggregate(agg_func, rows, column):
        values = [row[column] for row in rows if row[column] is not None]
        return agg_func(values) if values else None

    measures = [(max, "trade_date"), (sum, "close"), (sum, "volume")]
    expected = [
        (
            symbol,
            len(rows),
            *(aggregate(agg_func, rows, column) for agg_func, column in measures),
        )
        for symbol, rows in rows_by_symbol.items()
    ]
    assert_same_rows(streams.stream_price_files(spark, data_dir), expected)


def test_symbol_listing_is_staged_from_archives(spark, data_dir, warehouse):
    sector_by_symbol = brute_force.read_sector_map(data_dir)
    expected = {
        (
            *map(listing.get, ["Symbol", "Security Name", "Market Category", "ETF"]),
            brute_force.parse_float(listing.get("Round Lot Size")),
            sector_by_symbol[listing["Symbol"]],
        )
        for listing in brute_force.parse_listings(
            brute_force.read_archive_members(data_dir), sector_by_symbol
        )
    }
    assert_same_rows(
        ingestion.ingest_symbol_listing(spark, data_dir, warehouse.root), expected
    )
    assert len(warehouse.read("symbols").columns) == 13


def test_report_from_files_matches_report_from_tables(spark, data_dir, tmp_path):
    files = [
        brute_force.read_csv_files(data_dir, name)
        for name in ("movie_files", "price_files")
    ]
    expected = run_sql_definition(
        write_raw_tables(data_dir, tmp_path, *files), "sector_impact_by_movie"
    )
    assert expected.num_rows > 0
    assert_same_table(ingestion.release_impact_from_files(spark, data_dir), expected)


def test_warehouse_from_archives_matches_sql_definitions(
    spark, data_dir, warehouse, tmp_path
):
    members = brute_force.read_archive_members(data_dir)
    movie_files = [member for member in members if member[0].startswith("movies/")]
    raw_dir = write_raw_tables(data_dir, tmp_path, movie_files, members)

    summary_df = ingestion.warehouse_from_zips(spark, data_dir, warehouse.root)
    for name in STAR_TABLES:
        assert_same_table(warehouse.read(name), run_sql_definition(raw_dir, name))

    price_rows = brute_force.prices(members, brute_force.read_sector_map(data_dir))
    dates = [row["trade_date"] for row in price_rows if row["trade_date"]]
    close_sum = sum(row["close"] or 0 for row in price_rows)
    stats = {name: rest for name, *rest in to_tuples(summary_df)}
    assert len(stats) == 8
    assert stats["stocks"] == [
        len(price_rows),
        min(dates),
        max(dates),
        pytest.approx(close_sum),
    ]
    assert stats["symbols"][1:] == [None, None, None]


def test_audit_counts_and_quarantines_malformed_records(spark, data_dir, warehouse):
    required_by_source = {
        "movie_files": ["Release_Date", "Genre"],
        "price_files": ["Date", "Close", "Volume"],
    }
    expected = []
    for source, required in required_by_source.items():
        for path, text in brute_force.read_csv_files(data_dir, source):
            header, records = brute_force.split(text)
            dates = [
                brute_force.day(record.get(required[0]))
                for record in brute_force.parse_csv_records(text)
            ]
            counts = (
                len(records),
                sum(len(record) < len(header) for record in records),
                sum(len(record) > len(header) for record in records),
                dates.count(None),
            )
            if not path.endswith(brute_force.DIRECTORY):
                expected.append(
                    (source, path, len(header), set(required) <= set(header), *counts)
                )
    assert_same_rows(
        ingestion.csv_file_audit(spark, data_dir, warehouse.root), expected
    )

    quarantine_counts_df = (
        warehouse.area("intake").read("faulty_records").groupBy("reason").count()
    )
    assert dict(to_tuples(quarantine_counts_df)) == {
        "long_record": sum(row[-2] for row in expected),
        "bad_date": sum(row[-1] for row in expected),
    }


def test_types_are_inferred_per_file(spark, data_dir):
    file_counts, null_counts = Counter(), Counter()
    for source in ("movie_files", "price_files"):
        for _, text in brute_force.read_csv_files(data_dir, source):
            header, records = brute_force.split(text)
            records = [record for record in records if len(record) <= len(header)]
            for column, *values in zip_longest(header, *records) if records else []:
                non_null = [
                    v for v in values if v not in (None, "", "NaN", "NA", "n/a", "null")
                ]
                if all(
                    re.fullmatch(r"[+-]?[0-9]{1,18}", value or "") for value in values
                ):
                    data_type = "bigint"
                elif all(
                    re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", v)
                    for v in non_null
                ):
                    data_type = "double"
                else:
                    data_type = "string"
                file_counts[source, column, data_type] += 1
                null_counts[source, column, data_type] += len(values) - len(non_null)
    expected = [(*key, file_counts[key], null_counts[key]) for key in file_counts]
    assert_same_rows(ingestion.infer_csv_types(spark, data_dir), expected)


def test_incoming_closes_are_reconciled_with_loaded_closes(spark, data_dir):
    closes = run_sql_definition(data_dir, "daily_closes").to_pylist()
    loaded_closes = {(row["symbol"], row["trade_date"]): row["close"] for row in closes}
    incoming_closes = defaultdict(lambda: defaultdict(list))
    files = brute_force.read_csv_files(data_dir, "price_files")
    all_symbols = [path.split("/")[-1].removesuffix(".csv") for path, _ in files]
    for price_row in brute_force.prices(files, all_symbols):
        if price_row["trade_date"] and (price_row["close"] or 0) > 0:
            incoming_closes[price_row["symbol"]][price_row["trade_date"]].append(
                price_row["close"]
            )

    expected = []
    for symbol, closes_by_day in incoming_closes.items():
        pct_diffs = [
            max(
                100 * abs(close / loaded_closes[symbol, day] - 1)
                for close in closes_by_day[day]
            )
            for day in closes_by_day
            if (symbol, day) in loaded_closes
        ]
        counts = (
            len(closes_by_day),
            len(closes_by_day) - len(pct_diffs),
            sum(diff > 0.1 for diff in pct_diffs),
        )
        expected.append((symbol, *counts, max(pct_diffs, default=None)))
    assert_same_rows(ingestion.reconcile_price_files(spark, data_dir), expected)


def test_reports_and_studies_run_on_warehouse_built_from_folders(
    spark, awkward_dir, warehouse, tmp_path
):
    files = (
        brute_force.read_csv_files(awkward_dir, name)
        for name in ingestion.SOURCE_LAYOUTS
    )
    raw_dir = write_raw_tables(awkward_dir, tmp_path, *files)
    reports_df = ingestion.report_from_warehouse(spark, awkward_dir, warehouse.root)
    for name in STAR_TABLES:
        assert_same_table(warehouse.read(name), run_sql_definition(raw_dir, name))
    for name in dashboard.REPORTS:
        expected = run_sql_definition(raw_dir, name)
        columns = [column.removeprefix("movie_") for column in expected.column_names]
        assert_same_rows(
            reports_df.filter(reports_df.report_name == name).select(columns),
            to_tuples(expected),
        )
    with pytest.raises(ValueError, match="No report"):
        dashboard.report(warehouse, "unknown")

    assert (
        REPORT_QUERIES["latest_movies_with_flags"](warehouse).columns[0] == "movie_id"
    )
    returns_by_sector = (
        REPORT_QUERIES["release_window_returns"](warehouse)
        .toArrow()
        .group_by("sector_name")
    )
    study_by_sector = (
        REPORT_QUERIES["release_study"](warehouse)
        .filter("topic = 'release'")
        .groupBy("sector_name")
    )
    assert_same_rows(
        study_by_sector.sum("movie_count"),
        to_tuples(returns_by_sector.aggregate([("movie_id", "count")])),
    )
    assert (
        warehouse.area(studies.STUDIES_AREA).superseded_folders(studies.DAILY_RETURNS)
        == []
    )


def test_undeclared_columns_are_preserved_and_reported(spark, warehouse, tmp_path):
    movies_csv = (
        'Release_Date,Genre,Studio\n2021-01-04,Drama," É, ""x"""\nundated,Drama,lost\n'
    )
    price_files = {
        "stocks/A.csv": "Note,Date,Close\nab,2021-01-04,1\n,2021-01-05,2\ntoo,many,fields,here\n",
        "more/stocks/A.csv": "Date,Close,Note\n2021-01-06\n",
        "stocks/UNMAPPED.csv": "Date,Close,Other\n2021-01-04,1,x\n",
        brute_force.DIRECTORY: "Symbol,ETF\nA,N\nA,N\nUNMAPPED,Y\n",
    }
    tables = {
        "movie_files": [{"file_path": "movies/a.csv", "content": movies_csv}],
        "price_files": [
            {"file_path": path, "content": text} for path, text in price_files.items()
        ],
        "sector_map": [{"symbol": "A", "sector_name": "Banks"}] * 2,
    }
    data_dir = datasets.write(tmp_path, tables)
    expected = [
        ("movies", "Studio", 1, 1, 0, 7),
        ("stocks", "Note", 2, 1, 2, 2),
        ("symbols", "ETF", 1, 2, 0, 2),
    ]
    assert_same_rows(ingestion.keep_undeclared_columns(spark, data_dir), expected)

    ingestion.warehouse_from_folders(spark, data_dir, warehouse.root)
    undeclared_df = warehouse.area("intake").read("undeclared_headings")
    assert_same_rows(undeclared_df, [("movies", "Studio", 1), ("stocks", "Note", 2)])
    reconciled_df = ingestion.reconcile_price_files(spark, data_dir)
    assert_same_rows(reconciled_df, [("A", 2, 2, 0, None), ("UNMAPPED", 1, 1, 0, None)])
