"""Tests for building, resuming, updating, auditing and exporting a persisted warehouse."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from reelmarket.jobs import auditing, maintenance, preparation, reporting
from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import genre_flags, staging
from reelmarket.sources.tables import MissingColumnsError
from reelmarket.warehouse import build, dashboard, updates
from reelmarket.warehouse.formats import CSV
from reelmarket.warehouse.store import Warehouse
from tests import brute_force, datasets
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    to_tuples,
)

SQL_DEFINITION_NAMES = {
    "movies": "stage_movies",
    "stocks": "stage_prices",
    "symbols": "stage_symbols",
}
TYPE_NAMES = {pa.int32(): "int", pa.int64(): "bigint", pa.date32(): "date"}


@pytest.fixture(scope="module")
def expected_tables(awkward_dir) -> dict[str, pa.Table]:
    return {
        name: run_sql_definition(awkward_dir, SQL_DEFINITION_NAMES.get(name, name))
        for name in build.ALL_TABLES
    }


@pytest.fixture(scope="module")
def built(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    build.rebuild(warehouse, Inputs(spark, awkward_dir).raw_data)
    return warehouse


def test_resumed_build_skips_completed_star_tables(
    spark, awkward_dir, warehouse, expected_tables
):
    raw_data = Inputs(spark, awkward_dir).raw_data
    failing_df = raw_data.watch_list.filter(raise_error("power cut").isNull())
    with pytest.raises(Exception, match="power cut"):
        build.resume_build(warehouse, replace(raw_data, watch_list=failing_df))
    completed_table_dirs = {
        name: warehouse.folders(name) for name in build.STAR_TABLES[:3]
    }

    summary_df = maintenance.warehouse_resume(spark, awkward_dir, warehouse.root)
    actions = ["replaced"] * 3 + ["kept"] * 3 + ["created"] * 2
    row_counts = [table.num_rows for table in expected_tables.values()]
    assert_same_rows(summary_df, zip(build.ALL_TABLES, actions, row_counts))
    assert {
        name: warehouse.folders(name) for name in completed_table_dirs
    } == completed_table_dirs
    for name, expected in expected_tables.items():
        assert_same_table(warehouse.read(name), expected)


def test_column_audit_reports_schema_and_null_counts(
    spark, awkward_dir, built, expected_tables
):
    expected = [
        (
            name,
            field.name,
            True,
            position,
            TYPE_NAMES.get(field.type, str(field.type)),
            null_count,
        )
        for name, table in expected_tables.items()
        for position, field in enumerate(table.schema, start=1)
        for null_count in [table[field.name].null_count]
    ]
    flag_columns = expected_tables["movies"].column_names[-18:]
    expected += [
        ("dim_movie", column, False, None, None, None) for column in flag_columns
    ]
    assert_same_rows(auditing.column_audit(spark, awkward_dir, built.root), expected)


def test_table_audit_reports_missing_tables_instead_of_building_them(
    spark, worked_dir, warehouse
):
    preparation.stage_prices(spark, worked_dir, warehouse.root)
    audit_df = auditing.table_audit(spark, worked_dir, warehouse.root)
    assert to_tuples(audit_df.filter("table_exists")) == [("stocks", True, 10, 9, 10)]
    assert warehouse.area("audit").read("previews").count() == 10


def test_csv_export_preserves_all_rows(spark, awkward_dir, built, expected_tables):
    summary_df = maintenance.warehouse_export(spark, awkward_dir, built.root)
    expected = []
    for name, table in expected_tables.items():
        rows = [
            tuple(None if value == "" else value for value in row)
            for row in to_tuples(table)
        ]
        assert_same_rows(built.area("csv", CSV).read(name), rows)
        cells = [value for row in rows for value in row]
        char_count = sum(len(value) for value in cells if isinstance(value, str))
        expected.append((name, len(rows), cells.count(None), char_count))
    assert_same_rows(summary_df, expected)


def test_dashboard_publishes_all_five_reports(awkward_dir, built):
    dashboard.refresh(built)
    reports_area = built.area("reports")
    assert len(reports_area.tables()) == 5
    for name in reports_area.tables():
        assert_same_table(
            reports_area.read(name), run_sql_definition(awkward_dir, name)
        )


def test_dashboard_does_not_fall_back_to_tables_from_another_warehouse(
    built, warehouse
):
    built.register_tables()
    with pytest.raises(LookupError, match="dim_movie"):
        dashboard.refresh(warehouse)
    assert warehouse.area("reports").tables() == []


def test_latest_movies_report_uses_stored_flag_columns(spark, worked_dir, warehouse):
    warehouse.replace(
        "movies",
        genre_flags.encode_genre_flags(Inputs(spark, worked_dir).movies, ["Horror"]),
    )
    report_df = reporting.latest_movies_with_flags(spark, worked_dir, warehouse.root)
    assert report_df.columns == ["row_id", "title", "release_date", "genre_horror"]
    assert [row.genre_horror for row in report_df.collect()] == [1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.append_movie_loads,
        maintenance.refresh_sector_fact,
        maintenance.store_prices_per_symbol,
        maintenance.upsert_movies,
        maintenance.upsert_prices,
        maintenance.movie_history,
    ],
)
def test_update_jobs_are_idempotent(spark, awkward_dir, warehouse, job):
    job(spark, awkward_dir, warehouse.root)
    assert_same_table(
        job(spark, awkward_dir, warehouse.root),
        run_sql_definition(awkward_dir, job.__name__),
    )


def test_merge_rewrites_only_affected_month_partitions(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    updates.init_current_prices(warehouse, inputs.price_lines)
    dirs_before = set(warehouse.folders(updates.CURRENT_PRICES))
    updates.merge_prices(warehouse, inputs.table("price_updates"))
    dirs_after = set(warehouse.folders(updates.CURRENT_PRICES))
    assert (
        len(dirs_before - dirs_after),
        len(dirs_after - dirs_before),
        len(dirs_after),
    ) == (1, 2, 15)


def test_every_price_row_is_accepted_or_quarantined(spark, awkward_dir, warehouse):
    quarantined_rows = auditing.quarantine_price_lines(
        spark, awkward_dir, warehouse.root
    ).collect()
    accepted_df = warehouse.read("validated_prices", ["accepted"])
    assert accepted_df.count() + len(quarantined_rows) == len(
        brute_force.table(awkward_dir, "price_rows")
    )
    violation_counts = dict(to_tuples(warehouse.read("broken_price_rules")))
    assert len(violation_counts) == 5
    assert violation_counts == {
        rule: sum(rule in row.reasons for row in quarantined_rows)
        for rule in violation_counts
    }


def test_symbol_with_two_sectors_is_rejected(spark, tmp_path, warehouse):
    tables = datasets.make_worked_example()
    tables["sector_map"].append({"symbol": "AAA", "sector_name": "Media"})
    with pytest.raises(staging.ConflictingSectorsError, match="AAA"):
        preparation.stage_symbols(
            spark, datasets.write(tmp_path, tables), warehouse.root
        )
    assert warehouse.tables() == []


def test_symbol_staging_is_idempotent(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    assert_same_table(
        staging.symbols_table(inputs.symbols, inputs.sector_map), inputs.symbols
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (preparation.stage_movies, "release_date"),
        (preparation.stage_movies, "genre"),
        (preparation.clean_release_dates, "release_date"),
        (preparation.discover_genre_flags, "genre"),
    ],
)
def test_rejects_movies_missing_required_column(
    spark, worked_dir, tmp_path, job, column
):
    movies_df = Inputs(spark, worked_dir).table("movie_rows")
    movies_df.drop(column).write.parquet(str(tmp_path / "movie_rows.parquet"))
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, str(tmp_path))


def test_flag_names_never_collide():
    genres = [" Drama", "Drama", "Drama 2", "Récit", "count", "恐怖", "战争"]
    assert list(genre_flags.build_flag_names(genres, ["Genre_Count"]).values()) == [
        "genre_drama_2",
        "genre_drama",
        "genre_drama_2_2",
        "genre_recit",
        "genre_count_2",
        "genre_other",
        "genre_other_2",
    ]


def test_flag_encoding_scales_to_thousands_of_genres(spark, warehouse):
    genres = [f"it's {i}" for i in range(6_000)]
    movies_df = spark.createDataFrame(
        pa.table({"genres": [genres[:-1], genres[-1:]]})
    ).coalesce(1)
    stored_df = warehouse.replace(
        "movies",
        genre_flags.encode_genre_flags(movies_df, genre_flags.find_genres(movies_df)),
    )
    assert list(genre_flags.get_flag_columns(stored_df)) == sorted(genres)
    assert to_tuples(genre_flags.decode_genre_flags(stored_df, genres[-2:])) == [
        ([genre],) for genre in genres[-2:]
    ]


def test_incremental_loads_are_applied_exactly_once(spark, warehouse, tmp_path):
    base_row = {"symbol": "A", "trade_date": "2021-01-04"}
    tables = {
        "sector_map": [{"symbol": "A", "sector_name": "Banks"}],
        "symbol_meta": [{"symbol": "A"}],
        "price_rows": [base_row | {"close": 1.0, "volume": 2.0**62}],
    }
    # Total volume overflows int64 after the first update and is back in range after the second.
    for load_index, (close, sign) in enumerate([(2.0, 1), (6.0, -1), (6.0, -1)]):
        tables["price_updates"] = [
            base_row | {"close": close, "volume": sign * 2.0**62}
        ]
        tables["movie_updates"] = [{"release_date": "2021-01-04", "popularity": close}]
        (load_dir := tmp_path / f"day_{load_index}").mkdir()
        data_dir = datasets.write(load_dir, tables)
        fact_df = maintenance.refresh_sector_fact(spark, data_dir, warehouse.root)
        loads_df = maintenance.append_movie_loads(spark, data_dir, warehouse.root)
    assert to_tuples(fact_df.select("average_close_price", "volume")) == [(3.0, 2**62)]
    assert sorted(to_tuples(loads_df.select("load_no", "popularity"))) == [
        (2, 2.0),
        (3, 6.0),
    ]
