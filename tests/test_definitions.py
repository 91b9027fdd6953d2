"""Tests that job output matches the reference SQL definition, for every job that has one."""

import pytest

from reelmarket.jobs import definitions
from reelmarket.jobs.registry import JOBS
from tests import datasets
from tests.support import assert_same_table, run_sql_definition

DEFINED_JOBS = sorted(JOBS.keys() & definitions.names())


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_matches_sql_on_typical_data(spark, medium_dir, name):
    assert_same_table(
        JOBS[name](spark, medium_dir), run_sql_definition(medium_dir, name)
    )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_matches_sql_on_edge_cases_with_cluster_like_config(
    spark, configure, no_broadcast, awkward_dir, name
):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_same_table(
        JOBS[name](spark, awkward_dir), run_sql_definition(awkward_dir, name)
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir).toArrow()
    if name in DEFINED_JOBS:
        assert_same_table(result, run_sql_definition(empty_dir, name))
    elif "table_name" not in result.column_names:
        assert result.num_rows == 0


@pytest.mark.parametrize(
    "name",
    [
        "stage_movies",
        "dim_time",
        "sector_period_rollup",
        "upsert_prices",
        "trading_gaps",
    ],
)
def test_matches_sql_on_boundary_ids_and_pre_gregorian_dates(spark, tmp_path, name):
    tables = datasets.make_worked_example()
    for table, id_column, date_column in [
        ("movie_rows", "row_id", "release_date"),
        ("price_rows", "line_id", "trade_date"),
    ]:
        tables[table][0] |= {id_column: 2**63 - 1, date_column: "1582-10-10"}
        tables[table][1] |= {id_column: -(2**63), date_column: "1899-12-31"}
    data_dir = datasets.write(tmp_path, tables)
    assert_same_table(JOBS[name](spark, data_dir), run_sql_definition(data_dir, name))
