"""Check that the physical query plans will scale to a large cluster."""

import re
from pathlib import Path

import pytest

from reelmarket.jobs import auditing, market, release_studies
from reelmarket.jobs.registry import JOBS
from reelmarket.warehouse.store import Warehouse
from tests.support import get_final_plan, to_tuples

STUDIES = [
    name for name in JOBS if name in vars(market) or name in vars(release_studies)
]
JOBS_REQUIRING_PYTHON = {"clipped_symbol_volatility", "sector_return_correlations"}


@pytest.mark.parametrize("name", STUDIES)
def test_studies_use_only_equi_joins_and_partitioned_windows(spark, small_dir, name):
    plan = get_final_plan(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert not re.search(r"windowspecdefinition\(\w+#\w+ (ASC|DESC)", plan)
    assert bool(re.search("Python|Pandas", plan)) == (name in JOBS_REQUIRING_PYTHON)


@pytest.mark.parametrize(
    "name", ["sector_impact_by_movie", "top_companies", "release_window_returns"]
)
def test_price_aggregates_are_broadcast_when_source_exceeds_threshold(
    spark, configure, medium_dir, name
):
    price_file_bytes = Path(medium_dir, "price_rows.parquet").stat().st_size
    configure({"spark.sql.autoBroadcastJoinThreshold": price_file_bytes - 1})
    plan = get_final_plan(JOBS[name](spark, medium_dir))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_prices_are_partially_aggregated_before_shuffle(spark, small_dir):
    plan = get_final_plan(market.sector_percent_change(spark, small_dir))
    scan_stage = plan[: plan.index("FileScan")].rsplit("Exchange", 1)[1]
    assert "partial_sum" in scan_stage and "BroadcastHashJoin" in scan_stage


def test_daily_closes_use_column_pruning_pushdown_and_partial_aggregation(
    spark, configure, small_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(market.symbol_daily_performance(spark, small_dir))
    assert "struct<line_id:bigint,symbol:string,trade_date:string,close:double>" in plan
    assert "GreaterThan(close,0.0)" in plan and "partial_max_by" in plan


def test_weighted_volatility_reuses_sort_order_of_returns(spark, awkward_dir):
    plan = get_final_plan(market.symbol_weighted_volatility(spark, awkward_dir))
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "name",
    ["symbol_market_model", "symbol_release_reaction", "sample_prices_per_sector"],
)
def test_price_shuffle_exchange_is_reused(spark, small_dir, name):
    assert "ReusedExchange" in get_final_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["top_movies_per_genre", "top_symbols_per_sector", "sample_prices_per_sector"],
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(JOBS[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name", ["sector_impact_by_movie", "movies_by_tag", "companies_by_sector"]
)
def test_report_order_is_independent_of_partition_count(
    spark, configure, awkward_dir, name
):
    coalesced_rows = [row[:3] for row in to_tuples(JOBS[name](spark, awkward_dir))]
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert [
        row[:3] for row in to_tuples(JOBS[name](spark, awkward_dir))
    ] == coalesced_rows


def test_quarantine_scans_prices_once(spark, configure, monkeypatch, small_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans, original_replace = [], Warehouse.replace

    def capture_plan(warehouse, name, df, *partition_args):
        plans.append(get_final_plan(df))
        return original_replace(warehouse, name, df, *partition_args)

    monkeypatch.setattr(Warehouse, "replace", capture_plan)
    plans.append(get_final_plan(auditing.quarantine_price_lines(spark, small_dir)))
    assert sum(plan.count("price_rows.parquet") for plan in plans) == 1
