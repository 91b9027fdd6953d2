"""Tests for the approximation and sampling jobs against exact results."""

import math
import statistics

import numpy as np
import pytest

from reelmarket.jobs import auditing, market
from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import quality
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    to_tuples,
)


def test_profile_has_exact_missing_counts_and_approximate_distinct_counts(
    spark, data_dir
):
    tables = {
        name: brute_force.table(data_dir, name) for name in auditing.PROFILED_TABLES
    }
    profile = to_tuples(auditing.profile_raw_columns(spark, data_dir))
    assert len(profile) == sum(len(rows[0]) for rows in tables.values())
    for name, column, total, missing, approx_distinct in profile:
        values = [row[column] for row in tables[name] if row[column] is not None]
        values = [
            value
            for value in values
            if not (isinstance(value, float) and math.isnan(value))
        ]
        assert (total, missing) == (len(tables[name]), len(tables[name]) - len(values))
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    returns = run_sql_definition(data_dir, "daily_returns").to_pandas()
    sector = returns["symbol"].map(brute_force.read_sector_map(data_dir))
    groups = returns.groupby([sector, returns["trade_date"].map(lambda day: day.year)])
    rows = to_tuples(market.sector_return_quantiles(spark, data_dir))
    assert len(rows) == groups.ngroups
    for sector_name, year, count, *estimates in rows:
        values = np.sort(groups.get_group((sector_name, year))["daily_return"])
        assert count == len(values)
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates):
            ranks = 1 + np.flatnonzero(np.abs(values - estimate) < 1e-12)
            assert np.abs(ranks - quantile * count).min() <= 1 + 0.002 * count


def test_clipped_volatility_matches_reference_sigma_clipping(spark, data_dir):
    expected = []
    for symbol, symbol_df in (
        run_sql_definition(data_dir, "daily_returns").to_pandas().groupby("symbol")
    ):
        history = [list(symbol_df["daily_return"])]
        while len(symbol_df) >= 2:
            mean, stddev = statistics.fmean(history[-1]), statistics.stdev(history[-1])
            inliers = [
                value
                for value in history[-1]
                if abs(value - mean) <= 3 * stddev + 1e-12
            ]
            if inliers == history[-1]:
                n_outliers = len(symbol_df) - len(inliers)
                n_passes = len(history) - 1
                expected.append(
                    (symbol, len(symbol_df), n_outliers, n_passes, mean, stddev)
                )
                break
            history.append(inliers)
    assert_same_rows(market.clipped_symbol_volatility(spark, data_dir), expected)


def test_sample_is_unbiased_and_has_no_duplicates(spark, data_dir):
    lines = run_sql_definition(data_dir, "stream_distinct_lines").to_pandas()
    ids_by_sector = lines.groupby(
        lines["symbol"].map(brute_force.read_sector_map(data_dir))
    )["line_id"]
    sample = auditing.sample_prices_per_sector(spark, data_dir).toArrow().to_pandas()
    assert set(sample["sector_name"]) == set(ids_by_sector.groups)
    for sector, sector_sample in sample.groupby("sector_name"):
        ids = ids_by_sector.get_group(sector)
        assert sorted(sector_sample["draw_no"]) == list(
            range(1, min(len(ids), 100) + 1)
        )
        assert set(sector_sample["sector_lines"]) == {len(ids)}
        assert (
            sector_sample["line_id"].is_unique
            and sector_sample["line_id"].isin(ids).all()
        )
        if len(ids) >= 100:
            assert 30 <= (sector_sample["line_id"] <= ids.median()).sum() <= 70


def test_sample_is_independent_of_partitioning_and_duplicates(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    assert_same_table(
        quality.sample_per_sector(inputs.price_lines.repartition(5), inputs.sector_map),
        quality.sample_per_sector(inputs.price_lines.distinct(), inputs.sector_map),
    )
