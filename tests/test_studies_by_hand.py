"""Check studies and audits against hand-calculated results on synthetic market data."""

import math
from datetime import UTC, date, datetime

import pytest

from reelmarket.jobs import auditing, market, release_studies
from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import releases, star
from tests import datasets
from tests.support import assert_same_rows


def day(day_of_month: int) -> date:
    """Return a date in March 2021. March 1 is a Monday."""
    return date(2021, 3, day_of_month)


def make_price_lines(
    symbol: str, closes_by_day: dict[int, float], **overrides
) -> list[dict]:
    return [
        {
            "line_id": day_of_month,
            "symbol": symbol,
            "trade_date": str(day(day_of_month)),
            "close": close,
        }
        | overrides
        for day_of_month, close in closes_by_day.items()
    ]


@pytest.fixture(scope="module")
def march(tmp_path_factory) -> str:
    """Write the March 2021 dataset and return its directory.

    Media rises 10% on Monday the 8th and falls 20% the next day. Banks is flat and rarely trades.

    After "Hit" is released on Saturday, Media next trades in 2 days and Banks in 8, which exceeds
    the maximum lag. For "Flop", released on Sunday, the lags are 1 day and 7 days.
    """
    media_closes = dict.fromkeys(range(1, 6), 100.0) | {8: 110.0}
    media_closes |= dict.fromkeys([9, 10, 11, 12, 15], 88.0)
    movies = [
        (1, 6, "Hit", 30.0, "Action"),
        (2, 7, "Flop", 1.0, "Drama"),
        (3, 9, "Late", 10.0, "Action"),
    ]
    tables = {
        "price_rows": make_price_lines("M", media_closes, volume=5.0)
        + make_price_lines("B", {1: 7.0, 14: 7.0, 15: 7.0}),
        "sector_map": [
            {"symbol": "M", "sector_name": "Media"},
            {"symbol": "B", "sector_name": "Banks"},
        ],
        "symbol_meta": [{"symbol": "M"}],
        "movie_rows": [
            dict(
                row_id=row_id,
                release_date=str(day(n)),
                title=title,
                popularity=popularity,
                genre=genre,
            )
            for row_id, n, title, popularity, genre in movies
        ],
    }
    return datasets.write(tmp_path_factory.mktemp("march"), tables)


def test_release_matches_next_trading_day_within_seven_days(spark, march):
    expected = [
        ("Action", "Media", 2, -0.05, 0.3 / math.sqrt(2), (30 * 0.1 - 10 * 0.2) / 40),
        ("Drama", "Media", 1, 0.1, None, 0.1),
        ("Action", "Banks", 1, 0.0, None, 0.0),
        ("Drama", "Banks", 1, 0.0, None, 0.0),
    ]
    assert_same_rows(release_studies.genre_sector_effect(spark, march), expected)


def test_volatility_requires_five_returns_before_and_after_release(spark, march):
    expected = [("Media", 1, "Tuesday", 1, 0.1 / math.sqrt(5), 0.2 / math.sqrt(5))]
    assert_same_rows(release_studies.release_timing_volatility(spark, march), expected)


def test_event_study_counts_trading_days_from_a_weekend_release(spark, march):
    study_df = release_studies.major_release_event_study(spark, march)
    actual_df = study_df.select("sector_name", "day_offset", "mean_return")
    expected = [
        ("Media", offset, {0: 0.1, 1: -0.2}.get(offset, 0.0)) for offset in range(-4, 6)
    ]
    assert_same_rows(actual_df, expected)


def test_t_statistic_is_null_with_fewer_than_two_release_days(spark, march):
    expected = [("Media", 1, 9, 0.1, -0.2 / 9, None), ("Banks", 0, 2, None, 0.0, None)]
    assert_same_rows(release_studies.release_day_significance(spark, march), expected)


def test_placebo_date_is_one_week_later(spark, march):
    expected = [("Media", 1, 0.1, 1, 0.0, 1.0), ("Banks", 0, None, 0, None, None)]
    assert_same_rows(release_studies.release_placebo_test(spark, march), expected)


def test_correlation_is_null_for_constant_price_sector(spark, march):
    banks_df = release_studies.popularity_lag_correlation(spark, march).filter(
        "sector_name = 'Banks'"
    )
    assert {row[-1] for row in banks_df.collect()} == {None}


def test_grouped_event_study_skips_metrics_with_insufficient_history(spark, march):
    inputs = Inputs(spark, march)
    groups_df = releases.count_release_groups(
        inputs.movies, star.explode_genres(inputs.movies)
    )
    study_df = releases.run_grouped_event_study(groups_df, inputs.sector_returns)
    expected = [
        ("Media", "release", "major", 1, None, 0.1, -0.2, None, None),
        (
            "Media",
            "release",
            "other",
            2,
            0.1,
            -0.05,
            -0.2,
            0.1 / math.sqrt(5),
            0.2 / math.sqrt(5),
        ),
        ("Banks", "release", "other", 2, None, 0.0, None, None, None),
    ]
    assert_same_rows(study_df.filter("topic = 'release'"), expected)


def test_integrity_check_counts_unmatched_rows_without_rescanning_prices(spark, march):
    checks_df = auditing.star_integrity_check(spark, march)
    expected = [
        ("movie_in_dimension", 3, 0),
        ("release_in_calendar", 3, 0),
        ("release_has_prices", 3, 2),
        ("price_in_calendar", 14, 6),
        ("price_has_company", 14, 3),
        ("company_has_prices", 1, 0),
    ]
    assert_same_rows(checks_df, expected)
    assert not any("price_rows" in path for path in checks_df.inputFiles())


def test_detects_split_and_adjusts_index_ignoring_bad_ticks(spark, tmp_path):
    closes_by_symbol = {
        "SPLIT": [20, 20, 10, 10],
        "FIRST": [100, 10, 10, 10],
        "LAST": [10, 10, 10, 100],
    }
    prices = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_price_lines(symbol, dict(enumerate(closes, 1)), adj_close=10.0)
    ]
    sector_map = [{"symbol": "SPLIT", "sector_name": "Media"}]
    data_dir = datasets.write(
        tmp_path, {"price_rows": prices, "sector_map": sector_map}
    )
    expected_splits = [("SPLIT", day(3), 20.0, 10.0, 2.0, 0.0)]
    assert_same_rows(market.detect_stock_splits(spark, data_dir), expected_splits)

    unadjusted_df = market.sector_return_index(spark, data_dir).select(
        "index_level", "drawdown"
    )
    assert_same_rows(unadjusted_df, [(100.0, 0.0), (50.0, -0.5), (50.0, -0.5)])
    expected_adjusted = [
        ("Media", day(n), 1, int(n == 3), 0.0, 100.0, 0.0) for n in (2, 3, 4)
    ]
    assert_same_rows(
        market.split_adjusted_sector_index(spark, data_dir), expected_adjusted
    )


def test_volume_surge_requires_twenty_day_baseline_and_uses_latest_valid_record(
    spark, tmp_path
):
    volumes = {
        "BUSY": dict.fromkeys(range(1, 21), 10.0) | {1: 30.0, 22: 5.0},
        "IDLE": dict.fromkeys(range(1, 21), 0.0) | {21: 4.0},
        "YOUNG": dict.fromkeys(range(2, 21), 1.0) | {28: 2.0},
        "HALTED": {20: 1.0, 29: 1.0},
    }
    prices = [
        row
        for symbol, volumes_by_day in volumes.items()
        for day_of_month, volume in volumes_by_day.items()
        for row in make_price_lines(symbol, {day_of_month: 1.0}, volume=volume)
    ]
    prices += make_price_lines("BUSY", {22: 1.0}, line_id=98, volume=33.0)
    prices += make_price_lines("BUSY", {22: 1.0}, line_id=99, volume=-1.0)
    tables = {
        "price_rows": prices,
        "sector_map": [
            {"symbol": symbol, "sector_name": symbol.title()} for symbol in volumes
        ],
        "movie_rows": [
            dict(row_id=1, release_date=str(day(21)), title="Hit", popularity=9.0)
        ],
    }
    expected = [
        (1, "Hit", "Busy", day(22), 33.0, 11.0, 3.0),
        (1, "Hit", "Idle", day(21), 4.0, 0.0, None),
        (1, "Hit", "Young", day(28), 2.0, None, None),
    ]
    surges_df = release_studies.release_volume_surge(
        spark, datasets.write(tmp_path, tables)
    )
    assert_same_rows(surges_df, expected)


def test_record_received_after_trade_date_counts_as_restatement(spark, tmp_path):
    arrivals = [
        (1, 10.0, (1, 23, 59)),
        (1, 20.0, (4, 8)),
        (2, 7.0, (3, 0)),
        (3, 9.0, (3, 18)),
    ]
    prices = [
        row
        for day_of_month, close, arrival_time in arrivals
        for row in make_price_lines(
            "M",
            {day_of_month: close},
            received_at=datetime(2021, 3, *arrival_time, tzinfo=UTC),
        )
    ]
    tables = {
        "price_rows": prices,
        "sector_map": [{"symbol": "M", "sector_name": "Media"}],
        "symbol_meta": [{"symbol": "M"}],
    }
    expected = [
        ("Media", day(1), 1, 3, 10.0, 15.0, 50.0),
        ("Media", day(2), 1, 1, None, 7.0, None),
    ]
    restatements_df = auditing.sector_level_restatements(
        spark, datasets.write(tmp_path, tables)
    )
    assert_same_rows(restatements_df, expected)


def test_adjusted_release_study_corrects_for_release_day_split(spark, tmp_path):
    pre_split_rows = make_price_lines(
        "M", dict.fromkeys(range(1, 7), 20.0), adj_close=10.0
    )
    post_split_rows = make_price_lines(
        "M", dict.fromkeys(range(7, 13), 11.0), adj_close=11.0
    )
    tables = {
        "price_rows": pre_split_rows + post_split_rows,
        "sector_map": [{"symbol": "M", "sector_name": "Media"}],
        "movie_rows": [{"row_id": 1, "release_date": str(day(7))}],
    }
    data_dir = datasets.write(tmp_path, tables)
    unadjusted_df = release_studies.release_window_returns(spark, data_dir)
    assert_same_rows(unadjusted_df, [(1, "Media", day(7), 0.0, -0.45, 0.0)])
    adjusted_df = release_studies.split_adjusted_release_study(spark, data_dir)
    assert_same_rows(adjusted_df, [(1, "Media", day(7), 0.0, 0.1, 0.0)])
