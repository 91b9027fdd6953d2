"""Check the star schema and reports against hand-calculated results."""

from datetime import date

import pytest

from reelmarket.jobs import market, preparation, reporting, star_schema
from tests import datasets
from tests.support import assert_same_rows, to_tuples


def january(day: int) -> date:
    return date(2020, 1, day)


def test_movie_ids_are_assigned_after_dropping_invalid_dates(spark, worked_dir):
    movies_df = preparation.stage_movies(spark, worked_dir)
    assert_same_rows(
        movies_df.select(
            "movie_id", "title", "genre_drama", "genre_science_fiction", "genre_western"
        ),
        [
            (1, "Red, Again", 1, 0, 0),
            (2, "Weekend", 0, 0, 0),
            (3, "Dark", 0, 0, 0),
            (4, "Untagged", 0, 0, 0),
            (5, "Trek", 0, 1, 0),
        ],
    )


def test_movie_dimension_includes_only_main_genres(spark, worked_dir):
    assert_same_rows(
        star_schema.dim_movie(spark, worked_dir).select("movie_id", "genre"),
        [(1, "Action"), (1, "Drama"), (2, "Comedy"), (5, "Adventure")],
    )


def test_share_classes_map_to_same_company_id(spark, worked_dir):
    dimension_df = star_schema.dim_company_sector(spark, worked_dir)
    assert to_tuples(dimension_df.select("symbol", "company_id", "sector_id")) == [
        ("AAA", 1, 2),
        ("AAB", 1, 2),
        ("NOP", 2, 1),
        ("X.B", 3, 1),
    ]


def test_sector_fact(spark, worked_dir):
    assert_same_rows(
        star_schema.fact_sector_performance(spark, worked_dir),
        [
            (january(2), 1, 5.0, None, 10, None),
            (january(6), 1, 8.0, None, 10, 5.0),
            (january(2), 2, 15.0, None, 150, None),
            (january(3), 2, 17.0, None, 150, 15.0),
            (january(6), 2, 16.0, 2.1213, 150, 17.0),
            (january(7), 2, 20.0, 2.5166, 100, 16.0),
        ],
        tolerance=1e-4,
    )


def test_movie_fact_repeats_sector_rows_per_symbol(spark, worked_dir):
    rows = to_tuples(star_schema.fact_movie_impact(spark, worked_dir))
    assert (len(rows), len(set(rows))) == (20, 10)


def test_time_dimension_spans_first_release_to_last_trade_date(spark, worked_dir):
    days = sorted(to_tuples(star_schema.dim_time(spark, worked_dir)))
    assert len(days) == 8
    assert days[0] == (date(2019, 12, 31), 2019, 12, 31, 4, "Tuesday")
    assert days[-1] == (january(7), 2020, 1, 7, 1, "Tuesday")


def test_companies_are_ranked_by_sector_max_close_price(spark, worked_dir):
    top_companies_df = reporting.top_companies(spark, worked_dir).select(
        "symbol", "max_close_price"
    )
    assert to_tuples(top_companies_df) == [
        ("AAA", 20),
        ("AAB", 20),
        ("NOP", 8),
        ("X.B", 8),
    ]
    by_sector_df = reporting.companies_by_sector(spark, worked_dir)
    assert [row.symbol for row in by_sector_df.collect()] == [
        "NOP",
        "X.B",
        "AAA",
        "AAB",
    ]


@pytest.mark.parametrize("job", [reporting.latest_movies, reporting.movies_by_tag])
def test_movie_reports_sort_newest_first_with_one_row_per_genre(spark, worked_dir, job):
    titles = [row.title for row in job(spark, worked_dir).collect()]
    assert titles == ["Trek", "Weekend", "Red, Again", "Red, Again"]


def test_sector_impact_sorts_descending_and_excludes_weekend_releases(
    spark, worked_dir
):
    assert to_tuples(reporting.sector_impact_by_movie(spark, worked_dir)) == [
        ("Red, Again", january(3), "Tech", 17, 17, 17),
        ("Trek", january(6), "Tech", 16, 16, 16),
        ("Trek", january(6), "Media", 8, 8, 8),
    ]


def test_percent_change(spark, worked_dir):
    tech_df = market.sector_percent_change(spark, worked_dir).filter(
        "sector_name = 'Tech'"
    )
    changes = [
        row.price_change_percent for row in tech_df.orderBy("trade_date").collect()
    ]
    assert changes == pytest.approx([None, 13.3333, -5.8824, 25.0], abs=1e-4)


def test_attribution_separates_composition_change_from_price_change(spark, worked_dir):
    attribution_df = market.sector_change_attribution(spark, worked_dir)
    assert to_tuples(attribution_df.filter("trade_date = '2020-01-07'")) == [
        ("Tech", january(7), 1, 1, 4.0, 9.0, -5.0)
    ]


def test_split_detection_ignores_bad_ticks_and_price_crashes(spark, tmp_path):
    closes = [80, 80, 44, 44, 440, 44, 44, 22, 22, 66, 66]
    adjusted_closes = [40, 40, 44, 44, 44, 44, 44, 22, 22, 22, 22]
    price_rows = [
        {
            "line_id": n,
            "symbol": "A",
            "trade_date": str(january(n)),
            "close": c,
            "adj_close": a,
        }
        for n, (c, a) in enumerate(zip(closes, adjusted_closes), start=1)
    ]
    assert_same_rows(
        market.detect_stock_splits(
            spark, datasets.write(tmp_path, {"price_rows": price_rows})
        ),
        [
            ("A", january(3), 80.0, 44.0, 2.0, 0.1),
            ("A", january(10), 22.0, 66.0, 1 / 3, 0.0),
        ],
    )
