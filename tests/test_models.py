"""Test the models against NumPy, held-out labels and simulated data with known effects."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, sequence, transform, when

from reelmarket.functions.genres import MAIN_GENRES
from reelmarket.jobs import modelling
from reelmarket.jobs.inputs import Inputs
from reelmarket.models import catalogue_models, counterfactual, garch, symbol_groups
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    to_tuples,
)

CALENDAR = [date(2000, 1, 1) + timedelta(offset) for offset in range(3_000)]
IS_RELEASE_DAY = np.array([day.day == 15 for day in CALENDAR])


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def make_long_format_df(spark, series: dict[str, np.ndarray], value_col: str):
    columns = {
        "symbol": [symbol for symbol, values in series.items() for _ in values],
        "trade_date": [
            day for values in series.values() for day in CALENDAR[: len(values)]
        ],
        value_col: np.concatenate(list(series.values())),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def monthly_releases(spark):
    dates = [day for day in CALENDAR if day.day == 15]
    columns = {
        "row_id": range(len(dates)),
        "release_date": dates,
        "title": ["Sequel"] * len(dates),
    }
    return spark.createDataFrame(pa.table(columns))


def test_genre_regression_matches_ridge_solution(spark, data_dir):
    movies_pdf = (
        run_sql_definition(data_dir, "dated_movies").to_pandas().explode("genres")
    )
    grouped_popularity = movies_pdf[movies_pdf["popularity"] > 0].groupby(
        ["release_date", "genres"]
    )["popularity"]
    log_popularity = np.log1p(grouped_popularity.sum().unstack())
    expected = []
    for sector, returns_pdf in (
        run_sql_definition(data_dir, "sector_returns")
        .to_pandas()
        .groupby("sector_name")
    ):
        features = log_popularity.reindex(
            index=returns_pdf["trade_date"], columns=MAIN_GENRES
        ).fillna(0)
        design = np.column_stack([np.ones(len(returns_pdf)), features])
        target = 100 * returns_pdf["sector_return"].to_numpy()
        coefs = np.linalg.lstsq(
            np.vstack([design, np.eye(5)[1:]]), np.r_[target, np.zeros(4)]
        )[0]
        expected.append(
            (
                sector,
                len(returns_pdf),
                *coefs,
                np.sqrt(np.mean((design @ coefs - target) ** 2)),
            )
        )
    assert_same_rows(modelling.genre_effect_regression(spark, data_dir), expected)


def test_direction_model_matches_newtons_method_solution(spark, data_dir):
    returns_pdf = (
        run_sql_definition(data_dir, "sector_returns")
        .to_pandas()
        .sort_values("trade_date")
    )
    returns_pdf = returns_pdf.merge(
        run_sql_definition(data_dir, "daily_buzz").to_pandas(), how="left"
    ).fillna({"buzz": 0})
    returns_pdf["previous"] = (
        100 * returns_pdf.groupby("sector_name")["sector_return"].shift()
    )
    returns_pdf = returns_pdf.dropna()
    design = np.column_stack(
        [np.ones(len(returns_pdf)), returns_pdf["previous"], returns_pdf["buzz"]]
    )
    went_up = (returns_pdf["sector_return"] > 1e-9).to_numpy()
    years = np.array([day.year for day in returns_pdf["trade_date"]])
    is_test = years == years.max()

    x = design[~is_test]
    y = went_up[~is_test]
    weights = np.zeros(3)
    penalty = np.diag([0.0, 1, 1])
    for _ in range(30):
        train_probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * train_probs * (1 - train_probs)) @ x + penalty
        weights -= np.linalg.solve(hessian, x.T @ (train_probs - y) + penalty @ weights)

    test_pdf = returns_pdf[is_test]
    test_probs = 1 / (1 + np.exp(-design[is_test] @ weights))
    expected = zip(
        test_pdf["sector_name"],
        test_pdf["trade_date"],
        went_up[is_test].tolist(),
        test_probs,
    )
    assert_same_rows(
        modelling.sector_direction_model(spark, data_dir), expected, tolerance=1e-8
    )


def test_direction_model_returns_null_probability_without_earlier_years(
    spark, worked_dir
):
    scored_df = modelling.sector_direction_model(spark, worked_dir)
    assert_same_rows(
        scored_df.select("went_up", "up_probability"), [(False, None), (True, None)]
    )


def test_bootstrap_bounds_match_independent_resampling(spark, data_dir):
    returns_by_sector = (
        run_sql_definition(data_dir, "major_days_zero")
        .to_pandas()
        .groupby("sector_name")
    )
    intervals = modelling.release_effect_bootstrap(spark, data_dir).toArrow()
    assert intervals.num_rows == (returns_by_sector.size() >= 10).sum() > 0
    rng = np.random.default_rng(0)
    for sector, count, mean, *bounds in to_tuples(intervals):
        values = returns_by_sector.get_group(sector)["sector_return"].to_numpy()
        expected = np.percentile(
            rng.choice(values, (200_000, len(values))).mean(axis=1), [2.5, 97.5]
        )
        assert (count, mean) == (len(values), pytest.approx(values.mean()))
        assert bounds == pytest.approx(
            expected, abs=0.15 * values.std(ddof=1) / np.sqrt(count)
        )
    assert_same_table(modelling.release_effect_bootstrap(spark, data_dir), intervals)


def test_cluster_inertia_is_close_to_best_local_kmeans_run(spark, medium_dir):
    clustered = modelling.cluster_symbols(spark, medium_dir).toArrow()
    features = clustered.select(symbol_groups.FEATURES).to_pandas().to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroids(labels: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(points).groupby(labels).mean()

    def compute_inertia(labels: np.ndarray) -> float:
        return ((points - compute_centroids(labels).loc[labels].to_numpy()) ** 2).sum()

    def run_local_kmeans(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels).to_numpy()
        return compute_inertia(labels)

    labels = clustered["cluster_id"].to_numpy()
    assert set(labels) == {1, 2, 3, 4, 5}
    assert compute_inertia(labels) <= 1.1 * min(map(run_local_kmeans, range(50)))
    repartitioned_df = Inputs(spark, medium_dir).closes.repartition(3)
    assert_same_table(symbol_groups.cluster_symbols(repartitioned_df), clustered)


@pytest.mark.parametrize("distinct_points", [1, 4, 6])
def test_no_empty_clusters_with_few_distinct_points(spark, distinct_points):
    prices = [1.0] * 40 + [2.0**power for power in range(distinct_points)]
    series = {f"S{index}": np.full(31, price) for index, price in enumerate(prices)}
    clustered_pdf = to_pandas(
        symbol_groups.cluster_symbols(make_long_format_df(spark, series, "close"))
    )
    assert set(clustered_pdf["cluster_id"]) == set(
        range(1, min(distinct_points, 5) + 1)
    )
    assert (clustered_pdf.groupby("mean_log_close")["cluster_id"].nunique() == 1).all()


def test_genre_model_meets_auc_threshold_on_held_out_movies(spark, medium_dir):
    scores_pdf = to_pandas(modelling.predict_missing_genres(spark, medium_dir))
    assert scores_pdf["score"].between(0, 1).all()
    aucs = []
    for _, labelled_pdf in scores_pdf.dropna().groupby("genre"):
        has_genre = labelled_pdf["has_genre"].to_numpy(bool)
        score = labelled_pdf["score"].to_numpy()
        margins = score[has_genre, None] - score[~has_genre]
        aucs.append((np.sign(margins).mean() + 1) / 2)
    assert len(aucs) == 4 and np.mean(aucs) >= 0.8


def test_genre_scores_depend_only_on_overview_and_training_rows(spark, awkward_dir):
    movies_df = Inputs(spark, awkward_dir).table("movie_rows")
    scores_df = catalogue_models.predict_genres(movies_df).drop("has_genre")
    modified_genre = when(col("row_id") % 5 == 0, "Drama").otherwise(col("genre"))
    modified_df = movies_df.withColumn("genre", modified_genre).repartition(5)
    rescored_df = catalogue_models.predict_genres(modified_df)
    assert_same_rows(rescored_df.drop("has_genre"), to_tuples(scores_df), tolerance=0)

    to_score_df = movies_df.where(
        "overview IS NOT NULL AND (genre IS NULL OR row_id % 5 = 0)"
    )
    scored_pdf = to_pandas(
        scores_df.join(to_score_df.select("row_id", "overview"), "row_id", "full")
    )
    assert len(scored_pdf.dropna()) == len(scored_pdf) == 4 * to_score_df.count()
    assert (
        scored_pdf.groupby([scored_pdf["overview"].str.lower(), "genre"])[
            "score"
        ].nunique()
        == 1
    ).all()


def test_rating_model_beats_mean_baseline_on_held_out_movies(spark, medium_dir):
    ratings_pdf = to_pandas(modelling.predict_movie_ratings(spark, medium_dir)).dropna()
    rmse = np.sqrt(
        np.mean((ratings_pdf["predicted_vote"] - ratings_pdf["actual_vote"]) ** 2)
    )
    assert rmse <= 0.85 * ratings_pdf["actual_vote"].std(ddof=0)


def test_rating_model_scores_all_non_training_movies_without_label_leakage(
    spark, awkward_dir
):
    movies_df = Inputs(spark, awkward_dir).movies
    ratings = catalogue_models.predict_ratings(movies_df).drop("actual_vote").toArrow()
    train_df = movies_df.where(
        "vote_count > 0 AND vote_average IS NOT NULL AND row_id % 5 != 0"
    )
    assert ratings.num_rows == movies_df.count() - train_df.count()
    assert all(0 <= rating <= 10 for _, rating in to_tuples(ratings))
    modified_vote = when(col("row_id") % 5 == 0, 1.0).otherwise(col("vote_average"))
    rescored_df = catalogue_models.predict_ratings(
        movies_df.withColumn("vote_average", modified_vote)
    )
    assert_same_table(rescored_df.drop("actual_vote"), ratings)


def test_garch_recovers_simulated_parameters(spark, monthly_releases):
    rng = np.random.default_rng(4)

    def simulate_returns(ratio: float, length: int) -> np.ndarray:
        returns, variance = np.empty(length), 1e-4
        for day in range(length):
            returns[day] = rng.normal() * np.sqrt(
                variance * (ratio if IS_RELEASE_DAY[day] else 1)
            )
            variance = 5e-6 + 0.1 * returns[day] ** 2 + 0.85 * variance
        return returns

    series = {f"moved {n}": simulate_returns(3, 3_000 - 100 * n) for n in range(8)}
    series |= {f"calm {n}": simulate_returns(1, 3_000 - 100 * n) for n in range(8)}
    series["calm 0"][500] = -0.5
    series |= {"constant": np.zeros(3_000), "short": simulate_returns(1, 60)}
    returns_df = make_long_format_df(spark, series, "daily_return")
    fits_pdf = to_pandas(
        garch.fit_release_volatility(monthly_releases, returns_df, max_move=8)
    )

    assert len(fits_pdf) == returns_df.select("symbol").distinct().count()
    assert (
        (fits_pdf["status"] == garch.STATUS_FITTED) == fits_pdf["omega"].notna()
    ).all()
    fits_pdf = fits_pdf.dropna()
    has_effect = fits_pdf["symbol"].str.startswith("moved")
    assert len(fits_pdf) == 16
    assert fits_pdf["omega"].median() == pytest.approx(5e-6, rel=0.3)
    assert fits_pdf["alpha"].median() == pytest.approx(0.1, abs=0.015)
    assert fits_pdf["beta"].median() == pytest.approx(0.85, abs=0.02)
    assert fits_pdf["release_variance_ratio"][has_effect].mean() == pytest.approx(
        3, rel=0.15
    )
    assert (fits_pdf["release_z"][has_effect] > 3).all() and (
        fits_pdf["release_z"][~has_effect].abs() < 3
    ).all()


def test_counterfactual_recovers_simulated_effect_despite_market_noise(
    spark, monthly_releases
):
    rng = np.random.default_rng(6)
    market_returns = rng.normal(0, 0.02, 900)
    group_specs = {"Studios": (3, 0.03), "Banks": (10, 0), "unmapped": (40, 0)}
    series = {
        f"{group} {n}": market_returns
        + rng.normal(0, 0.01, 900)
        + lift * IS_RELEASE_DAY[:900]
        for group, (size, lift) in group_specs.items()
        for n in range(size)
    }
    mapped_symbols = [symbol for symbol in series if not symbol.startswith("unmapped")]
    sector_map = pa.table(
        {
            "symbol": mapped_symbols,
            "sector_name": [s.split()[0] for s in mapped_symbols],
        }
    )
    returns_df = make_long_format_df(spark, series, "daily_return")
    effects_pdf = to_pandas(
        counterfactual.estimate_release_effects(
            monthly_releases, returns_df, spark.createDataFrame(sector_map)
        )
    )

    by_sector = effects_pdf.groupby("sector_name")
    # Of the 30 releases, the first has too little history and the last an incomplete event window.
    assert dict(by_sector["effect"].count()) == {"Banks": 28, "Studios": 28}
    expected_status_counts = {
        "estimated": 56,
        "too little history": 2,
        "unfinished span": 2,
    }
    assert dict(effects_pdf["status"].value_counts()) == expected_status_counts
    true_effects = {"Banks": 0, "Studios": 0.03}
    assert dict(by_sector["effect"].mean()) == pytest.approx(true_effects, abs=0.006)
    std_to_stderr_ratio = by_sector["effect"].std() / by_sector["standard_error"].mean()
    assert std_to_stderr_ratio.between(0.6, 1.5).all()


def test_counterfactual_estimates_zero_effect_for_market_wide_crash(
    spark, monthly_releases
):
    market_returns = (
        np.random.default_rng(7).normal(0, 0.01, 200) - 0.5 * IS_RELEASE_DAY[:200]
    )
    returns_df = make_long_format_df(
        spark, {"mapped": market_returns, "other": market_returns}, "daily_return"
    )
    sector_map_df = spark.createDataFrame(
        pa.table({"symbol": ["mapped"], "sector_name": ["Banks"]})
    )
    effects_pdf = to_pandas(
        counterfactual.estimate_release_effects(
            monthly_releases, returns_df, sector_map_df
        )
    ).dropna()
    assert len(effects_pdf) >= 5 and (effects_pdf["effect"].abs() < 1e-9).all()


def test_rating_model_learns_rare_feature_in_high_cardinality_input(spark):
    row_id = col("id")
    is_rare = row_id >= 3_000
    common_genres = transform(
        sequence(row_id, row_id + 9), lambda n: (n % 601).cast("string")
    )
    movies_df = spark.range(3_030).select(
        row_id.alias("row_id"),
        when(is_rare, array(lit("rare"))).otherwise(common_genres).alias("genres"),
        when(is_rare, 9.0).otherwise(5.0).alias("vote_average"),
        *(lit(1).alias(name) for name in ("vote_count", "popularity")),
        lit(CALENDAR[0]).alias("release_date"),
        lit("en").alias("original_language"),
    )
    means_pdf = (
        to_pandas(catalogue_models.predict_ratings(movies_df))
        .groupby("actual_vote")
        .mean()
    )
    assert (
        means_pdf["predicted_vote"][9.0] > 7.5 > 5.2 > means_pdf["predicted_vote"][5.0]
    )
