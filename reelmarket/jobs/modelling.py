"""Jobs that fit statistical and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from reelmarket.jobs.inputs import Inputs
from reelmarket.models import (
    catalogue_models,
    counterfactual,
    garch,
    sector_models,
    symbol_groups,
)


def genre_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each sector's daily return on release popularity per main genre."""
    inputs = Inputs(spark, data_dir)
    return sector_models.fit_genre_regression(inputs.movies, inputs.sector_returns)


def release_effect_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each sector's mean return on major release days."""
    inputs = Inputs(spark, data_dir)
    return sector_models.bootstrap_release_effect(
        inputs.major_releases, inputs.sector_returns
    )


def sector_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict whether a sector rises, and score the held-out latest year."""
    inputs = Inputs(spark, data_dir)
    return sector_models.predict_sector_direction(inputs.movies, inputs.sector_returns)


def release_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per ticker to separate release effects from volatility clustering."""
    inputs = Inputs(spark, data_dir)
    return garch.fit_release_volatility(inputs.major_releases, inputs.daily_returns)


def release_counterfactual_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate major release effects per sector against a counterfactual from control tickers."""
    inputs = Inputs(spark, data_dir)
    return counterfactual.estimate_release_effects(
        inputs.major_releases, inputs.daily_returns, inputs.sector_map
    )


def suggest_symbol_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a sector for each unmapped ticker based on its daily returns."""
    inputs = Inputs(spark, data_dir)
    return symbol_groups.suggest_sectors(inputs.daily_returns, inputs.sector_map)


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers by return, risk and price level as an alternative to manual sector labels."""
    return symbol_groups.cluster_symbols(Inputs(spark, data_dir).closes)


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict main genres from plot summaries so reports can include untagged movies."""
    return catalogue_models.predict_genres(Inputs(spark, data_dir).table("movie_rows"))


def predict_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for movies with no votes, whose zeros would skew the movie fact table."""
    return catalogue_models.predict_ratings(Inputs(spark, data_dir).movies)
