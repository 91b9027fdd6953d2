"""Impute missing catalogue values: genres from plot summaries, and ratings for unrated movies.

Both models hold out every fifth record from training and score it too, so each run can be
evaluated on unseen data.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from reelmarket.functions.genres import MAIN_GENRES, split_genres
from reelmarket.functions.numbers import positive
from reelmarket.functions.statistics import logistic
from reelmarket.operators.joins import lookup_join
from reelmarket.scratch import materialize

HOLDOUT_MODULUS = 5

# Smoothing pseudocount: the number of average movies added to each word's or category's counts.
PRIOR_MOVIE_COUNT = 10

# Word weights are summed as fixed-point integers, so identical summaries get identical scores.
_WEIGHT_UNIT = 1e-9

RATING_SCALE = (0.0, 10.0)
RIDGE_PENALTY = 0.01


def _is_held_out() -> Column:
    return col("row_id") % HOLDOUT_MODULUS == 0


def predict_genres(catalogue: DataFrame) -> DataFrame:
    """Score the main genres of untagged and held-out movies using naive Bayes on their summaries.

    Training is a single word count by genre and scoring is a single join, so the vocabulary stays
    in a DataFrame and needs no size limit.
    """
    tokens = regexp_extract_all(lower("overview"), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    genres = split_genres("genre")
    genre_labels = array(*(array_contains(genres, genre) for genre in MAIN_GENRES))
    movies = catalogue.dropna(subset="overview").select(
        "row_id",
        when(isnotnull("genre"), genre_labels).alias("truth"),
        array_distinct(tokens).alias("words"),
        (isnull("genre") | _is_held_out()).alias("is_scored"),
    )
    training_set = movies.filter(~col("is_scored"))
    scoring_set = movies.filter("is_scored")

    genre_indices = range(len(MAIN_GENRES))
    genre_count_aggs = [count_if(col("truth")[index]) for index in genre_indices]
    movie_count, *genre_counts = training_set.agg(
        F.count("*"), *genre_count_aggs
    ).first()
    priors = [(count + 1) / (movie_count + 2) for count in genre_counts]
    weights = materialize(
        training_set.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(array(*map(_word_weight, genre_count_aggs, priors)).alias("weights"))
    )

    words = scoring_set.select("row_id", "truth", explode_outer("words").alias("word"))
    scores = [
        struct(
            lit(genre).alias("genre"),
            col("truth")[index].alias("has_genre"),
            _genre_score(col("weights")[index], prior).alias("score"),
        )
        for index, genre, prior in zip(genre_indices, MAIN_GENRES, priors)
    ]
    return (
        lookup_join(words, weights, "word", "left")
        .groupBy("row_id", "truth")
        .agg(array(*scores).alias("scores"))
        .select("row_id", inline("scores"))
    )


def _word_weight(tagged: Column, share: float) -> Column:
    """Return an aggregate for a word's smoothed log odds ratio against the genre prior ``share``."""
    odds = (tagged + PRIOR_MOVIE_COUNT * share) / (
        F.count("*") - tagged + PRIOR_MOVIE_COUNT * (1 - share)
    )
    return ((log(odds) - _log_odds(share)) / _WEIGHT_UNIT).cast("long")


def _genre_score(weight: Column, share: float) -> Column:
    """Aggregate a movie's word weights into a genre probability, given the prior ``share``."""
    return logistic(_log_odds(share) + coalesce(F.sum(weight), lit(0)) * _WEIGHT_UNIT)


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def predict_ratings(movies: DataFrame) -> DataFrame:
    """Predict ratings for unrated and held-out movies using ridge regression.

    The features are genres, language, popularity and release date. If the training set is empty,
    predictions default to the midpoint of the rating scale.
    """
    rating = when(col("vote_count") > 0, col("vote_average"))
    year = F.year("release_date")
    popularity = positive("popularity")
    categorical_features = array(
        concat(lit("language "), lower("original_language")),
        concat(lit("decade "), floor(year / 10)),
        when(popularity.isNull(), "no popularity"),
    )
    movie_features = movies.select(
        "row_id",
        rating.alias("actual_vote"),
        concat("genres", array_compact(categorical_features)).alias("traits"),
        coalesce(log1p(popularity), lit(0.0)).alias("log_popularity"),
        year.alias("year"),
    )
    is_scored = isnull("actual_vote") | _is_held_out()
    min_rating, max_rating = RATING_SCALE
    if movie_features.filter(~is_scored).isEmpty():
        predictions = movie_features.withColumn(
            "prediction", lit((min_rating + max_rating) / 2)
        )
    else:
        numeric_columns = ["log_popularity", "year"]
        baseline_predictions = _fit_predict_ridge(
            movie_features, numeric_columns, ~is_scored
        ).filter(~is_scored)
        enriched_features = _with_categorical_effects(
            movie_features, baseline_predictions
        )
        predictions = _fit_predict_ridge(
            enriched_features, [*numeric_columns, "trait_effect"], ~is_scored
        ).filter(is_scored)
    clipped_rating = least(greatest("prediction", lit(min_rating)), lit(max_rating))
    return predictions.select(
        "row_id", "actual_vote", F.round(clipped_rating, 6).alias("predicted_vote")
    )


def _fit_predict_ridge(
    movies: DataFrame, feature_columns: list[str], is_training: Column
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(movies)
    estimator = LinearRegression(labelCol="actual_vote", regParam=RIDGE_PENALTY)
    return estimator.fit(assembled.filter(is_training)).transform(assembled)


def _with_categorical_effects(
    movies: DataFrame, baseline_predictions: DataFrame
) -> DataFrame:
    """Add ``trait_effect``, the sum of the mean baseline residuals of a movie's categories.

    Effects are stored in a lookup table, so every category gets one. Effects of rare categories
    are shrunk towards zero.
    """
    smoothed_residual = F.sum(col("actual_vote") - col("prediction")) / (
        F.count("*") + PRIOR_MOVIE_COUNT
    )
    by_category = baseline_predictions.withColumn("trait", explode("traits")).groupBy(
        "trait"
    )
    effects = materialize(by_category.agg(smoothed_residual.alias("effect")))
    movie_categories = movies.withColumn("trait", explode("traits")).drop("traits")
    return materialize(
        lookup_join(movie_categories, effects, "trait", "left")
        .groupBy(*movies.drop("traits").columns)
        .agg(coalesce(F.sum("effect"), lit(0.0)).alias("trait_effect"))
    )
