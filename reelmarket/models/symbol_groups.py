"""Group symbols by trading behaviour where the manual sector map is incomplete or unreliable."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
)

from reelmarket.concurrency import run_concurrently
from reelmarket.functions.statistics import is_non_constant
from reelmarket.operators.correlation import correlate_series
from reelmarket.operators.ranking import get_top_n_per_group
from reelmarket.plans.returns import sector_returns, with_daily_return
from reelmarket.plans.symbols import MIN_RETURNS_TO_FIT
from reelmarket.scratch import checkpoint, materialize

CLUSTERS = 5
RESTARTS = 8
POINTS_PER_TASK = 100_000

FEATURES = ("mean_return", "volatility", "mean_log_close")

# Round before comparing so that floating-point summation order cannot affect the ranking.
_DECIMALS = 12


def suggest_sectors(
    returns: DataFrame, sector_map: DataFrame, min_days: int = MIN_RETURNS_TO_FIT
) -> DataFrame:
    """Suggest the sector with the highest return correlation for each unmapped symbol."""
    unmapped_df = returns.join(
        sector_map.select("symbol").distinct(), "symbol", "left_anti"
    )
    sector_returns_df = sector_returns(returns, sector_map).drop("symbol_count")
    correlations = correlate_series(unmapped_df, sector_returns_df).withColumnsRenamed(
        {"left_name": "symbol", "right_name": "sector_name"}
    )
    candidates = correlations.filter(col("shared_days") >= min_days).dropna(
        subset="correlation"
    )
    order_cols = [F.round("correlation", _DECIMALS).desc(), "sector_name"]
    return get_top_n_per_group(candidates, "symbol", order_cols, 1).drop("position")


def cluster_symbols(
    closes: DataFrame, num_clusters: int = CLUSTERS, num_restarts: int = RESTARTS
) -> DataFrame:
    """Cluster symbols by mean return, volatility and price level, using k-means with restarts.

    If there are at most ``num_clusters`` distinct points, each becomes its own cluster. Clusters
    are numbered from 1 in order of their centroid's mean return.
    """
    features_df = materialize(
        with_daily_return(closes)
        .groupBy("symbol")
        .agg(
            count("daily_return").alias("return_count"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            avg(log("close")).alias("mean_log_close"),
        )
        .filter(col("return_count") >= MIN_RETURNS_TO_FIT)
    )
    points = _with_standardized_point(features_df)
    centroids = [
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = _fit_best_centroids(points, num_clusters, num_restarts)

    squared_distances = transform(
        lit(sorted(centroids)).cast("array<array<double>>"),
        lambda centroid: sum(
            (col("point")[i] - centroid[i]) ** 2 for i in range(len(FEATURES))
        ),
    )
    cluster_id = array_position(squared_distances, array_min(squared_distances)).cast(
        "int"
    )
    return points.select("symbol", *FEATURES, cluster_id.alias("cluster_id"))


def _with_standardized_point(features_df: DataFrame) -> DataFrame:
    feature_stats = features_df.agg(
        *(
            struct(avg(name), stddev_pop(name), is_non_constant(name))
            for name in FEATURES
        )
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    ]
    return features_df.withColumn("point", array(*z_scores))


def _fit_best_centroids(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> list[list[float]]:
    # Seeded initialization samples by row position, so partitioning and order must be deterministic.
    vectors = checkpoint(
        points.repartition(math.ceil(points.count() / POINTS_PER_TASK), "symbol")
        .sortWithinPartitions("symbol")
        .select(array_to_vector("point").alias("features"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=50, tol=0.02).fit(
            vectors
        )

    models = run_concurrently(
        points.sparkSession, fit_kmeans, range(num_restarts)
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
