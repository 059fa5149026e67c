"""Cluster symbols by return, volatility and traded value."""

import logging
from dataclasses import dataclass
from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    when,
)

from closebook.functions.series import TRADING_DAYS, volatility
from closebook.operators.returns import get_inlier_returns
from closebook.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

FEATURES = ("annual_return", "volatility", "liquidity")
MIN_RETURNS = 60
_RESTARTS = 20
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class ClusteringResult:
    """Every symbol with its features and `cluster`, and one summary row per cluster with its size and means."""

    symbols: DataFrame
    summary: list[Row]


def compute_risk_profiles(raw: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each symbol with at least `MIN_RETURNS` inlier returns."""
    traded_value = F.abs(col("close").cast("double") * col("volume"))
    return (
        get_inlier_returns(raw)
        .groupBy("symbol")
        .agg(
            count("*").alias("returns"),
            (avg("daily_return") * TRADING_DAYS).alias("annual_return"),
            volatility("daily_return").alias("volatility"),
            avg(log1p(traded_value)).alias("liquidity"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )


def cluster_symbols(raw: DataFrame, num_clusters: int = 5) -> ClusteringResult:
    """Run k-means on the standardised risk profiles. Clusters are numbered by ascending volatility."""
    profiles = checkpoint_dataframe(compute_risk_profiles(raw))
    points = profiles.withColumn("point", _standardise_features(profiles))
    centroids = sorted(
        _fit_centroids(points.select("point"), num_clusters),
        key=itemgetter(FEATURES.index("volatility")),
    )
    distances = array(
        *(
            sum((col("point")[i] - x) ** 2 for i, x in enumerate(centroid))
            for centroid in centroids
        )
    )
    distances = distances.cast("array<double>")
    nearest = (array_position(distances, array_min(distances)) - 1).cast("int")

    symbols = points.select("symbol", *FEATURES, nearest.alias("cluster"))
    means = [avg(name).alias(name) for name in FEATURES]
    summary = sorted(
        symbols.groupBy("cluster")
        .agg(count("*").alias("symbols"), *means)
        .take(num_clusters)
    )
    for cluster in summary:
        log.info("%s", cluster.asDict())
    return ClusteringResult(symbols, summary)


def _standardise_features(profiles: DataFrame) -> Column:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    moments = [
        array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURES
    ]
    stats = zip(FEATURES, profiles.agg(*moments).first())
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in stats
        )
    )


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return centroids of `num_clusters` non-empty clusters, or the distinct points if there are at most that many."""
    distinct_points = points.distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return [row["point"] for row in distinct_points]
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    for seed in range(_RESTARTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3
        ).fit(vectors)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError(f"k-means did not settle in {_MAX_ITERATIONS} passes")
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {_RESTARTS} attempts"
    )
