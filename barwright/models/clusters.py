"""Cluster tickers by volatility and turnover."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    median,
    stddev_pop,
    struct,
    when,
)

from barwright.functions.indicators import turnover
from barwright.functions.numbers import has_multiple_values
from barwright.operators.bars import daily_bars, filter_traded_bars, with_returns
from barwright.operators.skew import get_min_slice_rows
from barwright.sources.tables import read_table
from barwright.workspace import checkpoint

CLUSTER_FEATURES = ("typical_move", "log_turnover")
MIN_BARS = 20

_MAX_STARTS = 10


def compute_ticker_features(bars: DataFrame) -> DataFrame:
    """Compute the median absolute return and mean log turnover of tickers with at least `MIN_BARS` traded bars."""
    return (
        with_returns(filter_traded_bars(bars))
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            median(F.abs("day_return")).alias("typical_move"),
            avg(log(turnover())).alias("log_turnover"),
        )
        .where(col("bars") >= MIN_BARS)
        .drop("bars")
    )


def cluster_tickers(features_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on standardized features and add a ``cluster`` column, numbered by ascending turnover."""
    features_df = checkpoint(features_df)
    stats = features_df.agg(
        count("*").alias("tickers"),
        count_distinct(*CLUSTER_FEATURES).alias("points"),
        array(*map(avg, CLUSTER_FEATURES)).alias("means"),
        array(
            *(
                when(has_multiple_values(col(feature)), stddev_pop(feature))
                for feature in CLUSTER_FEATURES
            )
        ).alias("spreads"),
    ).first()
    num_clusters = min(num_clusters, stats.points)
    if num_clusters < 2:
        return features_df.withColumn("cluster", lit(0))

    scaled_features = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            CLUSTER_FEATURES, stats.means, stats.spreads, strict=True
        )
    ]
    # Each iteration is a Spark job, so scheduling overhead would dominate with nearly empty partitions.
    num_partitions = math.ceil(
        stats.tickers / get_min_slice_rows(features_df.sparkSession)
    )
    centroids = _fit_centres(
        features_df.coalesce(num_partitions).select(
            array_to_vector(array(*scaled_features)).alias("features")
        ),
        num_clusters,
    )
    centroids.sort(
        key=lambda centroid: centroid[CLUSTER_FEATURES.index("log_turnover")]
    )
    candidates = [
        struct(_distance(scaled_features, centroid), lit(i).alias("number"))
        for i, centroid in enumerate(centroids)
    ]
    return features_df.withColumn("cluster", array_min(array(*candidates))["number"])


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all regularly traded tickers into four clusters."""
    return cluster_tickers(
        compute_ticker_features(daily_bars(read_table(spark, data_dir, "raw_bars")))
    )


def _fit_centres(features_df: DataFrame, num_clusters: int) -> list[np.ndarray]:
    """Fit k-means and return the centroids, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=100, tol=1e-3
        ).fit(features_df)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            break
    return model.clusterCenters()


def _distance(point: list[Column], centroid: np.ndarray) -> Column:
    return sum(
        F.pow(value - float(centroid_value), 2)
        for value, centroid_value in zip(point, centroid, strict=True)
    ).alias("distance")
