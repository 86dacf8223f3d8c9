"""Segment shareholders by purchasing behaviour."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shareledger.operators.keys import assign_keys
from shareledger.plans.selections import market_trades
from shareledger.session import run_concurrently
from shareledger.sources.ledger import Ledger
from shareledger.sources.scratch import materialize, materialize_with_count

_FEATURE_COLUMNS = ["purchases", "stocks", "mean_shares"]
_NUM_INITIALIZATIONS = 3
_POINTS_PER_TASK = 250_000


def holder_segments(ledger: Ledger, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster registered buyers by purchase count, distinct stock count and mean purchase size.

    Runs k-means on the standardised log features. Holders with identical features are collapsed
    into one weighted point, so they share a segment. Results are reproducible across runs.
    """
    features_df = materialize(_build_buyer_features(ledger))
    points_df, point_count = materialize_with_count(
        features_df.groupBy(*_FEATURE_COLUMNS).count()
    )
    if point_count <= segments:
        labelled_df = features_df.join(
            assign_keys(points_df, _FEATURE_COLUMNS, -1, "segment"), _FEATURE_COLUMNS
        )
    else:
        feature_vector = _standardise_features(features_df)
        # Initialisation samples rows by position, so partitioning and order must be deterministic.
        partitioned_df = points_df.repartition(
            math.ceil(point_count / _POINTS_PER_TASK), *_FEATURE_COLUMNS
        )
        sorted_df = partitioned_df.sortWithinPartitions(*_FEATURE_COLUMNS)
        model = _fit_best_kmeans(
            sorted_df.withColumn("features", feature_vector), segments, seed
        )
        labelled_df = model.transform(
            features_df.withColumn("features", feature_vector)
        )
    return labelled_df.select(*features_df.columns, F.col("segment").cast("int"))


def _build_buyer_features(ledger: Ledger) -> DataFrame:
    return (
        market_trades(ledger.trade)
        .groupBy(F.col("buyer_id").alias("shareholder_id"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("stock_id").alias("stocks"),
            (F.sum("shares").cast("double") / F.count("*")).alias("mean_shares"),
        )
        .join(ledger.shareholder.select("shareholder_id"), "shareholder_id")
    )


def _standardise_features(features_df: DataFrame) -> Column:
    """Return a vector of the log-transformed features, scaled to zero mean and unit variance."""
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    # Round for reproducibility: the last digits depend on floating-point summation order.
    stats = features_df.agg(
        *[
            F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_features
        ]
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    return array_to_vector(F.array(*scaled))


def _fit_best_kmeans(points_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the best of several fits, as one may hit a poor local optimum or an empty cluster."""

    def fit(attempt: int) -> KMeansModel:
        k_means = KMeans(k=num_clusters, seed=seed + attempt, weightCol="count")
        return k_means.setPredictionCol("segment").fit(points_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        # Round the cost so that summation order doesn't change which model is selected.
        return list(model.summary.clusterSizes).count(0), float(
            f"{model.summary.trainingCost:.6g}"
        )

    return min(
        run_concurrently(points_df.sparkSession, fit, range(_NUM_INITIALIZATIONS)),
        key=selection_key,
    )
