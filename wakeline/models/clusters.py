"""Cluster ships into operating profiles."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import filter_valid_measures, with_kpis
from wakeline.functions.numeric import is_finite, sum_columns
from wakeline.schema import AMOUNTS, KPIS
from wakeline.session import run_concurrently
from wakeline.sources.scratch import materialize

SHIP_FEATURES = (*KPIS, "mean_distance", "mean_efficiency")
_NUM_INITIALIZATIONS = 3


def compute_ship_features(df: DataFrame, min_records: int = 5) -> DataFrame:
    """Compute fuel and CO2 per mile, mean distance and mean engine efficiency for each ship.

    Ships with fewer than ``min_records`` valid records are excluded.
    """
    totals_df = (
        filter_valid_measures(df, "ship_id")
        .filter(is_finite("engine_efficiency"))
        .groupBy("ship_id")
        .agg(
            F.count("*").alias("records"),
            F.avg("distance").alias("mean_distance"),
            F.avg("engine_efficiency").alias("mean_efficiency"),
            *sum_columns(*AMOUNTS),
        )
    )
    return with_kpis(totals_df.filter(F.col("records") >= min_records)).select(
        "ship_id", *SHIP_FEATURES
    )


def cluster_operating_profiles(df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each ship's features and ``cluster``, assigned by k-means on the standardized features.

    Runs several initializations and uses the model with the lowest training cost.
    """
    ships_df = materialize(compute_ship_features(df))
    stat_aggs = [
        F.array(F.avg(name), F.stddev_pop(name), F.max(name) - F.min(name))
        for name in SHIP_FEATURES
    ]
    feature_stats = ships_df.agg(*stat_aggs).first()
    standardized = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, value_range) in zip(SHIP_FEATURES, feature_stats)
        if value_range and 0 < stddev < math.inf
    ]
    if not standardized:
        return ships_df.withColumn("cluster", F.lit(0))
    features_df = ships_df.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        ).fit(features_df)

    models = run_concurrently(
        ships_df.sparkSession,
        *[partial(fit, seed) for seed in range(_NUM_INITIALIZATIONS)],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
