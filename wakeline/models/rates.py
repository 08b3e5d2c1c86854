"""A log-linear model of an amount per nautical mile, such as fuel (L), CO2 (kg) or sailing time (hours).

    log(amount / distance) = linear(features) + ship effect + route effect

Features are hashed into a fixed-size vector. Ship and route cardinality grows with the data, so their
effects are stored as lookup tables rather than coefficients that must fit on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.numeric import clip
from wakeline.functions.text import folded
from wakeline.models.effects import fit_alternating_effects, log_per_mile
from wakeline.operators.dedup import most_frequent
from wakeline.operators.joins import lookup
from wakeline.session import run_concurrently
from wakeline.sources.scratch import materialize

_HASH_BUCKETS = 1024
_RIDGE_PENALTY = 1e-4
_EFFECT_PASSES = 2
_EFFECT_SHRINKAGE = 1.0
# Clip records to within a factor of two of the ship's median, so one unit error can't dominate its effect.
_RESIDUAL_CAP = math.log(2)
# With fewer records the median may itself be an outlier, so fall back to the linear model's prediction.
_MIN_RECORDS_FOR_MEDIAN = 5
# Bound on log predictions that keeps exp() within the range of a double.
_LOG_RANGE = 700.0


@dataclass(frozen=True)
class RateModel:
    """A per-mile rate model with ship and route effects.

    Input requires ``ship_id``, ``ship_type``, ``route_id``, a positive ``distance`` and the feature columns.
    Any value except the distance may be null or unseen in training, in which case it has no effect.
    """

    conditions: PipelineModel
    ships: DataFrame
    routes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, target_col: str, feature_cols: Sequence[str]
    ) -> RateModel:
        """Fit a model of the positive ``target_col`` on the string, boolean or double ``feature_cols``.

        Numeric features should be scaled so that their typical range spans a few units.
        """
        type_counts_df = df.groupBy("ship_id", "ship_type").count()
        types_df = materialize(
            type_counts_df.groupBy("ship_id").agg(
                most_frequent("ship_type", "count").alias("usual_type")
            )
        )
        train_df = _with_base_features(lookup(df, types_df, ["ship_id"])).withColumn(
            "_log_rate", log_per_mile(target_col)
        )
        linear_model = _fit_linear(train_df, ["_type", "_log_distance", *feature_cols])

        residuals_df = linear_model.transform(train_df).withColumn(
            "residual", F.col("_log_rate") - F.col("_by_conditions")
        )
        residuals_df = materialize(
            residuals_df.select("ship_id", "route_id", "residual")
        )
        median = F.when(
            F.count("*") >= _MIN_RECORDS_FOR_MEDIAN,
            F.percentile_approx("residual", 0.5),
        ).otherwise(0.0)
        medians_df = materialize(
            residuals_df.groupBy("ship_id").agg(median.alias("usual"))
        )
        with_medians_df = lookup(
            residuals_df, medians_df, ["ship_id"], match_nulls=True
        )
        clipped = F.col("usual") + clip(
            F.col("residual") - F.col("usual"), _RESIDUAL_CAP
        )
        ships_df, routes_df = fit_alternating_effects(
            with_medians_df, clipped, _EFFECT_PASSES, _EFFECT_SHRINKAGE
        )
        return cls(
            linear_model,
            ships_df.join(types_df, "ship_id").drop("records"),
            routes_df.drop("records"),
        )

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the predicted amount as ``prediction_col``. Predictions are always finite and positive."""
        joined_df = lookup(
            lookup(df, self.ships, ["ship_id"]), self.routes, ["route_id"]
        )
        terms_df = self.conditions.transform(_with_base_features(joined_df)).fillna(
            0.0, ["ship_effect", "route_effect"]
        )
        log_amount = (
            F.col("_by_conditions")
            + F.col("ship_effect")
            + F.col("route_effect")
            + F.col("_log_distance")
        )
        return terms_df.select(
            *df.columns, F.exp(clip(log_amount, _LOG_RANGE)).alias(prediction_col)
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        spark = self.ships.sparkSession
        run_concurrently(
            spark,
            lambda: self.conditions.save(f"{path}/conditions"),
            lambda: self.ships.write.parquet(f"{path}/ships"),
            lambda: self.routes.write.parquet(f"{path}/routes"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RateModel:
        ships_df, routes_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("ships", "routes")
        )
        return cls(PipelineModel.load(f"{path}/conditions"), ships_df, routes_df)


def _with_base_features(df: DataFrame) -> DataFrame:
    ship_type = folded(F.coalesce("ship_type", "usual_type"))
    return df.withColumns({"_type": ship_type, "_log_distance": F.log("distance")})


def _fit_linear(train_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit weighted least squares on group means, grouping by categorical features and floored numeric features."""
    numeric_cols = [
        name
        for name, dtype in train_df.select(*feature_cols).dtypes
        if dtype == "double"
    ]
    group_keys = [
        F.floor(name).alias(f"{name}_band") if name in numeric_cols else name
        for name in feature_cols
    ]
    means = [F.avg(name).alias(name) for name in (*numeric_cols, "_log_rate")]
    grouped_df = materialize(
        train_df.groupBy(*group_keys).agg(*means, F.count("*").alias("_examples"))
    )
    if grouped_df.isEmpty():
        # With no training data, fall back to a model that predicts a rate of one.
        fallback_df = grouped_df.sparkSession.range(1).select(
            F.lit(0.0).alias("_log_rate"), F.lit(1).alias("_examples")
        )
        grouped_df = grouped_df.unionByName(fallback_df, allowMissingColumns=True)

    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="_features", numFeatures=_HASH_BUCKETS
    )
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_log_rate",
        weightCol="_examples",
        predictionCol="_by_conditions",
        solver="normal",
        regParam=_RIDGE_PENALTY,
    )
    return Pipeline(stages=[hasher, regression]).fit(grouped_df)
