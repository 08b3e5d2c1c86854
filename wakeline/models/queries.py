"""Queries that fit and apply the models to the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.kpis import filter_valid_measures, with_grades
from wakeline.models import predictions
from wakeline.models.breaks import compute_natural_breaks
from wakeline.models.clusters import cluster_operating_profiles
from wakeline.models.effects import compute_fuel_factors
from wakeline.models.rates import RateModel
from wakeline.sources.datasets import read_dataset
from wakeline.sources.scratch import scratch_folder


def _read_voyages_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read voyages with valid measures and mark 20% as ``held_out``: scored, but excluded from training."""
    return filter_valid_measures(read_dataset(spark, data_dir, "voyages")).withColumn(
        "held_out", F.col("src_seq") % 5 == 0
    )


def ship_route_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each ship and route on fuel consumption per mile."""
    return compute_fuel_factors(read_dataset(spark, data_dir, "voyages"))


def natural_grade_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit grade thresholds to the natural breaks in the data using up to ten k-means iterations."""
    return compute_natural_breaks(read_dataset(spark, data_dir, "voyages"))


def fuel_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fuel consumption model, then reload it and score every voyage."""
    voyages_df = _read_voyages_with_holdout(spark, data_dir)
    model_dir = scratch_folder(spark, "model")
    predictions.fit_voyage_model(voyages_df.filter(~F.col("held_out"))).save(model_dir)
    predictions_df = predictions.predict_voyages(
        RateModel.load(spark, model_dir), voyages_df, "predicted_fuel"
    )
    return predictions_df.select(
        "src_seq", "held_out", "fuel_consumption", "predicted_fuel"
    )


def grade_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voyage's actual CO2 grade, predicted grade and grade probabilities."""
    voyages_df = with_grades(_read_voyages_with_holdout(spark, data_dir))
    predictions_df = predictions.forecast_grades(
        voyages_df.filter(~F.col("held_out")), voyages_df
    )
    return predictions_df.select(
        "src_seq", "held_out", "co2_grade", "predicted_grade", "p_a", "p_b", "p_c"
    )


def fuel_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each voyage's fuel consumption and flag the top 1% by anomaly score."""
    return predictions.detect_fuel_anomalies(
        filter_valid_measures(read_dataset(spark, data_dir, "voyages"))
    )


def ship_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ships into four operating profiles."""
    return cluster_operating_profiles(read_dataset(spark, data_dir, "voyages"))


def arrival_time_model(
    spark: SparkSession, data_dir: str, cut_off: str = "2025-09-01"
) -> DataFrame:
    """Predict the duration in hours and arrival time of passages departing on or after ``cut_off``."""
    return predictions.forecast_arrivals(
        read_dataset(spark, data_dir, "passage_logs"), cut_off
    )
