"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.constraints import width_violations
from wakeline.plans.exported import read_exported_star
from wakeline.plans.star import build_dimensions
from wakeline.quality import deliveries, keys, labels, measures
from wakeline.schema import LABELS, SOURCE_COLUMNS, get_max_lengths
from wakeline.sources.datasets import read_dataset


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, invalid, late and duplicate records in each delivered file."""
    return deliveries.compute_file_quality_metrics(
        read_dataset(spark, data_dir, "voyages")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a new name."""
    return deliveries.find_duplicate_files(read_dataset(spark, data_dir, "voyages"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that differ only in case or surrounding spaces."""
    return labels.find_spelling_variants(read_dataset(spark, data_dir, "voyages"))


def label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each label to its most frequent spelling to avoid duplicate dimension rows."""
    return labels.with_preferred_spellings(
        read_dataset(spark, data_dir, "voyages").select("src_seq", *SOURCE_COLUMNS)
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys across the stored tables and incoming dimension rows."""
    incoming = build_dimensions(read_dataset(spark, data_dir, "voyages"))
    return keys.find_primary_key_violations(
        read_exported_star(spark, data_dir), incoming
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose ship, route or month key has no matching dimension row."""
    return keys.find_foreign_key_violations(read_exported_star(spark, data_dir))


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ships, routes and months that no fact references."""
    return keys.find_unused_keys(read_exported_star(spark, data_dir))


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values that exceed the maximum length of their warehouse column."""
    return width_violations(
        read_dataset(spark, data_dir, "voyages"), "src_seq", get_max_lengths(LABELS)
    )


def missing_emissions_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing CO2 values so that totals are not understated."""
    return measures.estimate_missing_emissions(read_dataset(spark, data_dir, "voyages"))


def emission_factor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose CO2 emissions are inconsistent with their fuel consumption."""
    return measures.find_implausible_emissions(read_dataset(spark, data_dir, "voyages"))


def fuel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose fuel per mile is an outlier for their ship and fuel type."""
    return measures.find_fuel_outliers(read_dataset(spark, data_dir, "voyages"))
