"""Profiling queries over the records in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.kpis import filter_valid_measures, with_kpis
from wakeline.functions.numeric import is_finite
from wakeline.profiling import summary
from wakeline.profiling.correlation import compute_correlations
from wakeline.profiling.drift import compute_distribution_drift
from wakeline.schema import KPIS, MEASURES, SOURCE_COLUMNS
from wakeline.sources.csv_files import extract
from wakeline.sources.datasets import dataset_path, read_dataset, read_datasets
from wakeline.sources.text_lines import read_lines


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records in source order."""
    return summary.get_first_rows(
        read_dataset(spark, data_dir, "voyages").select("src_seq", *SOURCE_COLUMNS),
        "src_seq",
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type, non-null count and null count of each source column."""
    return summary.profile_columns(
        read_dataset(spark, data_dir, "voyages").select(*SOURCE_COLUMNS)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each source column."""
    return column_info(spark, data_dir).select("column_name", "nulls")


def describe_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the four measures."""
    return summary.describe(read_dataset(spark, data_dir, "voyages"), MEASURES).drop(
        "infinite"
    )


def describe_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the measures and KPIs."""
    return summary.describe(
        with_kpis(read_dataset(spark, data_dir, "voyages")), MEASURES + KPIS
    )


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles for the measures and KPIs in one scan."""
    return summary.describe_approximately(
        with_kpis(read_dataset(spark, data_dir, "voyages")), MEASURES + KPIS
    )


def mean_kpi_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fuel consumption and CO2 per nautical mile for each fuel type."""
    return summary.fuel_type_means(read_dataset(spark, data_dir, "voyages")).orderBy(
        "fuel_type"
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measures and KPIs for records with valid measures."""
    records = filter_valid_measures(read_dataset(spark, data_dir, "voyages")).filter(
        is_finite("engine_efficiency")
    )
    return compute_correlations(with_kpis(records), "src_seq", MEASURES + KPIS)


def incoming_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift between incoming records and stored facts for each measure and KPI."""
    stored, incoming = map(
        with_kpis, read_datasets(spark, data_dir, "stored_facts", "voyages")
    )
    return compute_distribution_drift(stored, incoming, MEASURES + KPIS)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profiling report for the archived CSV files, skipping invalid files."""
    extraction = extract(read_lines(spark, dataset_path(data_dir, "voyage_csv_lines")))
    extraction.report_faults()
    return summary.explore(extraction.records)
