"""Carbon intensity and track validation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.passages import intensity, logs, segments, tracks
from wakeline.sources.datasets import read_dataset, read_datasets
from wakeline.sources.scratch import scratch_folder
from wakeline.sources.table import Table


def annual_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ship's attained carbon intensity per year."""
    return intensity.compute_annual_intensity(
        read_dataset(spark, data_dir, "passage_logs")
    )


def carbon_intensity_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each ship's annual carbon intensity from A to E."""
    return intensity.compute_intensity_ratings(
        read_dataset(spark, data_dir, "passage_logs")
    )


def cargo_efficiency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CO2 per tonne-mile of cargo for each laden passage, including the preceding empty legs."""
    return logs.compute_cargo_efficiency(read_dataset(spark, data_dir, "passage_logs"))


def tracked_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged distances, which all per-mile metrics depend on, with the transponder tracks."""
    return tracks.compute_tracked_distances(
        *read_datasets(spark, data_dir, "passage_logs", "position_reports")
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position jumps, which distinguish a faulty transponder from an incorrectly logged distance."""
    return tracks.find_impossible_legs(
        read_dataset(spark, data_dir, "position_reports")
    )


def distance_fault_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove impossible fixes from each passage's track and report whether the track or the log is suspect."""
    quarantine_table = Table(spark, scratch_folder(spark, "faulty-fixes"))
    return segments.diagnose_distances(
        *read_datasets(spark, data_dir, "passage_logs", "position_reports"),
        quarantine_table
    )


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ship's track into stopped and under-way segments."""
    return segments.segment_tracks(read_dataset(spark, data_dir, "position_reports"))
