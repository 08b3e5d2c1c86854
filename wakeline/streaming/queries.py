"""Streaming queries that backfill a job from a data directory over several runs and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans.exported import restore_warehouse
from wakeline.schema import AMOUNTS, SOURCE_COLUMNS
from wakeline.sources.datasets import read_dataset
from wakeline.sources.scratch import scratch_folder
from wakeline.streaming.loads import RecordLoader
from wakeline.streaming.messages import CurrentReports, FeedHealth, MessageIngest
from wakeline.streaming.positions import PositionIngest
from wakeline.streaming.records import FuelTypeMeans, LowGradeAlerts, WeeklyEmissions
from wakeline.streaming.replay import replay_history


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load records into the existing star schema and return the new fact rows."""
    warehouse = restore_warehouse(spark, data_dir)
    last_stored_id = warehouse.last_fact_id()
    records = read_dataset(spark, data_dir, "voyages").select(
        "src_seq", *SOURCE_COLUMNS
    )
    facts = replay_history(
        records,
        "src_seq",
        RecordLoader(warehouse, scratch_folder(spark, "stream")),
        deliveries=3,
    )
    return facts.filter(F.col("id") > last_stored_id)


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable messages in the log, deduplicated and graded."""
    job = MessageIngest(spark, scratch_folder(spark, "stream"))
    return replay_history(
        read_dataset(spark, data_dir, "voyage_messages"), "delivery_id", job
    )


def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each report, excluding withdrawn reports."""
    job = CurrentReports(spark, scratch_folder(spark, "stream"))
    return replay_history(
        read_dataset(spark, data_dir, "voyage_messages"),
        "delivery_id",
        job,
        deliveries=3,
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume, lateness, withdrawal and malformed payload metrics by send date."""
    job = FeedHealth(spark, scratch_folder(spark, "stream"))
    return replay_history(
        read_dataset(spark, data_dir, "voyage_messages"), "delivery_id", job
    )


def stream_fuel_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean KPIs per fuel type, updated incrementally without re-reading earlier files."""
    records = read_dataset(spark, data_dir, "voyages").select(
        "src_seq", "fuel_type", *AMOUNTS
    )
    return replay_history(
        records, "src_seq", FuelTypeMeans(spark, scratch_folder(spark, "stream"))
    )


def stream_weekly_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CO2 totals per stored ship type over seven-day sliding windows."""
    records = read_dataset(spark, data_dir, "voyages").select(
        "src_seq", "ship_id", "delivered_at", *AMOUNTS
    )
    job = WeeklyEmissions(
        spark,
        scratch_folder(spark, "stream"),
        read_dataset(spark, data_dir, "stored_ships"),
    )
    return replay_history(records, "src_seq", job)


def stream_low_grade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streak of three or more consecutive grade C records for a ship."""
    records = read_dataset(spark, data_dir, "voyages").select(
        "src_seq", "ship_id", "delivered_at", *AMOUNTS
    )
    return replay_history(
        records, "src_seq", LowGradeAlerts(spark, scratch_folder(spark, "stream"))
    )


def stream_position_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position fix count and last known position for each ship."""
    job = PositionIngest(spark, scratch_folder(spark, "stream"))
    return replay_history(
        read_dataset(spark, data_dir, "position_reports"), "received_at", job
    )
