"""Schemas and readers for the Parquet datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import SOURCE_DDL

SCHEMAS = {
    "voyages": f"src_seq bigint, {SOURCE_DDL}, file_name string, delivered_at timestamp_ntz",
    "voyage_csv_lines": "file_name string, line_no bigint, line string",
    "voyage_messages": (
        "delivery_id bigint, report_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "payload string"
    ),
    "stored_ships": "ship_id string, ship_type string, fuel_type string",
    "stored_routes": "route_id string",
    "stored_months": "month_id bigint, month string, month_num int",
    "stored_facts": (
        "id bigint, ship_id string, route_id string, month_id bigint, distance double, "
        "fuel_consumption double, co2_emissions double, weather_conditions string, "
        "engine_efficiency double, created_at timestamp_ntz"
    ),
    "passage_logs": (
        "passage_id bigint, ship_id string, ship_type string, route_id string, "
        "sailed_at timestamp_ntz, arrived_at timestamp_ntz, distance double, co2_emissions double, "
        "weather_conditions string, cargo_tonnes double, deadweight_tonnes double"
    ),
    "position_reports": (
        "ship_id string, reported_at timestamp_ntz, latitude double, longitude double, "
        "speed_knots double, received_at timestamp_ntz"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several datasets, in the order given."""
    return [read_dataset(spark, data_dir, name) for name in names]
