"""Nine synthetic records covering every star schema rule, and helpers for building job inputs."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.awkward import dataset_table
from wakeline.sources.datasets import SCHEMAS

HEADER = (
    "ship_id,ship_type,route_id,month,distance,fuel_type,fuel_consumption,CO2_emissions,"
    "weather_conditions,engine_efficiency"
)
LINES = [
    "V1,Tanker,R1,March,100,HFO,2000,5000,Calm,90",
    "V1,Tanker,R2,January,1,Diesel,21.1,58.6,Stormy,80",
    "V2,Tug,R1,March,1,Diesel,34.2,95.0,Calm,85",
    "V2,Tug,R1,March,1,Diesel,34.2,95.0,Calm,85",
    "V3,Ferry,R3,February,0,LNG,10,30,Calm,70",
    "V3,Ferry,R3,February,0,LNG,0,0,Calm,70",
    "V4,Tug,R2,jan,10,HFO,NA,600,,",
    "V5,Tug,R2,,10,,300,500,Moderate,75",
    "V6,Ferry,R1,January,0,MGO,-5,-15,Calm,60",
]
# Expected ship ID, fuel grade, CO2 grade and month key for each line.
EXPECTED_FACTS = [
    ("V1", "A", "A", 1),
    ("V1", "B", "B", 2),
    ("V2", "C", "C", 1),
    ("V2", "C", "C", 1),
    ("V3", "C", "C", 3),
    ("V3", "C", "C", 3),
    ("V4", "C", "B", 4),
    ("V5", "B", "A", 5),
    ("V6", "A", "A", 2),
]
FACT_COLUMNS = ("ship_id", "eff_grade", "co2_grade", "month_id")
NUMBERED_FACTS = [
    (fact_id, *fact) for fact_id, fact in enumerate(EXPECTED_FACTS, start=1)
]


def write_csv(
    directory: Path, file_name: str, lines: list[str], header: str = HEADER
) -> str:
    """Write a CSV file to the directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_text(
        "\n".join([header, *lines]) + "\n", encoding="utf-8"
    )
    return str(directory)


def create_dataset_df(
    spark: SparkSession, dataset_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the dataset's schema, filling missing columns with nulls."""
    return spark.createDataFrame(
        dataset_table(dataset_name, rows), SCHEMAS[dataset_name]
    )
