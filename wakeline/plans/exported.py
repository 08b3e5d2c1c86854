"""Read and restore the star schema export in a data directory without modifying the export."""

from pyspark.sql import SparkSession

from wakeline.plans.star import FACTS, MONTHS, ROUTES, SHIPS, Star
from wakeline.plans.warehouse import ParquetWarehouse
from wakeline.sources.datasets import read_dataset
from wakeline.sources.scratch import scratch_folder

_EXPORT_DATASET_NAMES = {
    SHIPS: "stored_ships",
    ROUTES: "stored_routes",
    MONTHS: "stored_months",
    FACTS: "stored_facts",
}


def read_exported_star(spark: SparkSession, data_dir: str, *tables: str) -> Star:
    """Read the given tables from the export, or all four by default."""
    return {
        table: read_dataset(spark, data_dir, _EXPORT_DATASET_NAMES[table])
        for table in tables or _EXPORT_DATASET_NAMES
    }


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create a temporary warehouse with no tables, scoped to the application's lifetime."""
    return ParquetWarehouse(spark, scratch_folder(spark, "warehouse"))


def restore_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> ParquetWarehouse:
    """Load the given exported tables, or all four by default, into a new scratch warehouse."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create()
    warehouse.append(read_exported_star(spark, data_dir, *tables))
    return warehouse
