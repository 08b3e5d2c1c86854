"""Star schema modelling, load and maintenance jobs that run against a data directory.

Jobs that write use a scratch warehouse and return the results read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import dates
from wakeline.functions.kpis import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    with_grades,
    with_kpis,
)
from wakeline.operators.ordered import number_rows
from wakeline.plans import dashboard, maintenance, respelling, star
from wakeline.plans.append import append_records
from wakeline.plans.checked_load import (
    ConstraintViolationError,
    checked_load,
    strict_append,
)
from wakeline.plans.exported import restore_warehouse, create_scratch_warehouse
from wakeline.plans.star import DIMENSION_KEYS, FACTS, MONTHS, SHIPS, SOURCE_ORDER
from wakeline.plans.warehouse import DatabaseWarehouse, highest
from wakeline.schema import KPIS, SHIP_COLUMNS, SOURCE_COLUMNS
from wakeline.sources.datasets import dataset_path, read_dataset, read_datasets
from wakeline.sources.scratch import materialize, scratch_folder

# The embedded database doesn't require a host or password.
_EMBEDDED_DB_SETTINGS = {
    "DB_USER": "app",
    "DB_PASSWORD": "",
    "DB_HOST": "embedded",
    "DB_NAME": "fleet",
}
_DIMENSION_COLUMNS = (*SHIP_COLUMNS, "route_id", "month_id", "month", "month_num")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "voyages").select("src_seq", *SOURCE_COLUMNS)


def kpi_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both KPIs for each record, with its ship, distance and fuel consumption."""
    return with_kpis(_read_records(spark, data_dir)).select(
        "src_seq", "ship_id", "distance", "fuel_consumption", *KPIS
    )


def fuel_per_nm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute litres of fuel per nautical mile for each record."""
    return with_kpis(_read_records(spark, data_dir)).select(
        "src_seq", "fuel_consumption", "distance", "fuel_per_nm"
    )


def co2_per_nm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilograms of CO2 per nautical mile for each record."""
    return with_kpis(_read_records(spark, data_dir)).select(
        "src_seq", "co2_emissions", "distance", "co2_per_nm"
    )


def eff_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fuel efficiency grade for each record."""
    return with_grades(_read_records(spark, data_dir)).select(
        "src_seq", "fuel_per_nm", "eff_grade"
    )


def co2_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the emissions grade for each record."""
    return with_grades(_read_records(spark, data_dir)).select(
        "src_seq", "co2_per_nm", "co2_grade"
    )


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's month label into a calendar month number, where the label is valid."""
    return _read_records(spark, data_dir).select(
        "src_seq", "month", dates.month_number("month").alias("month_num")
    )


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's graded fact columns, before the month label is replaced by a surrogate key."""
    return star.select_fact_columns(_read_records(spark, data_dir), "month", "src_seq")


def ship_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-refresh ship dimension, with every distinct combination of ship, type and fuel."""
    return star.get_ship_variants(_read_records(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ship dimension deduplicated by ``ship_id``, keeping each ship's first record."""
    return star.get_first_reported_ships(_read_records(spark, data_dir))


def route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes in the source records."""
    return star.routes(_read_records(spark, data_dir))


def months_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month label with the sequence number of its first occurrence."""
    return star.get_month_labels(_read_records(spark, data_dir)).withColumnRenamed(
        "src_seq", "first_seq"
    )


def month_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension with calendar month numbers and surrogate keys in order of first occurrence."""
    return star.build_dimensions(_read_records(spark, data_dir))[MONTHS].select(
        "month_id", "month", "month_num"
    )


def month_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the month surrogate key for each record. A null label also has a key."""
    records = _read_records(spark, data_dir)
    return star.with_month_id(records, star.build_dimensions(records)[MONTHS]).select(
        "src_seq", "month", "month_id"
    )


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the source records and return its fact table."""
    return star.build_star(_read_records(spark, data_dir))[FACTS]


def fact_serial_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact ID each record would be assigned, continuing from the maximum existing ID."""
    last_id = highest(read_dataset(spark, data_dir, "stored_facts"), "id")
    return number_rows(
        _read_records(spark, data_dir).select("src_seq"), SOURCE_ORDER, "id", last_id
    )


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records as a new load, and return the ID range and fact count per load timestamp."""
    warehouse = restore_warehouse(spark, data_dir)
    append_records(warehouse, _read_records(spark, data_dir))
    by_load = warehouse.read(FACTS).groupBy("created_at")
    load_stats = by_load.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("facts"),
    )
    return load_stats.select(
        "first_id", "last_id", "facts", F.isnotnull("created_at").alias("stamped")
    )


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse's data and schemas from the source records, and describe the tables."""
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.replace(star.build_star(_read_records(spark, data_dir)))
    return warehouse.describe().drop("max_length", "is_key")


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records and any new dimension keys to the warehouse, and return row counts per table."""
    warehouse = restore_warehouse(spark, data_dir)
    append_records(warehouse, _read_records(spark, data_dir))
    return warehouse.row_counts()


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the keyed tables, rerun table creation as every load does, and describe them."""
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.create()
    return warehouse.describe()


def checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into an empty warehouse with key constraints, and return its facts."""
    warehouse = create_scratch_warehouse(spark)
    checked_load(
        dataset_path(data_dir, "voyage_csv_lines"), warehouse, quarantine=warehouse.path
    )
    return warehouse.read(FACTS).withColumn("month_id", F.col("month_id").cast("int"))


def append_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict append to the warehouse, and report each table's violations and final row count."""
    warehouse = restore_warehouse(spark, data_dir)
    try:
        audit = strict_append(warehouse, _read_records(spark, data_dir))
    except ConstraintViolationError as exc:
        audit = exc.audit
    counts_after = warehouse.row_counts().withColumnRenamed("table_rows", "rows_after")
    return audit.drop("orphans").join(counts_after, "table_name")


def unloaded_facts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source records missing from the fact table, and return them."""
    warehouse = restore_warehouse(spark, data_dir, MONTHS, FACTS)
    appended = maintenance.append_unloaded(warehouse, _read_records(spark, data_dir))
    return appended.select("src_seq", *maintenance.RECORD_CONTENT_COLUMNS)


def ship_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ship's latest reported type and fuel into the existing ship dimension."""
    return maintenance.upsert_ships(
        restore_warehouse(spark, data_dir, SHIPS), _read_records(spark, data_dir)
    )


def fact_grade_backfill(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Backfill KPIs and grades in the fact table, and return it."""
    warehouse = restore_warehouse(spark, data_dir, FACTS)
    maintenance.regrade_facts(warehouse, thresholds)
    return warehouse.read(FACTS)


def repeated_facts_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete facts duplicated from an earlier load, and return the deleted rows."""
    return maintenance.purge_reloaded_facts(restore_warehouse(spark, data_dir, FACTS))


def clean_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema using each label's most frequent spelling, and return the enriched facts."""
    warehouse = create_scratch_warehouse(spark)
    respelling.refresh_with_normalized_labels(
        warehouse, _read_records(spark, data_dir), log=warehouse.table("replacements")
    )
    return respelling.enrich_facts(warehouse).select(
        "src_seq", *_DIMENSION_COLUMNS, "weather_conditions", "corrections"
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and insert dimension rows to satisfy the key constraints, and return the enriched facts."""
    warehouse = restore_warehouse(spark, data_dir)
    respelling.repair_keys(
        warehouse, _read_records(spark, data_dir), log=warehouse.table("key_repairs")
    )
    foreign_keys = F.struct(*DIMENSION_KEYS.values())
    original_keys = read_dataset(spark, data_dir, "stored_facts").select(
        "id", foreign_keys.alias("old_keys")
    )
    keys_changed = ~foreign_keys.eqNullSafe(F.col("old_keys"))
    facts = respelling.enrich_facts(warehouse).join(original_keys, "id")
    return facts.select("id", *_DIMENSION_COLUMNS, keys_changed.alias("repointed"))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported star schema as one denormalized table with grades, and return it."""
    denormalized = dashboard.denormalize_facts(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships", "stored_months")
    )
    return dashboard.publish_by_month(
        denormalized, scratch_folder(spark, "dashboard")
    ).read()
