"""Maintenance operations for a populated warehouse. Each is atomic and idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds, with_grades
from wakeline.functions.numeric import all_of
from wakeline.operators.hot_groups import Sample, draw_sample
from wakeline.operators.joins import lookup
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.reshape import replace_nans_with_nulls
from wakeline.plans.append import append_records
from wakeline.plans.star import FACTS, MONTHS, SHIPS
from wakeline.plans.warehouse import ParquetWarehouse
from wakeline.schema import FACT_VALUE_COLUMNS
from wakeline.sources.scratch import materialize

# Source records have no natural key, so they are matched on all columns recoverable from a stored fact.
RECORD_CONTENT_COLUMNS = ("ship_id", "route_id", "month", *FACT_VALUE_COLUMNS)
_FACT_CONTENT_COLUMNS = ("ship_id", "route_id", "month_id", *FACT_VALUE_COLUMNS)
_SHIP_ATTRIBUTES = ("ship_type", "fuel_type")


def regrade_facts(
    warehouse: ParquetWarehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Rewrite the fact table with recomputed KPIs and grades. Run this whenever the thresholds change."""
    warehouse.rewrite({FACTS: with_grades(warehouse.read(FACTS), thresholds)})


def find_unloaded_records(
    records: DataFrame,
    facts: DataFrame,
    months: DataFrame,
    sample: Sample | None = None,
) -> DataFrame:
    """Return the source records missing from the fact table (a multiset difference).

    If n facts share the same content, the first n matching records count as loaded. A running total
    per group adds -1 for each fact, then +1 for each record; records with a positive total are new.
    ``sample`` is an optional precomputed sample of ``records``. It only affects partitioning.
    """
    facts_with_month = lookup(facts, months.select("month_id", "month"), ["month_id"])
    fact_entries = facts_with_month.select(
        *RECORD_CONTENT_COLUMNS, F.col("id").alias("src_seq"), F.lit(-1).alias("sign")
    )
    record_sample = sample or _sample_records(records)
    fact_sample = draw_sample(fact_entries)
    row_count = record_sample.row_count + fact_sample.row_count
    combined_sample = Sample(
        _build_balance_entries(record_sample.rows, fact_sample.rows),
        fact_sample.fraction,
        row_count,
    )
    by_content = OrderedGroups.of(
        _build_balance_entries(records, fact_entries),
        RECORD_CONTENT_COLUMNS,
        ["sign", "src_seq"],
        sample=combined_sample,
    )
    with_balance = by_content.running_totals({"balance": F.col("sign")}).rows
    return with_balance.filter(F.col("balance") > 0).select(*records.columns)


def _build_balance_entries(records: DataFrame, fact_entries: DataFrame) -> DataFrame:
    return replace_nans_with_nulls(
        records.withColumn("sign", F.lit(1)).unionByName(
            fact_entries, allowMissingColumns=True
        )
    )


def _sample_records(records: DataFrame) -> Sample:
    return draw_sample(records.select("src_seq", *RECORD_CONTENT_COLUMNS))


def append_unloaded(
    warehouse: ParquetWarehouse,
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Reconcile a re-read source with the warehouse by appending the missing records, and return them."""
    facts = warehouse.read(FACTS)
    months = warehouse.read(MONTHS)
    sample = _sample_records(records)
    missing_records = materialize(find_unloaded_records(records, facts, months, sample))
    append_records(warehouse, missing_records, thresholds=thresholds, sample=sample)
    return missing_records


def find_reloaded_facts(facts: DataFrame) -> DataFrame:
    """Return facts duplicated from an earlier load, with the ID of the first occurrence as ``kept_id``.

    Duplicates within the earliest load are legitimate and are excluded, as are facts with no load timestamp.
    """
    timestamped = replace_nans_with_nulls(
        facts.select("id", "created_at", *_FACT_CONTENT_COLUMNS)
    ).filter(F.isnotnull("created_at"))
    load_ranges = timestamped.groupBy(*_FACT_CONTENT_COLUMNS).agg(
        F.min(F.struct("created_at", "id")).alias("first"),
        F.max("created_at").alias("last_load"),
    )
    reloaded = load_ranges.filter(F.col("last_load") > F.col("first.created_at")).drop(
        "last_load"
    )
    candidates = lookup(
        timestamped, reloaded, _FACT_CONTENT_COLUMNS, "inner", match_nulls=True
    )
    duplicates = candidates.filter(F.col("created_at") > F.col("first.created_at"))
    return duplicates.select(
        "id", "ship_id", "created_at", F.col("first.id").alias("kept_id")
    )


def purge_reloaded_facts(warehouse: ParquetWarehouse) -> DataFrame:
    """Delete facts duplicated from an earlier load, and return the deleted rows."""
    duplicates = materialize(find_reloaded_facts(warehouse.read(FACTS)))
    warehouse.remove_facts(duplicates)
    return duplicates


def merge_ships(ships: DataFrame, records: DataFrame) -> DataFrame:
    """Return existing and incoming ships with their latest non-null type and fuel, and the merge ``action``."""
    last_seen = (
        records.filter(F.isnotnull("ship_id"))
        .groupBy("ship_id", *_SHIP_ATTRIBUTES)
        .agg(F.max("src_seq").alias("src_seq"))
    )
    latest = last_seen.groupBy("ship_id").agg(
        *[
            F.max_by(name, F.when(F.isnotnull(name), F.col("src_seq"))).alias(
                f"latest_{name}"
            )
            for name in _SHIP_ATTRIBUTES
        ]
    )
    merged_cols = {
        name: F.coalesce(f"latest_{name}", name) for name in _SHIP_ATTRIBUTES
    }
    is_unchanged = all_of(
        value.eqNullSafe(F.col(name)) for name, value in merged_cols.items()
    )
    action = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    joined = ships.withColumn("is_stored", F.lit(True)).join(latest, "ship_id", "full")
    return joined.select(
        "ship_id",
        *[value.alias(name) for name, value in merged_cols.items()],
        action.alias("action"),
    )


def upsert_ships(warehouse: ParquetWarehouse, records: DataFrame) -> DataFrame:
    """Upsert ships from the records into the ship dimension, and return it with each row's merge action."""
    merged = materialize(merge_ships(warehouse.read(SHIPS), records))
    warehouse.rewrite({SHIPS: merged})
    return merged
