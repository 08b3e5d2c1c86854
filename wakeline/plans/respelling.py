"""Deduplicate ship, route and month dimension rows whose labels differ only in case or surrounding spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.text import folded
from wakeline.operators.joins import lookup
from wakeline.operators.reshape import union_all
from wakeline.plans import star
from wakeline.plans.star import DIMENSION_KEYS, FACTS, MONTHS, ROUTES, SHIPS
from wakeline.plans.warehouse import ParquetWarehouse, Warehouse
from wakeline.quality.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from wakeline.quality.labels import replacements, apply_spelling_corrections
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.table import Table


def refresh_with_normalized_labels(
    warehouse: Warehouse,
    records: DataFrame,
    log: Table,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Rebuild the star schema using each label's most frequent spelling, and write the replacements to ``log``.

    Each ship has one row, taken from its first record. Facts keep their ``src_seq`` and ``corrections`` count.
    """
    with scratch_scope():
        corrections = replacements(records)
        cleaned = materialize(apply_spelling_corrections(records, corrections))
        months = star.months(cleaned).withColumn(
            "month_id", F.col("month_id").cast("int")
        )
        keyed_records = star.with_month_id(cleaned, months)
        log.append_once(
            corrections.select("column_name", "spelling", "preferred", "records")
        )
        warehouse.replace(
            {
                SHIPS: star.get_first_reported_ships(cleaned).dropna(subset="ship_id"),
                ROUTES: star.routes(cleaned).dropna(),
                MONTHS: months,
                FACTS: star.select_fact_columns(
                    keyed_records,
                    "month_id",
                    "src_seq",
                    "corrections",
                    thresholds=thresholds,
                ),
            }
        )


def repair_keys(warehouse: ParquetWarehouse, records: DataFrame, log: Table) -> None:
    """Merge spelling variants in each dimension, insert missing rows, and remap the facts' foreign keys.

    An inserted ship takes its attributes from its first record, if any. Merged and inserted keys are written
    to ``log``. If any key violation would remain, ``ValueError`` is raised and nothing is written.
    """
    with scratch_scope():
        facts, repaired, log_entries = warehouse.read(FACTS), {}, []
        for name, key in DIMENSION_KEYS.items():
            dimension = warehouse.read(name)
            key_mapping = materialize(
                _resolve_surviving_keys(dimension, warehouse.read(FACTS), key)
            )
            merged_keys = key_mapping.filter(F.col(key) != F.col("survivor")).select(
                key, "survivor"
            )
            new_keys = key_mapping.filter(
                (F.col(key) == F.col("survivor")) & ~F.col("is_stored")
            ).select(key)
            new_rows = (
                new_keys.join(star.get_first_reported_ships(records), key, "left")
                if name == SHIPS
                else new_keys
            )
            retained_rows = dimension.join(merged_keys, key, "left_anti")
            repaired[name] = materialize(
                retained_rows.unionByName(new_rows, allowMissingColumns=True)
            )
            facts = (
                lookup(facts, merged_keys, [key])
                .withColumn(key, F.coalesce("survivor", key))
                .drop("survivor")
            )
            log_entries.append(
                _build_log_entries(
                    name, merged_keys.unionByName(new_keys, allowMissingColumns=True)
                )
            )
        repaired[FACTS] = facts

        for violations in (
            find_primary_key_violations(repaired, {}),
            find_foreign_key_violations(repaired),
        ):
            if violation := violations.first():
                raise ValueError(
                    f"the repaired star would break a key: {violation.asDict()}"
                )
        log.append_once(union_all(log_entries))
        warehouse.rewrite(repaired)


def enrich_facts(warehouse: Warehouse) -> DataFrame:
    """Join ship and month attributes onto the fact table."""
    with_ships = lookup(warehouse.read(FACTS), warehouse.read(SHIPS), ["ship_id"])
    return lookup(with_ships, warehouse.read(MONTHS), ["month_id"])


def _resolve_surviving_keys(
    dimension: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Map every key in the dimension or facts to the canonical key (``survivor``) among its spelling variants.

    ``is_stored`` flags keys that already exist in the dimension.
    """
    reference_counts = facts.dropna(subset=key).groupBy(key).count()
    keys = dimension.withColumn("is_stored", F.lit(True)).join(
        reference_counts, key, "full"
    )
    if key == "month_id":
        label_col = "month"
        sort_key = F.struct(F.isnull("month_num"), key)
    else:
        label_col = key
        sort_key = F.struct(~F.col("is_stored"), -F.col("count"), key)
    keys = materialize(
        keys.fillna({"is_stored": False, "count": 0}).withColumn(
            "folded", folded(label_col)
        )
    )
    canonical_keys = keys.groupBy("folded").agg(
        F.min_by(key, sort_key).alias("survivor")
    )
    canonical_key = F.coalesce("survivor", key).alias("survivor")
    return keys.join(canonical_keys, "folded", "left").select(
        key, "is_stored", canonical_key
    )


def _build_log_entries(table_name: str, changes: DataFrame) -> DataFrame:
    key, canonical_key = (F.col(name).cast("string") for name in changes.columns)
    action = F.when(canonical_key.isNull(), "added").otherwise("merged")
    return changes.select(
        F.lit(table_name).alias("table_name"),
        key.alias("key_value"),
        action.alias("action"),
        canonical_key.alias("merged_into"),
    )
