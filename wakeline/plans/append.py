"""Incremental warehouse load: insert new dimension keys and append facts with sequential IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds
from wakeline.operators.hot_groups import Sample
from wakeline.plans import star
from wakeline.plans.star import (
    DIMENSION_KEYS,
    FACTS,
    MONTHS,
    ROUTES,
    SHIPS,
    SOURCE_ORDER,
)
from wakeline.plans.warehouse import Warehouse
from wakeline.session import run_concurrently
from wakeline.sources.scratch import materialize_with_count


def append_records(
    warehouse: Warehouse,
    records: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    tag: str = "",
    sample: Sample | None = None,
) -> None:
    """Append every record as a fact, without updating existing dimension rows or truncating strings.

    The append is atomic across tables and idempotent per ``tag``. Dimensions with no new keys are skipped.
    Passing a ``sample`` that covers the records avoids the scan that plans partitioning for ID assignment.
    """
    if tag and warehouse.holds(tag):
        return

    def materialize_or_none(df: DataFrame) -> DataFrame | None:
        materialized, count = materialize_with_count(df)
        return materialized if count else None

    def find_new_rows(dimension: str, df: DataFrame) -> DataFrame | None:
        key = DIMENSION_KEYS[dimension]
        return materialize_or_none(
            df.filter(F.isnotnull(key)).join(
                warehouse.read(dimension), key, "left_anti"
            )
        )

    existing_months = warehouse.read(MONTHS)
    last_month_id = warehouse.last_month_id()
    labels = star.extract_dimension_labels(
        records, order_by, star.build_source_slices(records, order_by, sample)
    )
    numbered_records, last_id, *new_rows = run_concurrently(
        warehouse.spark,
        lambda: star.numbered(records, order_by, labels.record_count, labels.slices),
        warehouse.last_fact_id,
        lambda: find_new_rows(
            SHIPS, star.get_first_reported_ships(labels.ships, order_by)
        ),
        lambda: find_new_rows(ROUTES, star.routes(labels.routes)),
        lambda: materialize_or_none(
            star.months(labels.months, order_by, existing_months, last_month_id)
        ),
    )
    inserts = {
        name: df
        for name, df in zip((SHIPS, ROUTES, MONTHS), new_rows)
        if df is not None
    }
    months = (
        existing_months.unionByName(inserts[MONTHS])
        if MONTHS in inserts
        else existing_months
    )
    facts = star.build_keyed_facts(numbered_records, months, last_id, thresholds)
    high_water_marks = {
        "last_id": last_id + labels.record_count,
        "last_month_id": last_month_id,
    }
    warehouse.append(inserts | {FACTS: facts}, tag, high_water_marks)
