"""Denormalize the star schema for dashboards."""

from pyspark.sql import DataFrame

from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds, with_grades
from wakeline.operators.joins import lookup
from wakeline.schema import FACT_VALUE_COLUMNS, GRADES, KPIS, SHIP_COLUMNS
from wakeline.sources.table import Table


def denormalize_facts(
    facts: DataFrame,
    ships: DataFrame,
    months: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add grades and ship and month attributes to every fact. Attributes are null for unmatched join keys."""
    enriched = lookup(lookup(facts, ships, ["ship_id"]), months, ["month_id"])
    graded = with_grades(enriched, thresholds)
    return graded.select(
        "id",
        *SHIP_COLUMNS,
        "route_id",
        "month",
        "month_num",
        *FACT_VALUE_COLUMNS,
        *KPIS,
        *GRADES
    )


def publish_by_month(df: DataFrame, path: str) -> Table:
    """Overwrite the extract at ``path``, partitioned by calendar month so monthly reports can prune partitions."""
    extract = Table(df.sparkSession, path, partition_by=["month_num"])
    extract.replace(df)
    extract.retire()
    return extract
