"""Transform flat fuel records into a star schema: graded facts with ship, route and month dimensions.

``order_by`` lists the columns that define source order, such as ``src_seq`` or file name and line
number. It determines how month surrogate keys are assigned and which record supplies a ship's attributes.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.dates import month_number
from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds, with_grades
from wakeline.operators.dedup import keep_first_labels
from wakeline.operators.hot_groups import Sample, draw_sample
from wakeline.operators.joins import null_safe_join, lookup
from wakeline.operators.ordered import OrderedGroups, number_by_counter, number_rows
from wakeline.schema import FACT_VALUE_COLUMNS, GRADES, KPIS, SHIP_COLUMNS
from wakeline.sources.csv_files import FILE_ORDER
from wakeline.sources.scratch import materialize, materialize_with_count

SHIPS = "ship_dimension"
ROUTES = "route_dimension"
MONTHS = "month_dimension"
FACTS = "fuel_fact"
DIMENSION_KEYS = {SHIPS: "ship_id", ROUTES: "route_id", MONTHS: "month_id"}
PRIMARY_KEYS = DIMENSION_KEYS | {FACTS: "id"}

SOURCE_ORDER = ("src_seq",)

# Maps table name to DataFrame, with dimensions ordered before facts.
Star = dict[str, DataFrame]


class DimensionLabels(NamedTuple):
    """Distinct labels for each dimension, with the source position of their first occurrence.

    Building a dimension from these gives the same result as building it from all records.
    """

    ships: DataFrame
    routes: DataFrame
    months: DataFrame
    record_count: int
    # The source slices with their row counts, if slices were provided.
    slices: OrderedGroups | None = None


def get_ship_variants(records: DataFrame) -> DataFrame:
    """Return the distinct combinations of ship, type and fuel. A ship may have multiple rows."""
    return records.select(*SHIP_COLUMNS).distinct()


def get_first_reported_ships(
    records: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Return one row per ship with the type and fuel from its first record, even if they are null."""
    return keep_first_labels(
        records, ["ship_id"], ["ship_type", "fuel_type"], order_by
    ).select(*SHIP_COLUMNS)


def routes(records: DataFrame) -> DataFrame:
    """Return the distinct routes in the records."""
    return records.select("route_id").distinct()


def get_month_labels(
    records: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Return each distinct month label, including null, with the source position of its first occurrence."""
    return keep_first_labels(records, ["month"], [], order_by)


def build_source_slices(
    records: DataFrame, order_by: Sequence[str], sample: Sample | None = None
) -> OrderedGroups | None:
    """Range-partition the records into slices for :func:`numbered`. Return None for ``FILE_ORDER``, which needs none."""
    if tuple(order_by) == FILE_ORDER:
        return None
    return OrderedGroups.of(
        records, [], order_by, sample=sample or draw_sample(records.select(*order_by))
    )


def extract_dimension_labels(
    records: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    slices: OrderedGroups | None = None,
) -> DimensionLabels:
    """Extract the distinct labels for all three dimensions in a single scan.

    If ``slices`` from :func:`build_source_slices` is provided, the same scan counts the records per slice.
    """
    *leading_order_cols, last_order_col = order_by
    label_cols = {SHIPS: SHIP_COLUMNS, ROUTES: ["route_id"], MONTHS: ["month"]}
    if slices:
        records, label_cols = slices.sliced, label_cols | {FACTS: [slices.slice_column]}
    all_label_cols = [name for cols in label_cols.values() for name in cols]
    table_name = F.coalesce(
        *[F.when(F.grouping(cols[0]) == 0, name) for name, cols in label_cols.items()]
    )
    aggregated = records.groupingSets(
        [[*cols, *leading_order_cols] for cols in label_cols.values()],
        *all_label_cols,
        *leading_order_cols
    ).agg(
        table_name.alias("table"),
        F.min(last_order_col).alias(last_order_col),
        F.count("*").alias("records"),
    )
    first_seen = aggregated.select(
        "table", *all_label_cols, F.struct(*order_by).alias("place"), "records"
    )
    if leading_order_cols:
        by_label = first_seen.groupBy("table", *all_label_cols)
        first_seen = by_label.agg(
            F.min("place").alias("place"), F.sum("records").alias("records")
        )
    first_seen = materialize(first_seen)
    rows_by_table = {
        name: first_seen.filter(F.col("table") == name) for name in label_cols
    }
    dimension_labels = [
        rows_by_table[name].select(*label_cols[name], "place.*")
        for name in (SHIPS, ROUTES, MONTHS)
    ]
    if not slices:
        return DimensionLabels(
            *dimension_labels,
            rows_by_table[MONTHS].agg(F.sum("records")).first()[0] or 0
        )
    # Safe to collect: there are at most two slices per boundary, and MAX_SLICES caps the boundaries at any input size.
    slice_sizes = dict(
        rows_by_table[FACTS].select(slices.slice_column, "records").collect()
    )
    return DimensionLabels(
        *dimension_labels,
        sum(slice_sizes.values()),
        replace(slices, slice_sizes=slice_sizes)
    )


def months(
    records: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    existing: DataFrame | None = None,
    last_id: int = 0,
) -> DataFrame:
    """Assign surrogate keys after ``last_id`` to month labels not in ``existing``, in order of first occurrence."""
    labels = get_month_labels(records, order_by)
    if existing is not None:
        labels = null_safe_join(
            labels, existing.select("month"), ["month"], "left_anti"
        )
    labels, label_count = materialize_with_count(labels)
    keyed_labels = number_rows(labels, order_by, "month_id", last_id, label_count)
    return keyed_labels.select(
        "month_id", "month", month_number("month").alias("month_num")
    )


def with_month_id(records: DataFrame, month_dim: DataFrame) -> DataFrame:
    """Add ``month_id`` with a null-safe join on the month label, using the lowest key if several match."""
    month_keys = month_dim.groupBy("month").agg(F.min("month_id").alias("month_id"))
    return lookup(records, month_keys, ["month"], match_nulls=True)


def select_fact_columns(
    records: DataFrame, *extra_cols: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute KPIs and grades, then select the fact columns followed by ``extra_cols``."""
    return with_grades(records, thresholds).select(
        "ship_id", "route_id", *FACT_VALUE_COLUMNS, *KPIS, *GRADES, *extra_cols
    )


def with_load_time(facts: DataFrame) -> DataFrame:
    """Add the same UTC ``created_at`` timestamp to all facts, as a literal so it is stable across task retries."""
    now = datetime.now(UTC).replace(tzinfo=None)
    return facts.withColumn("created_at", F.lit(now.isoformat()).cast("timestamp_ntz"))


def numbered(
    records: DataFrame,
    order_by: Sequence[str],
    record_count: int,
    slices: OrderedGroups | None = None,
) -> DataFrame:
    """Add a sequential ``id`` in source order, starting at 1. No sort is needed for ``FILE_ORDER``."""
    if tuple(order_by) == FILE_ORDER:
        return number_by_counter(records, order_by, "id")
    return (
        (slices or OrderedGroups.of(records, [], order_by, record_count))
        .numbered("id")
        .rows
    )


def build_keyed_facts(
    records: DataFrame,
    month_dim: DataFrame,
    last_id: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build facts to append from :func:`numbered` records, with grades, a load timestamp and IDs after ``last_id``."""
    keyed_records = with_month_id(
        records.withColumn("id", F.col("id") + last_id), month_dim
    )
    return with_load_time(
        select_fact_columns(keyed_records, "month_id", "id", thresholds=thresholds)
    )


def build_dimensions(
    records: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> Star:
    """Build the ship, route and month dimensions from these records alone."""
    month_dim = months(records, order_by).select(
        "month", "month_num", F.col("month_id").cast("int")
    )
    return {
        SHIPS: get_ship_variants(records),
        ROUTES: routes(records),
        MONTHS: month_dim,
    }


def build_star(
    records: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Star:
    """Build the star schema without fact IDs or load timestamps. Every record becomes a fact, including duplicates."""
    dimensions = build_dimensions(records, order_by)
    return dimensions | {
        FACTS: select_fact_columns(
            with_month_id(records, dimensions[MONTHS]),
            "month_id",
            thresholds=thresholds,
        )
    }
