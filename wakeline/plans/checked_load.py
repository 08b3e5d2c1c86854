"""Strict load: validate all constraints before writing and reject the whole load on any violation."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds
from wakeline.functions.text import stored_length
from wakeline.operators.constraints import (
    truncate_to_max_lengths,
    exceeds_max_length,
    key_violations,
)
from wakeline.operators.reshape import union_all
from wakeline.plans import star
from wakeline.plans.star import (
    DIMENSION_KEYS,
    FACTS,
    MONTHS,
    ROUTES,
    SHIPS,
    SOURCE_ORDER,
    Star,
)
from wakeline.plans.warehouse import Warehouse
from wakeline.schema import LABELS, get_max_lengths
from wakeline.session import run_concurrently
from wakeline.sources.csv_files import FILE_ORDER, extract
from wakeline.sources.scratch import materialize, scratch_scope
from wakeline.sources.table import Table
from wakeline.sources.text_lines import read_lines

log = logging.getLogger(__name__)

# Name of the quarantine table for records that fail row-level validation.
UNSTORABLE_RECORDS = "unstorable_records"

_CONSTRAINTS = {
    "key_violations": "primary key",
    "orphans": "foreign key",
    "width_violations": "text width",
}
_AUDIT_COUNT_COLUMNS = ("incoming_rows", *_CONSTRAINTS, "rows_before")


class ConstraintViolationError(Exception):
    """Raised before any write when a load would violate a constraint. ``audit`` holds the counts per table."""

    def __init__(self, violations: Sequence[str], audit: DataFrame):
        super().__init__(f"load refused: {'; '.join(violations)}")
        self.audit = audit


@dataclass(frozen=True)
class LoadReport:
    """Counts of rejected files, extracted rows and quarantined rows for a load."""

    refused_files: int
    extracted_rows: int
    quarantined_rows: int


def checked_load(
    source_path: str,
    warehouse: Warehouse,
    quarantine: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    check_quotes: bool = False,
) -> LoadReport:
    """Validate and load the CSV files at ``source_path``, creating the warehouse if needed.

    Malformed files and invalid records are written to the ``quarantine`` directory with rejection reasons.
    Keys that already exist raise :class:`ConstraintViolationError`, so reloading the same files writes nothing.
    An interrupted load can be retried without duplicating quarantine entries.
    """
    with scratch_scope():
        extraction = extract(read_lines(warehouse.spark, source_path), check_quotes)
        valid_records, invalid_records = split_valid_records(extraction.records)
        invalid_records = materialize(invalid_records)

        def write_quarantine() -> None:
            extraction.report_faults(quarantine)
            Table(warehouse.spark, f"{quarantine}/{UNSTORABLE_RECORDS}").append_once(
                invalid_records
            )

        audit = strict_append(
            warehouse,
            valid_records,
            FILE_ORDER,
            thresholds,
            once_checked=write_quarantine,
        )
        loaded_count = audit.filter(F.col("table_name") == FACTS).first().incoming_rows
        quarantined_count = invalid_records.count()
        report = LoadReport(
            extraction.refused_files.count(),
            loaded_count + quarantined_count,
            quarantined_count,
        )
    log.info("loaded %s: %s", source_path, report)
    return report


def split_valid_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows and invalid rows with a rejection ``reason``.

    In valid rows, trailing spaces beyond a column's maximum length are truncated.
    """
    validated = records.withColumn("reason", _quarantine_reason())
    valid_records = truncate_to_max_lengths(
        validated.filter(F.isnull("reason")).drop("reason"), get_max_lengths(LABELS)
    )
    return valid_records, validated.filter(F.isnotnull("reason"))


def strict_append(
    warehouse: Warehouse,
    records: DataFrame,
    order_by: Sequence[str] = SOURCE_ORDER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    once_checked: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Build a star schema from the records alone, with one row per ship, append it, and return the audit.

    Raises :class:`ConstraintViolationError` if the append would violate a constraint.
    ``once_checked`` is called after validation passes and before anything is appended.
    """
    warehouse.create()
    labels = star.extract_dimension_labels(records, order_by)
    numbered_records, ships, routes, months = run_concurrently(
        warehouse.spark,
        lambda: star.numbered(records, order_by, labels.record_count),
        lambda: materialize(star.get_first_reported_ships(labels.ships, order_by)),
        lambda: materialize(star.routes(labels.routes)),
        lambda: star.months(labels.months, order_by),
    )
    dimensions = {SHIPS: ships, ROUTES: routes, MONTHS: months}
    facts = star.select_fact_columns(
        star.with_month_id(records, months), "month_id", thresholds=thresholds
    )
    audit = _enforce_constraints(audit_append(warehouse, dimensions | {FACTS: facts}))
    once_checked()
    last_id = warehouse.last_fact_id()
    keyed_facts = star.build_keyed_facts(numbered_records, months, last_id, thresholds)
    warehouse.append(
        dimensions | {FACTS: keyed_facts},
        highest_keys={"last_id": last_id + labels.record_count},
    )
    return audit


def audit_append(warehouse: Warehouse, incoming: Star) -> DataFrame:
    """Return one row per table with incoming and existing row counts and violation counts by constraint type.

    Fact IDs aren't checked: they are assigned above the current maximum, so they can't conflict.
    """
    existing = {name: warehouse.read(name) for name in incoming}
    totals = [
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
        for count_col in _AUDIT_COUNT_COLUMNS
    ]

    def select_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
        return df.selectExpr(
            *[
                f"bigint({count_exprs.get(name, 0)}) AS {name}"
                for name in _AUDIT_COUNT_COLUMNS
            ]
        )

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        flagged = df.withColumn(
            "too_wide", exceeds_max_length(get_max_lengths(df.columns))
        )
        partial_counts = [select_counts(existing[name], rows_before="1")]
        if name == FACTS:
            # Each fact references every dimension once, so sum over just one dimension to avoid double counting.
            is_ship_dim = f"int(dimension = '{SHIPS}')"
            count_exprs = {
                "incoming_rows": f"facts * {is_ship_dim}",
                "width_violations": f"too_wide * {is_ship_dim}",
            }
            partial_counts.append(
                select_counts(
                    _count_fact_references(flagged, existing, incoming),
                    orphans="facts * int(is_dangling)",
                    **count_exprs,
                )
            )
        else:
            pk_violations = key_violations(existing[name], df, DIMENSION_KEYS[name])
            partial_counts.append(
                select_counts(flagged, incoming_rows="1", width_violations="too_wide")
            )
            partial_counts.append(
                select_counts(pk_violations, key_violations="incoming_rows")
            )
        return union_all(partial_counts).agg(F.lit(name).alias("table_name"), *totals)

    return union_all(audit_table(name, df) for name, df in incoming.items())


def _count_fact_references(facts: DataFrame, *stars: Star) -> DataFrame:
    """Count ``facts`` and ``too_wide`` rows per ``dimension`` and key in a single scan.

    ``is_dangling`` flags non-null foreign keys with no matching dimension row in any of ``stars``.
    """
    key_structs = {
        name: F.struct(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key")
        )
        for name, key in DIMENSION_KEYS.items()
    }
    dimension_keys = union_all(
        tables[name].select(F.inline(F.array(key)))
        for tables in stars
        for name, key in key_structs.items()
    )
    by_key = facts.select(F.inline(F.array(*key_structs.values())), "too_wide").groupBy(
        "dimension", "key"
    )
    reference_counts = by_key.agg(
        F.count("*").alias("facts"), F.count_if("too_wide").alias("too_wide")
    )
    joined = reference_counts.join(
        dimension_keys.distinct().withColumn("is_known", F.lit(True)),
        ["dimension", "key"],
        "left",
    )
    return joined.withColumn("is_dangling", F.isnotnull("key") & F.isnull("is_known"))


def _enforce_constraints(audit: DataFrame) -> DataFrame:
    """Collect the audit (one row per table) and return it as a DataFrame, raising on any violation."""
    counts = audit.toArrow()
    collected_audit = audit.sparkSession.createDataFrame(counts)
    violations = [
        f"{constraint} of {row['table_name']} broken {row[count_col]} times"
        for row in counts.to_pylist()
        for count_col, constraint in _CONSTRAINTS.items()
        if row[count_col]
    ]
    if violations:
        raise ConstraintViolationError(violations, collected_audit)
    return collected_audit


def _quarantine_reason() -> Column:
    null_key_checks = [
        F.when(F.isnull(key), f"{key} is null") for key in ("ship_id", "route_id")
    ]
    length_checks = [
        F.when(
            stored_length(name) > max_length, f"{name} exceeds {max_length} characters"
        )
        for name, max_length in get_max_lengths(LABELS).items()
    ]
    return F.coalesce(*null_key_checks, *length_checks)
