"""Tests for loading CSV files from disk. All lines, including malformed ones, are synthetic."""

from math import inf

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.records import (
    FACT_COLUMNS,
    LINES,
    NUMBERED_FACTS,
    create_dataset_df,
    write_csv,
)
from wakeline.plans.checked_load import (
    UNSTORABLE_RECORDS,
    ConstraintViolationError,
    LoadReport,
    audit_append,
    checked_load,
)
from wakeline.plans.exported import read_exported_star
from wakeline.plans.star import (
    FACTS,
    MONTHS,
    ROUTES,
    SHIPS,
    build_star,
    extract_dimension_labels,
)
from wakeline.plans.warehouse import ParquetWarehouse
from wakeline.quality.keys import find_foreign_key_violations


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


def test_build_star_raises_on_missing_column(spark):
    with pytest.raises(AnalysisException, match="engine_efficiency"):
        build_star(
            create_dataset_df(spark, "voyages", [{"src_seq": 1}]).drop(
                "engine_efficiency"
            )
        )


def test_checked_load_quarantines_invalid_input_and_rejects_rerun(
    spark, warehouse, tmp_path
):
    max_length_id = "P" * 50
    invalid_lines = [
        ",Tug,R1,October",
        "V9,Tug,,October",
        f"{max_length_id}x,Tug,R1,October",
    ]
    write_csv(
        tmp_path / "csv",
        "1.csv",
        [*invalid_lines, *LINES, f"{max_length_id}   ,Tug,R1,March"],
    )
    source = write_csv(tmp_path / "csv", "0.csv", ["V1,Tug,R1,June,far"])

    report = checked_load(source, warehouse, warehouse.path)
    assert report == LoadReport(refused_files=1, extracted_rows=13, quarantined_rows=3)
    assert collect_sorted_rows(warehouse.read(FACTS), "id", *FACT_COLUMNS) == [
        *NUMBERED_FACTS,
        (10, max_length_id, "C", "C", 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(UNSTORABLE_RECORDS), "line_no", "reason"
    ) == [
        (2, "ship_id is null"),
        (3, "route_id is null"),
        (4, "ship_id exceeds 50 characters"),
    ]
    warehouse.register_views()
    assert collect_sorted_rows(
        spark.sql("SELECT count(created_at), count(DISTINCT created_at) FROM fuel_fact")
    ) == [(10, 1)]
    assert collect_sorted_rows(
        spark.sql("SELECT fuel_type FROM ship_dimension WHERE ship_id = 'V1'")
    ) == [("HFO",)]

    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(
        ConstraintViolationError, match="primary key of ship_dimension broken 7 times"
    ):
        checked_load(source, warehouse, warehouse.path)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_audit_counts_orphaned_facts(spark, warehouse, awkward_dir):
    warehouse.create()
    star = read_exported_star(spark, awkward_dir)
    orphan_count = audit_append(warehouse, star).agg(F.sum("orphans")).first()[0]
    assert orphan_count == find_foreign_key_violations(star).count() > 0


def test_audit_counts_each_fact_once_and_each_foreign_key_violation(spark, warehouse):
    warehouse.create()
    facts = [
        {"ship_id": "R1", "route_id": "R1", "month_id": 7},
        {"route_id": "R1", "weather_conditions": "w" * 51},
        {"route_id": "R1", "weather_conditions": "w" * 51},
        {"id": 4},
    ]
    star = {name: warehouse.read(name) for name in (SHIPS, MONTHS)}
    star |= {
        ROUTES: spark.sql("SELECT 'R1' AS route_id"),
        FACTS: create_dataset_df(spark, "stored_facts", facts),
    }
    audit_df = audit_append(warehouse, star).filter(F.col("table_name") == FACTS)
    assert collect_sorted_rows(
        audit_df, "incoming_rows", "orphans", "width_violations"
    ) == [(4, 2, 2)]


def test_extract_dimension_labels_keeps_nulls_and_uses_all_order_columns(spark):
    records_df = spark.createDataFrame(
        [
            ("b", 1, "V1", None, None, None, "May"),
            ("a", 9, "V1", None, None, "R1", None),
            ("b", 2, *[None] * 5),
        ],
        "file string, line int, ship_id string, ship_type string, fuel_type string, route_id string, month string",
    )
    labels = extract_dimension_labels(records_df, ["file", "line"])
    assert collect_sorted_rows(labels.ships, "ship_id", "file", "line") == [
        ("V1", "a", 9),
        (None, "b", 2),
    ]
    assert collect_sorted_rows(labels.routes) == [("R1", "a", 9), (None, "b", 1)]
    assert collect_sorted_rows(labels.months) == [("May", "b", 1), (None, "a", 9)]
    assert labels.record_count == 3
