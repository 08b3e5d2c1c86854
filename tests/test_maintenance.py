"""Tests for the correctness and idempotency of warehouse maintenance operations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, collect_sorted_rows
from tests.records import create_dataset_df
from tests.scans import with_scan_counter
from wakeline.functions.kpis import Thresholds
from wakeline.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from wakeline.operators.reshape import replace_nans_with_nulls
from wakeline.plans import maintenance
from wakeline.plans.exported import restore_warehouse, create_scratch_warehouse
from wakeline.plans.star import FACTS, MONTHS, SHIPS
from wakeline.plans.warehouse import get_declared_schema, highest
from wakeline.quality.deliveries import confirm_duplicate_files, find_duplicate_files
from wakeline.session import settings_applied
from wakeline.sources.datasets import read_dataset


def count_by_content(df):
    return Counter(
        collect_sorted_rows(
            replace_nans_with_nulls(df), *maintenance.RECORD_CONTENT_COLUMNS
        )
    )


def create_warehouse(spark, facts):
    warehouse = create_scratch_warehouse(spark)
    warehouse.create()
    warehouse.append({FACTS: create_dataset_df(spark, "stored_facts", facts)})
    return warehouse


def test_reconciliation_stores_multiset_union_of_source_and_warehouse(
    spark, awkward_dir
):
    warehouse = restore_warehouse(spark, awkward_dir)
    voyages_df = read_dataset(spark, awkward_dir, "voyages")

    def get_stored_counts():
        return count_by_content(
            warehouse.read(FACTS).join(warehouse.read(MONTHS), "month_id", "left")
        )

    counts_before = get_stored_counts()
    last_id = warehouse.last_fact_id()
    appended_count = maintenance.append_unloaded(warehouse, voyages_df).count()
    assert maintenance.append_unloaded(warehouse, voyages_df).isEmpty()
    assert get_stored_counts() == counts_before | count_by_content(voyages_df)
    new_ids = collect_sorted_rows(
        warehouse.read(FACTS).filter(F.col("id") > last_id), "id"
    )
    assert new_ids == [(last_id + i + 1,) for i in range(appended_count)]


def test_reconciliation_scans_source_once_to_plan_and_once_to_compare(spark):
    warehouse = create_warehouse(
        spark, [{"id": i, "distance": float(i)} for i in range(30)]
    )
    distinct_records = [{"src_seq": i, "distance": float(i)} for i in range(100)]
    voyages_df, get_scan_count = with_scan_counter(
        create_dataset_df(spark, "voyages", distinct_records)
    )
    with settings_applied(spark, {MIN_SLICE_ROWS_SETTING: "7"}):
        assert maintenance.append_unloaded(warehouse, voyages_df).count() == 70
    assert get_scan_count() == 2


@pytest.mark.parametrize("stored_copies", [0, 151])
def test_reconciliation_handles_null_skew_and_duplicate_sequence_numbers(
    spark, stored_copies
):
    warehouse = create_warehouse(spark, [{"id": i + 1} for i in range(stored_copies)])
    null_records = [{"src_seq": 2 * (i // 2) ** 5} for i in range(160)]
    populated_records = [
        {"src_seq": 2 * i**6 + 1, "distance": float(i)} for i in range(40)
    ]
    with settings_applied(spark, {MIN_SLICE_ROWS_SETTING: "7"}):
        appended_df = maintenance.append_unloaded(
            warehouse,
            create_dataset_df(spark, "voyages", populated_records + null_records),
        )
    expected = sorted(
        (record["src_seq"], record.get("distance"))
        for record in null_records[stored_copies:] + populated_records
    )
    assert collect_sorted_rows(appended_df, "src_seq", "distance") == expected
    new_facts = collect_sorted_rows(warehouse.read(FACTS), "id", "distance")[
        stored_copies:
    ]
    assert new_facts == [
        (fact_id, distance)
        for fact_id, (_, distance) in enumerate(expected, start=stored_copies + 1)
    ]


def test_purge_removes_only_reported_facts(spark, awkward_dir):
    warehouse = restore_warehouse(spark, awkward_dir, FACTS)
    original_df = warehouse.read(FACTS)
    removed_rows = maintenance.purge_reloaded_facts(warehouse).collect()
    removed_ids = {row.id for row in removed_rows}
    assert removed_ids and removed_ids.isdisjoint(row.kept_id for row in removed_rows)
    assert maintenance.purge_reloaded_facts(warehouse).isEmpty()
    assert_same_table(
        warehouse.read(FACTS).toArrow(),
        original_df.filter(~F.col("id").isin(removed_ids)).toArrow(),
    )


def test_removed_fact_ids_are_not_reused(spark, awkward_dir):
    warehouse = restore_warehouse(spark, awkward_dir, FACTS)
    last_id = warehouse.last_fact_id()
    warehouse.remove_facts(spark.range(last_id, last_id + 1))
    maintenance.regrade_facts(warehouse)
    assert highest(warehouse.read(FACTS), "id") < warehouse.last_fact_id() == last_id


def test_regrade_applies_new_thresholds_and_preserves_declared_schema(
    spark, awkward_dir
):
    warehouse = restore_warehouse(spark, awkward_dir, FACTS)
    thresholds_without_b = Thresholds(fuel_per_nm=(30.0, 30.0))
    maintenance.regrade_facts(warehouse, thresholds_without_b)
    first_result = warehouse.read(FACTS).toArrow()
    maintenance.regrade_facts(warehouse, thresholds_without_b)
    assert_same_table(warehouse.read(FACTS).toArrow(), first_result)
    assert set(first_result["eff_grade"].to_pylist()) == {"A", "C"}
    assert set(first_result["co2_grade"].to_pylist()) == {"A", "B", "C"}
    assert warehouse.table(FACTS).schema() == get_declared_schema(FACTS)


def test_upsert_ships_is_idempotent(spark, awkward_dir):
    warehouse = restore_warehouse(spark, awkward_dir, SHIPS)
    voyages_df = read_dataset(spark, awkward_dir, "voyages")
    upserted_ships = collect_sorted_rows(
        maintenance.upsert_ships(warehouse, voyages_df).drop("action")
    )
    assert collect_sorted_rows(maintenance.upsert_ships(warehouse, voyages_df)) == [
        (*ship, "unchanged") for ship in upserted_ships
    ]
    assert collect_sorted_rows(warehouse.read(SHIPS)) == upserted_ships


def test_duplicate_file_detection_is_exact_despite_fingerprint_collisions(
    spark, awkward_dir
):
    voyages_df = read_dataset(spark, awkward_dir, "voyages")
    colliding_fingerprints_df = voyages_df.groupBy("file_name").agg(
        F.min("src_seq").alias("first_seq"),
        F.count("*").alias("records"),
        F.lit(0).alias("fingerprint"),
    )
    expected = [("95.csv", "97.csv", 40), ("96.csv", "97.csv", 40)]
    assert (
        collect_sorted_rows(
            confirm_duplicate_files(
                colliding_fingerprints_df, replace_nans_with_nulls(voyages_df)
            )
        )
        == expected
    )
    assert collect_sorted_rows(find_duplicate_files(voyages_df)) == expected
