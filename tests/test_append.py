"""Tests for scan counts and surrogate key assignment when appending to a populated warehouse."""

from unittest.mock import patch

import pytest

from tests.compare import collect_sorted_rows
from tests.records import create_dataset_df
from tests.scans import with_scan_counter
from wakeline.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from wakeline.plans.append import append_records
from wakeline.plans.star import FACTS, MONTHS, ROUTES, SHIPS
from wakeline.plans.warehouse import ParquetWarehouse, highest
from wakeline.session import settings_applied


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield a warehouse with one fact and no dimension rows, with settings that split small inputs into many slices."""
    seeded_warehouse = ParquetWarehouse(spark, str(tmp_path))
    seeded_warehouse.create()
    seeded_warehouse.append(
        {
            FACTS: create_dataset_df(
                spark, "stored_facts", [{"id": 2**40, "month_id": 5}]
            )
        }
    )
    with settings_applied(spark, {MIN_SLICE_ROWS_SETTING: "7"}):
        yield seeded_warehouse


def test_slice_counts_and_dimension_keys_share_one_scan(spark, warehouse):
    records_df, get_scan_count = with_scan_counter(
        create_dataset_df(spark, "voyages", [{"src_seq": i} for i in range(60)])
    )
    append_records(warehouse, records_df)
    assert get_scan_count() == 3


def test_ids_are_contiguous_with_null_labels_and_duplicate_or_null_src_seq(
    spark, warehouse
):
    src_seqs = [None, *sorted([(i - 20) ** 9 for i in range(40)] + [512] * 25)]
    records = [
        {"src_seq": src_seq, "weather_conditions": str(src_seq)}
        for src_seq in reversed(src_seqs)
    ]
    append_records(warehouse, create_dataset_df(spark, "voyages", records))
    append_records(warehouse, create_dataset_df(spark, "voyages", []))
    appended = collect_sorted_rows(
        warehouse.read(FACTS), "id", "month_id", "weather_conditions"
    )[1:]
    assert appended == [
        (2**40 + i, 6, str(src_seq)) for i, src_seq in enumerate(src_seqs, start=1)
    ]
    assert warehouse.last_fact_id() == 2**40 + len(src_seqs)
    assert [
        collect_sorted_rows(warehouse.read(name)) for name in (SHIPS, ROUTES, MONTHS)
    ] == [[], [], [(6, None, None)]]
    assert [
        len(warehouse.table(name).live_folders()) for name in (SHIPS, ROUTES, MONTHS)
    ] == [1, 1, 2]


def test_fact_table_is_scanned_for_max_keys_once_per_write(spark, warehouse):
    with patch("wakeline.plans.warehouse.highest", wraps=highest) as scan_spy:
        assert (
            warehouse.last_fact_id(),
            warehouse.last_month_id(),
            warehouse.last_fact_id(),
        ) == (2**40, 5, 2**40)
    assert sum("id" in call.args[0].columns for call in scan_spy.call_args_list) == 1

    new_facts_df = create_dataset_df(
        spark, "stored_facts", [{"id": 2**41, "month_id": 9}]
    )
    ParquetWarehouse(spark, warehouse.path).append({FACTS: new_facts_df})
    assert (warehouse.last_fact_id(), warehouse.last_month_id()) == (2**41, 9)

    warehouse.replace({FACTS: spark.range(3).toDF("month_id")})
    assert warehouse.last_month_id() == 2
