"""Tests for physical plan properties that determine job scalability."""

import re

import pytest

from wakeline.catalog import get_all_queries
from wakeline.operators.hot_groups import MAX_SLICES, MIN_SLICE_ROWS_SETTING
from wakeline.operators.ordered import OrderedGroups
from wakeline.session import settings_applied


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query_name):
        with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            get_all_queries()[query_name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


def test_grading_prunes_columns_and_avoids_shuffles_and_python_udfs(plan_of):
    plan = plan_of("eff_grade")
    assert (
        "ReadSchema: struct<src_seq:bigint,distance:double,fuel_consumption:double>"
        in plan
    )
    assert not re.search("Exchange|Python", plan)


def test_positive_distance_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(distance,0.0\)", plan_of("ship_scorecard")
    )


def test_small_dimension_uses_broadcast_join(plan_of):
    plan = plan_of("month_key_join")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dimension_above_broadcast_threshold_uses_salted_join(spark_at_scale, plan_of):
    plan = plan_of("month_key_join")
    assert "_salt" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name", ["fact_serial_id", "rolling_ship_efficiency", "describe_raw"]
)
def test_windows_over_records_are_partitioned_by_slice(spark_at_scale, plan_of, name):
    plan = plan_of(name)
    assert "hashpartitioning(_slice" in plan
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_slice_boundaries_are_capped_and_planning_succeeds_near_limit(spark, capsys):
    df = spark.range(3 * MAX_SLICES).selectExpr(
        "id % 3 AS key", "string(id % 11) AS label", "id"
    )
    with settings_applied(
        spark, {MIN_SLICE_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "20000"}
    ):
        groups = OrderedGroups.of(df, ["key"], ["label", "id"])
    groups.numbered("nth").rows.explain()
    assert MAX_SLICES / 2 < len(groups.hot.cuts) <= MAX_SLICES
    assert "hashpartitioning(_slice" in capsys.readouterr().out
