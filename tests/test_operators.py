"""Compare the sliced and salted operators with Spark's native window functions and joins."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wakeline.operators.dedup import most_frequent, keep_first_labels, keep_last
from wakeline.operators.hot_groups import (
    MIN_SLICE_ROWS_SETTING,
    draw_sample,
    find_skewed_groups,
)
from wakeline.operators.joins import null_safe_join, lookup
from wakeline.operators.ordered import OrderedGroups, number_by_counter, number_rows
from wakeline.operators.quantiles import compute_quantiles, with_median_and_mad
from wakeline.session import settings_applied


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed DataFrame: about a third of rows share one key, a sixth have a null key and half share one value."""
    rng = random.Random(5)
    columns = {
        "key": [
            rng.choice(["hot", "hot", None, *rng.choices(ascii_lowercase, k=3)])
            for _ in range(600)
        ],
        "seq": rng.sample(range(-(2**60), 2**60), 600),
        "value": [rng.choice([4.0, float(rng.randint(-40, 40))]) for _ in range(600)],
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_native_window(spark_at_scale, skewed, keys):
    groups = OrderedGroups.of(skewed, keys, ["seq"])
    actual_df = (
        groups.running_totals({"sum": F.col("value")}, group_totals=True)
        .numbered("nth", after=10)
        .rows
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("seq")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(ordered_window),
        F.sum("value").over(group_window),
        F.rank().over(ordered_window) + 10,
    )
    assert len(groups.hot.cuts) > 20
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_number_by_counter_is_contiguous_within_and_across_pages(request, session):
    lines = [("dense", n) for n in range(2, 9000)] + [
        ("gapped", n) for n in range(-50, 9000) if n % 7
    ]
    lines += [("sparse", 5**n) for n in range(27)] + [("", 4095), ("", 4096)]
    shuffled = random.Random(1).sample(lines, len(lines))
    df = request.getfixturevalue(session).createDataFrame(
        pa.table(list(zip(*shuffled)), ["file", "line"])
    )
    expected = [
        (*line, row_number) for row_number, line in enumerate(sorted(lines), start=1)
    ]
    assert (
        collect_sorted_rows(number_by_counter(df, ["file", "line"], "nth")) == expected
    )
    assert number_by_counter(df.limit(0), ["file", "line"], "nth").count() == 0


@pytest.mark.parametrize("depth", [1, 20])
def test_look_back_crosses_slice_boundaries(spark_at_scale, skewed, depth):
    def build_window_columns(window):
        return {
            "far": F.lag("seq", depth).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-depth, -1)),
        }

    actual_df = (
        OrderedGroups.of(skewed, ["key"], ["seq"])
        .look_back(depth, build_window_columns)
        .rows
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumns(
            build_window_columns(Window.partitionBy("key").orderBy("seq"))
        )
    )


def test_ranks_match_native_window_with_many_ties(spark_at_scale, skewed):
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("value")
    expected_df = skewed.select(
        "*",
        F.rank().over(ordered_window) - 1,
        F.count("*").over(ordered_window),
        F.count("*").over(group_window),
    )
    assert collect_sorted_rows(
        OrderedGroups.of(skewed, ["key"], ["value"]).ranks()
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("operator", ["numbered", "ranks", "lookup"])
def test_skewed_key_is_distributed_across_tasks(spark_at_scale, operator):
    df = spark_at_scale.range(24_000, numPartitions=24).withColumn(
        "key", F.col("id") * 0
    )
    with settings_applied(spark_at_scale, {"spark.sql.adaptive.enabled": "false"}):
        result_df = {
            "numbered": lambda: OrderedGroups.of(df, ["key"], ["id"])
            .numbered("nth")
            .rows,
            "ranks": lambda: OrderedGroups.of(df, [], ["key"]).ranks(),
            "lookup": lambda: lookup(
                df,
                spark_at_scale.range(5).selectExpr("id AS key", "-id AS label"),
                ["key"],
            ),
        }[operator]()
        rows_per_task = Counter(
            result_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
    assert rows_per_task.total() == 24_000
    assert max(rows_per_task.values()) <= 8_000


def test_lookup_redistributes_skewed_key_from_single_partition(spark_at_scale):
    df = spark_at_scale.range(24_000, numPartitions=1).withColumn(
        "key", F.col("id") * 0
    )
    with settings_applied(spark_at_scale, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            df, spark_at_scale.range(5).selectExpr("id AS key", "-id AS label"), ["key"]
        )
        rows_per_task = Counter(
            joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
    assert rows_per_task.total() == 24_000
    assert max(rows_per_task.values()) <= 8_000


def test_small_group_medians_ignore_nulls(spark):
    columns = {
        "key": list("aaabbbcd"),
        "value": [1.0, None, 4.0, 9.0, 1.0, 2.0, None, 7.0],
    }
    actual_df = (
        with_median_and_mad(spark.createDataFrame(pa.table(columns)), ["key"], "value")
        .drop("value")
        .distinct()
    )
    expected = [
        ("a", 2, 2.5, 1.5),
        ("b", 3, 2.0, 1.0),
        ("c", 0, None, None),
        ("d", 1, 7.0, 0.0),
    ]
    assert (
        collect_sorted_rows(actual_df, "key", "group_rows", "group_median", "group_mad")
        == expected
    )


def test_stored_sample_is_downsampled_for_larger_slices(spark):
    df = spark.range(90_000)
    with settings_applied(spark, {MIN_SLICE_ROWS_SETTING: "80"}):
        skewed_groups = find_skewed_groups(df, [], ["id"], sample=draw_sample(df))
        assert len(skewed_groups.cuts) == pytest.approx(
            len(find_skewed_groups(df, [], ["id"]).cuts), rel=0.1
        )
    assert skewed_groups.row_count == pytest.approx(90_000, rel=0.1)


def test_uniform_keys_are_not_detected_as_skewed(spark):
    assert not find_skewed_groups(
        spark.range(50_000).selectExpr("id % 5000 AS key"), ["key"]
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]), max_size=3),
        max_size=40,
        unique=True,
    )
)
def test_rows_are_numbered_without_gaps_in_code_point_order(spark, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    with settings_applied(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        numbered_rows = collect_sorted_rows(
            number_rows(df, ["text"], "nth"), "nth", "text"
        )
    assert numbered_rows == list(enumerate(sorted(texts), start=1))


def test_quantile_interpolation_matches_numpy(spark_at_scale, skewed):
    levels = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p93": 0.93, "most": 1.0}
    rows = skewed.collect()
    actual = compute_quantiles(skewed, ["key"], "value", levels).collect()
    assert len(actual) == len({row.key for row in rows})
    for key, row_count, *quantiles in actual:
        values = [row.value for row in rows if row.key == key]
        assert [row_count, *quantiles] == pytest.approx(
            [len(values), *np.quantile(values, list(levels.values()))]
        )


def test_median_and_mad_are_exact_for_skewed_and_non_skewed_groups(
    spark_at_scale, skewed
):
    perturbed_df = skewed.withColumn("value", F.col("value") + F.col("seq") % 7)
    rows = with_median_and_mad(perturbed_df, ["key"], "value").collect()
    assert len(rows) == 600
    for row in rows:
        values = np.array([other.value for other in rows if other.key == row.key])
        median = np.median(values)
        assert (row.group_rows, row.group_median) == (len(values), median)
        assert row.group_mad == np.median(abs(values - median))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(spark_at_scale, skewed, how, match_nulls):
    lookup_df = spark_at_scale.createDataFrame(
        pa.table({"key": ["hot", None, "a", "unused"], "label": [1, 2, 3, 4]})
    )
    expected_df = (
        null_safe_join(skewed, lookup_df, ["key"], how)
        if match_nulls
        else skewed.join(lookup_df, "key", how)
    )
    assert collect_sorted_rows(
        lookup(skewed, lookup_df, ["key"], how, match_nulls)
    ) == collect_sorted_rows(expected_df)


def test_salted_lookup_matches_int_and_bigint_join_keys(spark_at_scale):
    df = spark_at_scale.range(300).selectExpr("id % 2 AS key")
    lookup_df = spark_at_scale.range(2).selectExpr("CAST(id AS INT) AS key")
    assert lookup(df, lookup_df, ["key"], "inner").count() == 300


def test_deduplication_preserves_nulls_in_retained_rows(spark):
    columns = {
        "key": [None, None, "k", "k"],
        "label": [None, "x", "y", None],
        "seq": [1, 2, 3, 4],
    }
    df = spark.createDataFrame(pa.table(columns))
    assert collect_sorted_rows(keep_first_labels(df, ["key"], ["label"], ["seq"])) == [
        ("k", "y", 3),
        (None, None, 1),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["seq"])) == [
        ("k", None, 4),
        (None, "x", 2),
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_sort_order(spark):
    counts_df = spark.createDataFrame(
        pa.table({"label": [None, "b", "B", "A"], "n": [9, 2, 2, 1]})
    )
    assert counts_df.agg(most_frequent("label", "n")).first()[0] == "B"
