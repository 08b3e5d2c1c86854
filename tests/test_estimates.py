"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.frames import read_valid_voyages, read_frame
from wakeline.analytics.fleet import estimate_active_ships
from wakeline.analytics.queries import approx_active_ships, approx_route_quantiles
from wakeline.profiling.queries import describe_approx


def assert_within_rank_error(values, quantile, estimate, relative_error):
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approximate_quartiles(spark, data_dir):
    records = read_frame(data_dir, "voyages")
    summary_rows = describe_approx(spark, data_dir).collect()
    assert len(summary_rows) == 6
    for row in summary_rows:
        values = records[row.column_name][np.isfinite(records[row.column_name])]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean())
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert_within_rank_error(values, quantile, estimate, 0.001)


def test_summary_includes_empty_columns(spark, empty_dir):
    assert [row[1:] for row in describe_approx(spark, empty_dir).collect()] == [
        (0, *[None] * 6)
    ] * 6


def test_approximate_emission_quantiles(spark, data_dir):
    fill_values = {"weather_conditions": "unknown"}
    groups = (
        read_valid_voyages(data_dir)
        .fillna(fill_values)
        .groupby(["route_id", "weather_conditions"])
        .co2_per_nm
    )
    quantile_rows = (
        approx_route_quantiles(spark, data_dir).fillna(fill_values).collect()
    )
    assert len(quantile_rows) == groups.ngroups
    for row in quantile_rows:
        values = groups.get_group((row.route_id, row.weather_conditions))
        assert row.records == len(values)
        assert values.min() <= row.p10 <= row.p50 <= row.p90 <= values.max()
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert_within_rank_error(values, quantile, estimate, 0.01)


def test_active_ships_with_subtotals(spark, data_dir):
    facts = read_frame(data_dir, "stored_facts").dropna(
        subset=["ship_id", "route_id", "month_id"]
    )
    subtotal_keys = {"route_id": "all", "month_id": -1}
    cube_input = pd.concat(
        [
            facts,
            facts.assign(route_id="all"),
            facts.assign(month_id=-1),
            facts.assign(**subtotal_keys),
        ]
    )
    exact = cube_input.groupby(list(subtotal_keys)).ship_id.agg(
        facts="size", ships="nunique"
    )
    actual = (
        approx_active_ships(spark, data_dir)
        .fillna(subtotal_keys)
        .toPandas()
        .set_index(list(subtotal_keys))
        .sort_index()
    )
    assert list(actual.index) == list(exact.index)
    assert list(actual.facts) == list(exact.facts)
    assert (
        abs(actual.ships.values - exact.ships.values)
        <= np.maximum(2, 0.05 * exact.ships.values)
    ).all()


def test_active_ships_at_high_cardinality(spark):
    facts_df = spark.range(400_000).selectExpr(
        "string(id % 200000) AS ship_id", "'R' AS route_id", "id % 2 AS month_id"
    )
    for row in estimate_active_ships(facts_df).collect():
        assert row.ships == pytest.approx(row.facts / 2, rel=0.03)
