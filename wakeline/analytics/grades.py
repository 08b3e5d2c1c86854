"""Grade distributions, monthly transitions, and threshold calibration and sensitivity."""

import math
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.ships import previous_month_value, aggregate_ship_months
from wakeline.functions.kpis import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    grade,
    filter_valid_measures,
    with_grades,
    with_kpis,
)
from wakeline.functions.numeric import all_of, is_finite, sum_columns
from wakeline.operators.quantiles import compute_order_statistics
from wakeline.operators.reshape import column_name_from_index, stack_columns
from wakeline.schema import GRADES, KPIS


def compute_grade_distribution(
    facts: DataFrame, ships: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count facts by ship type, fuel grade and CO2 grade, including how many have a missing or infinite KPI."""
    invalid_kpi_count = F.count("*") - F.count_if(
        all_of(is_finite(kpi) for kpi in KPIS)
    )
    by_ship = with_grades(facts, thresholds).groupBy("ship_id", *GRADES)
    by_type = (
        by_ship.agg(F.count("*").alias("facts"), invalid_kpi_count.alias("unmeasured"))
        .join(ships, "ship_id", "left")
        .groupBy("ship_type", *GRADES)
        .agg(*sum_columns("facts", "unmeasured"))
    )
    return by_type.withColumn(
        "share", F.col("facts") / F.sum("facts").over(Window.partitionBy("ship_type"))
    )


def count_grade_transitions(
    facts: DataFrame, months: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count ships by CO2 grade transition between consecutive calendar months."""
    transitions = with_grades(aggregate_ship_months(facts, months), thresholds).select(
        "month_num",
        previous_month_value("co2_grade").alias("from_grade"),
        F.col("co2_grade").alias("to_grade"),
    )
    counts = (
        transitions.filter(F.isnotnull("from_grade"))
        .groupBy(*transitions.columns)
        .agg(F.count("*").alias("ships"))
    )
    from_grade_total = F.sum("ships").over(
        Window.partitionBy("month_num", "from_grade")
    )
    return counts.withColumn("share", F.col("ships") / from_grade_total)


def compute_quartile_thresholds(records: DataFrame) -> DataFrame:
    """Compute thresholds at each KPI's first and third quartiles, with the resulting grade counts.

    For each KPI, returns one row per ship type and a fleet-wide row with a null ship type.
    """
    fleet_key = F.lit(None).cast("string")
    group_keys = F.when(F.isnull("ship_type"), F.array(fleet_key)).otherwise(
        F.array(fleet_key, "ship_type")
    )
    kpi_values = stack_columns(
        with_kpis(filter_valid_measures(records)).withColumn(
            "ship_type", F.explode(group_keys)
        ),
        KPIS,
        "ship_type",
    )
    quartile_positions = {
        "cut_a": lambda n: F.ceil(n / 4) - 1,
        "cut_b": lambda n: F.ceil(3 * n / 4) - 1,
    }
    return compute_order_statistics(
        kpi_values, ["column_index", "ship_type"], "value", quartile_positions
    ).select(
        column_name_from_index(KPIS).alias("kpi"),
        "ship_type",
        F.col("group_rows").alias("records"),
        *quartile_positions,
        F.col("cut_a_below").alias("grade_a"),
        (F.col("cut_b_below") - F.col("cut_a_below")).alias("grade_b"),
        (F.col("group_rows") - F.col("cut_b_below")).alias("grade_c"),
    )


def compute_threshold_sensitivity(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    percents: Sequence[int] = range(80, 121, 5),
) -> DataFrame:
    """Count grades, and the records and ships whose grade changes, with thresholds scaled to each percentage.

    The combined thresholds split each KPI into buckets whose values share a grade in every scenario.
    Records are counted per ship and bucket, so only those aggregates are graded for each percentage.
    """
    scenarios = [
        (
            kpi,
            percent,
            lower * (percent / 100),
            upper * (percent / 100),
            float(lower),
            float(upper),
        )
        for kpi, (lower, upper) in thresholds.by_kpi().items()
        for percent in percents
    ]
    scenario_grid = records.sparkSession.createDataFrame(
        pa.table(
            list(zip(*scenarios)),
            names=["kpi", "percent", "lower", "upper", "usual_lower", "usual_upper"],
        )
    )

    def bucket_lower_bound(kpi: str) -> Column:
        edges = sorted(
            {edge for name, _, *bounds in scenarios if name == kpi for edge in bounds}
        )
        lower_bounds = [
            F.when(F.col(kpi) < end, start)
            for start, end in pairwise([-math.inf, *edges])
        ]
        return F.coalesce(*lower_bounds, F.lit(edges[-1]))

    bucketed = with_kpis(records).withColumns(
        {kpi: bucket_lower_bound(kpi) for kpi in KPIS}
    )
    bucket_counts = (
        stack_columns(bucketed, KPIS, "ship_id")
        .groupBy("ship_id", "column_index", "value")
        .count()
    )
    # The grid is small enough to broadcast: one row per KPI and percentage.
    scenario_buckets = bucket_counts.withColumn(
        "kpi", column_name_from_index(KPIS)
    ).join(F.broadcast(scenario_grid), "kpi")
    scenario_grade = grade("value", F.col("lower"), F.col("upper"))
    grade_changed = scenario_grade != grade(
        "value", F.col("usual_lower"), F.col("usual_upper")
    )
    counts = scenario_buckets.groupBy("kpi", "percent").agg(
        *[
            F.sum(F.when(scenario_grade == letter, F.col("count"))).alias(
                f"grade_{letter.lower()}"
            )
            for letter in "ABC"
        ],
        F.sum(F.when(grade_changed, F.col("count"))).alias("changed"),
        F.count_distinct(F.when(grade_changed, F.col("ship_id"))).alias(
            "ships_changed"
        ),
    )
    return (
        scenario_grid.select("kpi", F.col("percent").cast("int"))
        .join(counts, ["kpi", "percent"], "left")
        .fillna(0)
    )
