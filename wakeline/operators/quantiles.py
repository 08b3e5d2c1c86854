"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These functions
count the rows per slice instead, and sort only the slices that contain a requested position.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.numeric import any_of
from wakeline.operators.hot_groups import find_skewed_groups
from wakeline.operators.joins import lookup
from wakeline.operators.ordered import OrderedGroups
from wakeline.sources.scratch import materialize


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
    value_count: int | None = None,
) -> DataFrame:
    """Return the values at the given zero-based positions in each group's sorted non-null values.

    Each position is a function of the group size; fractional positions are linearly interpolated.
    The result has the keys, ``group_rows``, a column per named statistic, and ``<name>_below`` with
    the count of values strictly below it. Passing ``value_count`` avoids a scan.
    """
    target_positions = {
        name: position_fn(F.col("rows_total"))
        for name, position_fn in positions.items()
    }
    is_neighbour = {
        name: (position > F.col("rows_below") - 1) & (position < F.col("rows_through"))
        for name, position in target_positions.items()
    }
    is_any_neighbour = any_of(is_neighbour.values())
    values_df = rows.select(*keys, value).filter(F.isnotnull(value))
    neighbours_df = (
        OrderedGroups.of(values_df, keys, [value], value_count)
        .distribution(is_any_neighbour)
        .filter(is_any_neighbour)
    )

    aggregations = []
    for name, position in target_positions.items():
        neighbour_value = F.when(is_neighbour[name], F.col(value))
        aggregations.append(
            _interpolate(
                F.min(neighbour_value), F.max(neighbour_value), position % 1
            ).alias(name)
        )
        aggregations.append(
            F.max(F.when(is_neighbour[name], F.col("rows_below"))).alias(
                f"{name}_below"
            )
        )
    return neighbours_df.groupBy(*keys, F.col("rows_total").alias("group_rows")).agg(
        *aggregations
    )


def compute_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    value_count: int | None = None,
) -> DataFrame:
    """Compute each group's size (``group_rows``) and quantiles, linearly interpolated at position ``p * (n - 1)``."""
    positions = {name: lambda n, p=p: (n - 1) * p for name, p in probabilities.items()}
    return compute_order_statistics(rows, keys, value, positions, value_count).select(
        *keys, "group_rows", *probabilities
    )


def with_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group median and ``group_rows``. Best for a few large groups, where the join needs no shuffle."""
    medians_df = materialize(compute_quantiles(rows, keys, value, {name: 0.5}))
    return lookup(rows.drop("group_rows"), medians_df, keys, match_nulls=True)


def with_median_and_mad(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``group_rows``, ``group_median`` and ``group_mad`` (median absolute deviation) to each row.

    Best for many groups of varying size: non-skewed groups get both medians from one shuffle, and
    skewed groups use :func:`with_median`.
    """

    def with_window_median(
        df: DataFrame, keys: Sequence[str], column: str, name: str
    ) -> DataFrame:
        # Use a sort because it can spill to disk, unlike the aggregation buffer of ``median``.
        ordered_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(column))
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered_df = df.withColumns(
            {
                name: F.row_number().over(ordered_window),
                "group_rows": F.count(column).over(full_window),
            }
        )
        middle_value = F.when(
            F.abs(F.col(name) - (F.col("group_rows") + 1) / 2) < 1, F.col(column)
        )
        return numbered_df.withColumn(
            name,
            _interpolate(
                F.min(middle_value).over(full_window),
                F.max(middle_value).over(full_window),
                F.lit(0.5),
            ),
        )

    def with_group_stats(
        df: DataFrame, add_median: Callable[..., DataFrame]
    ) -> DataFrame:
        median_df = add_median(df, keys, value, "group_median")
        deviations_df = median_df.withColumn(
            "_deviation", F.abs(F.col(value) - F.col("group_median"))
        )
        return add_median(deviations_df, keys, "_deviation", "group_mad").drop(
            "_deviation"
        )

    skewed_groups = find_skewed_groups(rows, keys)
    if not skewed_groups:
        return with_group_stats(rows, with_window_median)
    non_skewed_df = with_group_stats(
        rows.filter(~skewed_groups.contains_row()), with_window_median
    )
    return non_skewed_df.unionByName(
        with_group_stats(
            materialize(rows.filter(skewed_groups.contains_row())), with_median
        )
    )


def _interpolate(low: Column, high: Column, weight: Column) -> Column:
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)
