"""Column counts and summary statistics for any DataFrame."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import with_kpis
from wakeline.functions.numeric import finite_or_null, nan_to_null
from wakeline.operators.quantiles import compute_quantiles
from wakeline.operators.reshape import (
    column_name_from_index,
    replace_nans_with_nulls,
    stack_columns,
    union_all,
)
from wakeline.schema import KPIS, MEASURES, SOURCE_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_first_rows(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by a unique, non-null column.

    The cutoff is found by scanning only that column, so Parquet predicate pushdown can skip most other data.
    """
    cutoff = (
        df.select(order_by)
        .orderBy(order_by)
        .limit(num_rows)
        .agg(F.max(order_by))
        .first()[0]
    )
    return df.filter(F.col(order_by) <= F.lit(cutoff)).orderBy(order_by).limit(num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts in one scan. NaN counts as null."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "position": F.lit(df.columns.index(name)),
            "data_type": F.lit(dtypes[name]),
            "non_null": F.count(name),
            "nulls": F.count("*") - F.count(name),
        }

    return _aggregate_per_column(
        replace_nans_with_nulls(df), df.columns, build_aggregates
    )


def compute_counts_and_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and ``mean`` of each column's finite values."""
    return _aggregate_per_column(
        _nullify_non_finite(df, columns),
        columns,
        lambda name: {"n": F.count(name), "mean": F.avg(name)},
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column's finite values, including exact quartiles, and count its infinite values."""

    def build_aggregates(name: str) -> dict[str, Column]:
        return _basic_aggregates(name) | {
            "infinite": F.count_if(f"{name}_is_infinite"),
            "std": F.stddev_samp(name),
        }

    flagged_df = df.withColumns(
        {f"{name}_is_infinite": F.abs(name) == math.inf for name in columns}
    )
    finite_df = _nullify_non_finite(flagged_df, columns)
    basic_stats = _aggregate_per_column(finite_df, columns, build_aggregates).toArrow()
    value_count = sum(basic_stats["n"].to_pylist())
    quartiles = compute_quantiles(
        stack_columns(finite_df, columns),
        ["column_index"],
        "value",
        QUARTILES,
        value_count,
    )
    named_quartiles = quartiles.withColumn(
        "column_name", column_name_from_index(columns)
    )
    stats = df.sparkSession.createDataFrame(basic_stats).join(
        named_quartiles, "column_name", "left"
    )
    return stats.select(
        "column_name",
        "n",
        "infinite",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Summarize each column's finite values in one scan, with quartiles accurate to within ``rank_error``."""
    # Use half the error tolerance per sketch to allow for the error added when sketches are merged.
    accuracy = int(2 / rank_error)

    def build_aggregates(name: str) -> dict[str, Column]:
        percentiles = F.percentile_approx(name, list(QUARTILES.values()), accuracy)
        return _basic_aggregates(name) | {
            quartile: percentiles[index] for index, quartile in enumerate(QUARTILES)
        }

    stats = _aggregate_per_column(
        _nullify_non_finite(df, columns), columns, build_aggregates
    )
    return stats.select(
        "column_name", "n", "mean", "min_value", *QUARTILES, "max_value"
    )


def kpi_means() -> list[Column]:
    """Build an unweighted mean for each KPI. Infinities of one sign propagate; mixed signs yield null."""
    return [nan_to_null(F.avg(kpi)).alias(f"mean_{kpi}") for kpi in KPIS]


def fuel_type_means(records: DataFrame) -> DataFrame:
    """Compute mean fuel and CO2 per nautical mile by fuel type (means of ratios, not ratios of sums)."""
    return (
        with_kpis(records)
        .filter(F.isnotnull("fuel_type"))
        .groupBy("fuel_type")
        .agg(*kpi_means())
    )


def explore(records: DataFrame) -> DataFrame:
    """Build a long-format report of missing values, summary statistics and mean KPIs by fuel type."""
    stats = describe(with_kpis(records), MEASURES + KPIS).drop("infinite")
    sections = {
        "missing": profile_columns(records.select(*SOURCE_COLUMNS)).select(
            "column_name", "nulls", "non_null"
        ),
        "describe": stats.withColumnsRenamed(
            {"n": "count", "min_value": "min", "max_value": "max"}
        ),
        "fuel_means": fuel_type_means(records).toDF("fuel_type", *KPIS),
    }
    return union_all(_to_report_section(name, df) for name, df in sections.items())


def _to_report_section(section: str, df: DataFrame) -> DataFrame:
    item_column, *stat_columns = df.columns
    return df.unpivot(item_column, stat_columns, "statistic", "value").select(
        F.lit(section).alias("section"),
        F.col(item_column).alias("item"),
        "statistic",
        F.col("value").cast("double"),
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per column, even if the input is empty."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(alias) for alias, expr in build_aggregates(name).items()],
        )
        for name in columns
    ]
    return df.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))


def _nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: finite_or_null(name) for name in columns})


def _basic_aggregates(name: str) -> dict[str, Column]:
    return {
        "n": F.count(name),
        "mean": F.avg(name),
        "min_value": F.min(name),
        "max_value": F.max(name),
    }
