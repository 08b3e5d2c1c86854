"""Compute grade thresholds at the natural breaks in the data using one-dimensional k-means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    filter_valid_measures,
    with_kpis,
)
from wakeline.schema import KPIS
from wakeline.sources.scratch import materialize


def compute_natural_breaks(
    df: DataFrame, initial: Thresholds = DEFAULT_THRESHOLDS, max_iter: int = 10
) -> DataFrame:
    """Fit each KPI's grade thresholds and return the upper threshold, record count and mean per grade.

    Each of up to ``max_iter`` iterations moves the thresholds to the midpoints between grade means, using
    one two-column scan that returns six rows. A KPI's thresholds are unchanged if any of its grades is empty.
    """
    kpis_df = materialize(with_kpis(filter_valid_measures(df)).select(*KPIS))
    grade_aggs = F.array(
        *[grade_agg for kpi in KPIS for grade_agg in _build_grade_aggregates(kpi)]
    ).alias("grades")

    def summarize_grades(thresholds: dict[str, tuple[float, float]]) -> DataFrame:
        with_thresholds_df = kpis_df.withColumns(
            {f"{kpi}_cuts": F.lit(list(pair)) for kpi, pair in thresholds.items()}
        )
        return with_thresholds_df.agg(grade_aggs).selectExpr("inline(grades)")

    thresholds = initial.by_kpi()
    for _ in range(max_iter):
        means = {
            (row.kpi, row.grade): row.mean
            for row in summarize_grades(thresholds).collect()
        }
        updated = {
            kpi: _compute_midpoints(
                [means[kpi, grade] for grade in "ABC"], thresholds[kpi]
            )
            for kpi in thresholds
        }
        if updated == thresholds:
            break
        thresholds = updated

    upper_bounds = [
        F.when((F.col("kpi") == kpi) & (F.col("grade") == grade), float(threshold))
        for kpi, pair in thresholds.items()
        for grade, threshold in zip("AB", pair)
    ]
    return summarize_grades(thresholds).select(
        "kpi", "grade", F.coalesce(*upper_bounds).alias("upper_cut"), "records", "mean"
    )


def _compute_midpoints(
    means: list[float | None], fallback: tuple[float, float]
) -> tuple[float, float]:
    if None in means:
        return fallback
    mean_a, mean_b, mean_c = means
    return (mean_a + mean_b) / 2, (mean_b + mean_c) / 2


def _build_grade_aggregates(kpi: str) -> list[Column]:
    value = F.col(kpi)
    lower = F.col(f"{kpi}_cuts")[0]
    upper = F.col(f"{kpi}_cuts")[1]
    grade_conditions = {
        "A": value < lower,
        "B": (value >= lower) & (value < upper),
        "C": value >= upper,
    }
    return [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.lit(grade).alias("grade"),
            F.count_if(condition).alias("records"),
            F.avg(F.when(condition, value)).alias("mean"),
        )
        for grade, condition in grade_conditions.items()
    ]
