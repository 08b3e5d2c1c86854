"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

A concentration step (Rousseeuw and Van Driessen, 1999) refits each group on the fraction of its points
closest to the current estimate, which lowers the determinant. Each step is one partial aggregation
of moments over narrow distance bins, so a large group is never sorted or collected in one task. Ridge
regularization keeps the covariance invertible when most points share a coordinate value (Boudt et al., 2020).
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import checkpoint_to_storage
from wakeline.operators.joins import lookup

_RINGS_PER_LOG_UNIT = 100
_MIN_GAIN = 0.01
_ESTIMATES_PER_FILE = 100_000


def fit_estimates(
    points: DataFrame, ridge: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Fit each ``group`` of vectors ``x``, returning ``n_points`` and an ``estimate`` for :func:`squared_distance`.

    ``support`` is the fraction of points used for the estimate. ``ridge`` holds a regularizing standard
    deviation per coordinate. Each group is initialized twice, from its medians and from its means,
    and iterated until the determinant stops decreasing. The fit with the lower determinant is returned.
    """
    initial_estimates = checkpoint_to_storage(_build_initial_estimates(points, ridge))
    n_active = initial_estimates.count()
    active = initial_estimates
    converged = [initial_estimates.limit(0)]
    while n_active:
        updated = _run_concentration_step(points, active, ridge, support)
        updated = checkpoint_to_storage(
            updated.repartition(math.ceil(n_active / _ESTIMATES_PER_FILE))
        )
        converged.append(updated.filter("NOT improved").drop("improved"))
        active = updated.filter("improved").drop("improved")
        n_active = active.count()

    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    consistency_factor = (
        _chi_squared_cdf(chi_squared_quantile(support, len(ridge)), len(ridge) + 2)
        / support
    )
    best = F.min_by("estimate", F.struct("log_det", "start"))
    corrected = best.withField(
        "precision",
        F.transform(best.precision, lambda value: value * consistency_factor),
    )
    return (
        reduce(DataFrame.unionByName, converged)
        .groupBy("group", "n_points")
        .agg(corrected.alias("estimate"))
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column ``x`` from column ``estimate``."""
    terms = [
        f"{1 + (i != j)} * estimate.precision[{i * dimensions + j}]"
        f" * (x[{i}] - estimate.centre[{i}]) * (x[{j}] - estimate.centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.expr(f"abs({' + '.join(terms)})")


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty cube-root approximation."""
    return dof * _cube_root_distribution(dof).inv_cdf(probability) ** 3


def _chi_squared_cdf(value: float, dof: int) -> float:
    return _cube_root_distribution(dof).cdf((value / dof) ** (1 / 3))


def _cube_root_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def _build_initial_estimates(points: DataFrame, ridge: Sequence[float]) -> DataFrame:
    axes = range(len(ridge))
    quartiles = [
        f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 200)" for i in axes
    ]
    normal_iqr = 2 * NormalDist().inv_cdf(0.75)

    def build_estimate_sql(
        start_id: int, centre: list[str], variances: list[str]
    ) -> str:
        diagonal = ", ".join(
            variances[i] if i == j else "0D" for i in axes for j in axes
        )
        return f"named_struct('start', {start_id}, 'centre', array({', '.join(centre)}), 'covariance', array({diagonal}))"

    robust_variances = [
        f"pow(({expr}[2] - {expr}[0]) / {normal_iqr}, 2)" for expr in quartiles
    ]
    median_estimate = build_estimate_sql(
        0, [f"{expr}[1]" for expr in quartiles], robust_variances
    )
    mean_estimate = build_estimate_sql(
        1, [f"avg(x[{i}])" for i in axes], [f"var_pop(x[{i}])" for i in axes]
    )
    estimates = F.expr(f"array({median_estimate}, {mean_estimate})").alias("starts")
    summary = points.groupBy("group").agg(F.count("*").alias("n_points"), estimates)
    return _invert_covariance(
        summary.select("group", "n_points", F.inline("starts")), ridge
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, ridge: Sequence[float], support: float
) -> DataFrame:
    """Run one concentration step per estimate. The bin at the ``support`` cutoff is weighted proportionally."""
    axes = range(len(ridge))
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    keys = ["group", "start", "n_points", "last_log_det"]

    replicated = points.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    joined = lookup(
        replicated,
        estimates.withColumnRenamed("log_det", "last_log_det"),
        ["group", "start"],
        "inner",
    )
    distance_bin = F.floor(
        F.log1p(squared_distance(len(ridge))) * _RINGS_PER_LOG_UNIT
    ).alias("ring")
    sums = [F.expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    bins = joined.groupBy(*keys, distance_bin).agg(F.count("*").alias("n"), *sums)

    preceding_count = "sum(n) OVER (PARTITION BY group, start ORDER BY ring) - n"
    weighted = bins.withColumn(
        "weight",
        F.expr(f"least((ceil({support}D * n_points) - ({preceding_count})) / n, 1D)"),
    )
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in moments
    ]
    centre = ", ".join(f"m{i}" for i in axes)
    covariance = ", ".join(
        f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for i in axes for j in axes
    )
    support_moments = weighted.filter("weight > 0").groupBy(*keys).agg(*means)
    fits = support_moments.selectExpr(
        *keys, f"array({centre}) AS centre", f"array({covariance}) AS covariance"
    )
    refitted = _invert_covariance(fits, ridge)
    return refitted.withColumn(
        "improved", F.col("log_det") < F.col("last_log_det") - _MIN_GAIN
    ).drop("last_log_det")


def _invert_covariance(fits: DataFrame, ridge: Sequence[float]) -> DataFrame:
    """Replace ``centre`` and ``covariance`` with ``estimate`` and ``log_det``.

    Applying the sweep operator to every pivot gives the negated inverse; the product of the pivots is the determinant.
    """
    size = len(ridge)
    ridge_matrix = ", ".join(
        f"{ridge[i] ** 2 * (i == j)}D" for i in range(size) for j in range(size)
    )
    row = f"(cell div {size})"
    column = f"(cell % {size})"
    pivot = f"swept.cells[k * {size + 1}]"
    sweep_sql = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', zip_with(covariance, array({ridge_matrix}), (own, more) -> own + more), 'log_det', 0D),
        (swept, k) -> named_struct(
            'cells', transform(swept.cells, (value, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                WHEN {row} = k OR {column} = k THEN value / {pivot}
                ELSE value - swept.cells[cell - {column} + k] * swept.cells[k * {size} + {column}] / {pivot} END),
            'log_det', swept.log_det + ln({pivot})))"""
    estimate = F.expr(
        "named_struct('centre', centre, 'precision', transform(inverse.cells, value -> -value))"
    )
    inverted = fits.withColumn("inverse", F.expr(sweep_sql))
    return inverted.withColumns(
        {"estimate": estimate, "log_det": F.col("inverse.log_det")}
    ).drop("centre", "covariance", "inverse")
