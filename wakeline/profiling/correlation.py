"""Pearson and Spearman correlations between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import clip, nan_to_null
from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.reshape import stack_columns


def compute_correlations(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman coefficients for each pair of columns. Values must be finite.

    Ranks are exact over the whole input, and ties receive their average rank. One shuffle ranks
    all columns, and a second regroups the ranks by row.
    """
    ranked = OrderedGroups.of(
        stack_columns(df, columns, id_column), ["column_index"], ["value"]
    ).ranks()
    mean_rank = (F.col("rows_below") + 1 + F.col("rows_through")) / 2
    ranks = ranked.groupBy(id_column).agg(
        *[
            F.max(F.when(F.col("column_index") == index, mean_rank)).alias(name)
            for index, name in enumerate(columns)
        ]
    )
    spearman = _compute_pearson(ranks, columns, "spearman").drop("n")
    return _compute_pearson(df, columns, "pearson").join(
        spearman, ["column_a", "column_b"]
    )


def _compute_pearson(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    def stddev_or_null(column: str) -> Column:
        # Detect constant columns by min and max, since rounding error can give them a nonzero variance.
        return F.when(F.min(column) < F.max(column), F.stddev_pop(column))

    def compute_coefficient(column_a: str, column_b: str) -> Column:
        return clip(
            nan_to_null(
                F.try_divide(
                    F.covar_pop(column_a, column_b),
                    stddev_or_null(column_a) * stddev_or_null(column_b),
                )
            ),
            1.0,
        )

    coefficients = [
        F.struct(
            F.lit(column_a).alias("column_a"),
            F.lit(column_b).alias("column_b"),
            F.count("*").alias("n"),
            compute_coefficient(column_a, column_b).alias(output_column),
        )
        for column_a, column_b in combinations(columns, 2)
    ]
    return df.agg(F.array(*coefficients).alias("coefficients")).select(
        F.inline("coefficients")
    )
