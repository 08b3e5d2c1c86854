"""Deduplication and top-N selection by key. Rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Null is treated as a regular key value."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def keep_first_labels(
    df: DataFrame, keys: Sequence[str], labels: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`keep_first`, optimized for low-cardinality labels and a numeric last ``order_by`` column.

    A hash aggregate first reduces the input to its distinct labels, which avoids sorting the full input.
    """
    *leading_cols, last_col = order_by
    aggregated_df = df.groupBy(*keys, *labels, *leading_cols).agg(
        F.min(last_col).alias(last_col)
    )
    return (
        keep_first(aggregated_df, keys, order_by)
        if labels or leading_cols
        else aggregated_df
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with the row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def most_frequent(label_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null label with the highest count. Ties go to the label that sorts first."""
    return F.min_by(
        label_col,
        F.when(F.isnotnull(label_col), F.struct(-F.col(count_col), label_col)),
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_kept")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_kept.{name}" for name in df.columns]
    )
