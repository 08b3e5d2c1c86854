"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import nan_to_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so comparisons and counts treat them the same."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot ``columns`` into one row per input row and column, with its ``value`` and ``column_index``.

    An index is much cheaper than a name to shuffle and sort; :func:`column_name_from_index` restores the name.
    """
    return df.select(
        *id_columns, F.posexplode(F.array(*columns)).alias("column_index", "value")
    )


def column_name_from_index(columns: Sequence[str]) -> Column:
    """Map ``column_index`` back to its name in ``columns``."""
    return F.lit(list(columns))[F.col("column_index")]
