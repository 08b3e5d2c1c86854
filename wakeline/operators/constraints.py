"""Checks for primary key, foreign key and string length constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import any_of
from wakeline.functions.text import stored_length
from wakeline.operators.joins import fits_broadcast, lookup


def key_violations(
    stored_df: DataFrame, incoming_df: DataFrame | None, key: str
) -> DataFrame:
    """Return null or duplicate keys across both inputs, with ``stored_rows`` and ``incoming_rows`` counts."""
    keys_df = stored_df.select(key, F.lit(True).alias("is_stored"))
    if incoming_df is not None:
        keys_df = keys_df.unionByName(
            incoming_df.select(key, F.lit(False).alias("is_stored"))
        )
    counts_df = keys_df.groupBy(key).agg(
        F.count_if("is_stored").alias("stored_rows"),
        F.count_if(~F.col("is_stored")).alias("incoming_rows"),
    )
    return counts_df.filter(
        F.isnull(key) | (F.col("stored_rows") + F.col("incoming_rows") > 1)
    )


def orphans(fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Return fact rows whose non-null foreign key has no match in the dimension table."""
    non_null_df = fact_df.filter(F.isnotnull(key))
    dim_keys_df = dim_df.select(key)
    if fits_broadcast(dim_keys_df):
        return non_null_df.join(dim_keys_df, key, "left_anti")
    # Usually few keys are missing, so a lookup against them avoids shuffling the fact table.
    missing_keys_df = (
        non_null_df.select(key).distinct().join(dim_keys_df, key, "left_anti")
    )
    return lookup(non_null_df, missing_keys_df, [key], "left_semi")


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any of the string columns exceeds its maximum length. The result is never null."""
    return F.coalesce(
        any_of(stored_length(name) > limit for name, limit in max_lengths.items()),
        F.lit(False),
    )


def width_violations(
    df: DataFrame, id_col: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per length violation, with ``column_name``, ``value_length`` and ``max_length``."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            stored_length(name).alias("value_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    candidates_df = df.filter(exceeds_max_length(max_lengths)).select(
        id_col, F.inline(F.array(*length_structs))
    )
    return candidates_df.filter(F.col("value_length") > F.col("max_length"))


def truncate_to_max_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Truncate each string to its maximum length. Rows without length violations lose only trailing spaces."""
    return df.withColumns(
        {name: F.substring(name, 1, limit) for name, limit in max_lengths.items()}
    )
