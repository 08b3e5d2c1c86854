"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import all_of
from wakeline.operators.hot_groups import find_skewed_groups
from wakeline.sources.scratch import materialize

_SALT_COLUMN = "_salt"
# Types that are stable across task retries, unlike sums of doubles and collected arrays.
_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp", "timestamp_ntz")


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality; ``how`` is inner, left, semi or anti."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` is inner, left, semi or anti.

    Spark broadcasts a table within the broadcast threshold, so ``rows`` isn't shuffled. A table
    estimated to be larger is materialized to get its actual size. If it still exceeds the threshold,
    both sides are shuffled, and each skewed key is salted in proportion to its share of the rows.
    """
    if not fits_broadcast(table):
        table = materialize(table)
    if not fits_broadcast(table) and (skewed_groups := find_skewed_groups(rows, keys)):
        # Equal keys only produce the same hash if they have the same type.
        table = table.withColumns(
            {key: F.col(key).try_cast(rows.schema[key].dataType) for key in keys}
        )
        table = table.withColumn(
            _SALT_COLUMN,
            F.explode(F.sequence(F.lit(0), skewed_groups.slices_of_row() - 1)),
        )
        rows = rows.withColumn(
            _SALT_COLUMN,
            F.pmod(_row_salt(rows), skewed_groups.slices_of_row()).cast("int"),
        )
        keys = [*keys, _SALT_COLUMN]
    joined_df = (
        null_safe_join(rows, table, keys, how)
        if match_nulls
        else rows.join(table, list(keys), how)
    )
    return joined_df.drop(_SALT_COLUMN)


def find_existing_keys(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    time_key: str | None = None,
) -> DataFrame:
    """Return the batch keys that already exist in a much larger target table.

    Only the target partitions present in the batch are read, and they aren't shuffled if the batch
    keys can be broadcast. For a larger batch, keys whose ``time_key`` is later than the maximum in
    those partitions are dropped first. They can't match, and in log data they are most of the batch.
    """
    partition_values = batch_df.agg(F.collect_set(partition_column)).first()[0]
    target_keys_df = target_df.filter(
        F.col(partition_column).isin(partition_values)
    ).select(*keys)
    batch_keys_df = batch_df.select(*keys)
    if time_key and not fits_broadcast(batch_keys_df):
        batch_keys_df = batch_keys_df.filter(
            F.col(time_key) <= target_keys_df.agg(F.max(time_key)).scalar()
        )
    return lookup(
        target_keys_df, batch_keys_df.distinct(), keys, "left_semi"
    ).distinct()


def _row_salt(rows: DataFrame) -> Column:
    """Build a salt from the row hash and partition ID, so duplicates in different partitions are also spread out."""
    hash_columns = [name for name, dtype in rows.dtypes if dtype in _EXACT_TYPES]
    return F.hash(F.lit(0), *hash_columns).cast("long") + F.spark_partition_id()
