"""Primary key and referential integrity checks for the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.constraints import key_violations, orphans
from wakeline.operators.reshape import union_all
from wakeline.plans.star import DIMENSION_KEYS, FACTS, PRIMARY_KEYS, Star


def find_primary_key_violations(stored: Star, incoming: Star) -> DataFrame:
    """Find primary keys that would be null or duplicated after appending the incoming tables to the stored ones."""
    return union_all(
        key_violations(stored[table], incoming.get(table), key).select(
            F.lit(table).alias("table_name"),
            _key_as_string(key),
            "stored_rows",
            "incoming_rows",
        )
        for table, key in PRIMARY_KEYS.items()
    )


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact and non-null foreign key that has no matching dimension row."""
    return union_all(
        orphans(star[FACTS], star[table], key).select(
            "id", F.lit(key).alias("column_name"), _key_as_string(key)
        )
        for table, key in DIMENSION_KEYS.items()
    )


def find_unused_keys(star: Star) -> DataFrame:
    """Find dimension keys that no fact references, e.g. from a load interrupted before writing its facts."""
    return union_all(
        star[table]
        .join(star[FACTS].select(key).distinct(), key, "left_anti")
        .select(F.lit(table).alias("table_name"), _key_as_string(key))
        for table, key in DIMENSION_KEYS.items()
    )


def _key_as_string(key: str) -> Column:
    return F.col(key).cast("string").alias("key_value")
