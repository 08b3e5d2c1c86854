"""Detect and normalize ship, route, month and fuel spelling variants that cause duplicate dimension rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import folded
from wakeline.operators.dedup import most_frequent
from wakeline.operators.joins import lookup
from wakeline.operators.reshape import column_name_from_index, stack_columns
from wakeline.schema import LABELS
from wakeline.sources.scratch import materialize


def find_spelling_variants(
    records: DataFrame, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Find spellings that differ only in case or surrounding spaces, with the most frequent as ``preferred``."""
    counts = (
        stack_columns(records, columns)
        .filter(F.isnotnull("value"))
        .groupBy("column_index", "value")
        .count()
    )
    spellings = materialize(
        counts.select(
            column_name_from_index(columns).alias("column_name"),
            F.col("value").alias("spelling"),
            folded("value").alias("folded"),
            F.col("count").alias("records"),
        )
    )
    group_keys = ["column_name", "folded"]
    label_stats = spellings.groupBy(*group_keys).agg(
        F.count("*").alias("spellings"),
        most_frequent("spelling", "records").alias("preferred"),
    )
    inconsistent_labels = label_stats.filter(F.col("spellings") > 1).drop("spellings")
    return lookup(spellings, inconsistent_labels, group_keys, "inner").select(
        *spellings.columns, "preferred"
    )


def replacements(records: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Return the variants that differ from their preferred spelling."""
    return materialize(
        find_spelling_variants(records, columns).filter(
            F.col("spelling") != F.col("preferred")
        )
    )


def apply_spelling_corrections(
    records: DataFrame, spelling_mapping: DataFrame, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Apply the given spelling replacements and add a ``corrections`` count to each record."""
    result = records.withColumn("corrections", F.lit(0))
    for name in columns:
        column_mapping = spelling_mapping.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "preferred"
        )
        correction_count = F.col("corrections") + F.isnotnull("preferred").cast("int")
        updates = {name: F.coalesce("preferred", name), "corrections": correction_count}
        result = (
            lookup(result, column_mapping, [name])
            .withColumns(updates)
            .drop("preferred")
        )
    return result


def with_preferred_spellings(
    records: DataFrame, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Normalize each label to its most frequent spelling."""
    return apply_spelling_corrections(
        records, replacements(records, columns), columns
    ).select(*records.columns)
