"""Data quality checks for delivered files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.dates import month_number
from wakeline.functions.numeric import any_of
from wakeline.operators.joins import lookup
from wakeline.operators.reshape import replace_nans_with_nulls, union_all
from wakeline.schema import SOURCE_COLUMNS
from wakeline.sources.scratch import materialize


def compute_file_quality_metrics(records: DataFrame) -> DataFrame:
    """Count the incomplete, invalid, late and duplicate records in each file.

    A record is late if its month is neither the delivery month nor the previous month.
    """
    month = month_number("month")
    violation_conditions = {
        "incomplete": any_of(F.isnull(name) for name in SOURCE_COLUMNS),
        "bad_distance": F.col("distance") <= 0,
        "negative_amount": (F.col("fuel_consumption") < 0)
        | (F.col("co2_emissions") < 0),
        "bad_efficiency": ~F.col("engine_efficiency").between(0, 100),
        "unknown_month": F.isnotnull("month") & month.isNull(),
    }
    is_late = F.pmod(F.month("delivered_at") - month, 12) > 1
    record_counts = (
        replace_nans_with_nulls(records)
        .groupBy("file_name", *SOURCE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_if(is_late).alias("late"))
    )
    return record_counts.groupBy("file_name").agg(
        F.sum("copies").alias("records"),
        *[
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in violation_conditions.items()
        ],
        F.sum("late").alias("late"),
        (F.sum("copies") - F.count("*")).alias("repeated"),
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find files with exactly the same records as an earlier ``original_file``, ignoring row order.

    An additive fingerprint of row hashes identifies candidates without shuffling the records. Each
    candidate is then compared record by record with the earliest file that has the same fingerprint.
    """
    normalized_records = replace_nans_with_nulls(
        records.select("file_name", "src_seq", *SOURCE_COLUMNS)
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*SOURCE_COLUMNS, *map(F.isnull, SOURCE_COLUMNS))
    file_fingerprints = normalized_records.groupBy("file_name").agg(
        F.min("src_seq").alias("first_seq"),
        F.count("*").alias("records"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("fingerprint"),
    )
    return confirm_duplicate_files(materialize(file_fingerprints), normalized_records)


def confirm_duplicate_files(
    file_fingerprints: DataFrame, records: DataFrame
) -> DataFrame:
    """Return confirmed duplicates among files whose record count and fingerprint match an earlier file."""
    join_keys = ["records", "fingerprint"]
    duplicate_dfs = []
    while True:
        originals = file_fingerprints.groupBy(*join_keys).agg(
            F.min_by("file_name", "first_seq").alias("original_file")
        )
        candidates = lookup(file_fingerprints, originals, join_keys).filter(
            F.col("file_name") != F.col("original_file")
        )
        false_positives = materialize(_find_false_positives(candidates, records))
        duplicate_dfs.append(candidates.join(false_positives, "file_name", "left_anti"))
        if false_positives.isEmpty():
            return union_all(duplicate_dfs).select(
                "file_name", "original_file", "records"
            )
        # Fingerprint collision: the remaining files may still be duplicates of one another.
        file_fingerprints = file_fingerprints.join(
            false_positives, "file_name", "left_semi"
        )


def _find_false_positives(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Find candidates whose record frequencies differ from their original's. Assumes equal total row counts."""
    originals = candidates.select(
        F.col("original_file").alias("file_name"), "original_file"
    ).distinct()
    candidate_counts, original_counts = (
        lookup(records, files, ["file_name"], "inner")
        .groupBy("file_name", "original_file", *SOURCE_COLUMNS)
        .count()
        for files in (candidates.select("file_name", "original_file"), originals)
    )
    join_keys = ["original_file", *SOURCE_COLUMNS, "count"]
    unmatched = lookup(
        candidate_counts,
        original_counts.select(*join_keys),
        join_keys,
        "left_anti",
        match_nulls=True,
    )
    return unmatched.select("file_name").distinct()
