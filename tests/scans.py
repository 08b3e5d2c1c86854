"""Helper for counting how many times a job scans its input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame with the same rows, and a function that reports its scan count."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return (
        df.filter(F.udf(count_row, "boolean").asNondeterministic()()),
        lambda: rows_read.value / row_count,
    )
