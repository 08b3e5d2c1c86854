"""CSV extraction queries over the line archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.ordered import number_by_counter
from wakeline.schema import SOURCE_COLUMNS
from wakeline.sources.csv_files import (
    FILE_ORDER,
    extract,
    get_invalid_lines,
    summarize_files,
    parse_lines,
)
from wakeline.sources.datasets import read_dataset
from wakeline.sources.scratch import scratch_folder
from wakeline.sources.table import Table
from wakeline.sources.text_lines import read_unpacked_lines, unpack_lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived CSV files to a scratch directory and parse them into typed records in source order."""
    scratch_dir = scratch_folder(spark, "csv")
    unpack_lines(
        read_dataset(spark, data_dir, "voyage_csv_lines"), f"{scratch_dir}/restored"
    )
    extraction = extract(read_unpacked_lines(spark, f"{scratch_dir}/restored"))
    extraction.report_faults(scratch_dir)
    return number_by_counter(extraction.records, FILE_ORDER, "src_seq").select(
        *FILE_ORDER, "src_seq", *SOURCE_COLUMNS
    )


def csv_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid lines, so that senders can be told what to fix."""
    quarantine = Table(spark, scratch_folder(spark, "refused-lines"))
    quarantine.append(
        get_invalid_lines(
            parse_lines(read_dataset(spark, data_dir, "voyage_csv_lines"))
        )
    )
    return quarantine.read()


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source record count with the extracted row count for each raw file."""
    return summarize_files(
        parse_lines(read_dataset(spark, data_dir, "voyage_csv_lines"))
    )
