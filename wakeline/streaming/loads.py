"""Daily incremental load of new files into the star schema, with exactly-once semantics."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import DEFAULT_THRESHOLDS, Thresholds
from wakeline.plans.append import append_records
from wakeline.plans.checked_load import UNSTORABLE_RECORDS, split_valid_records
from wakeline.plans.star import FACTS, SOURCE_ORDER
from wakeline.plans.warehouse import Warehouse
from wakeline.sources.csv_files import FILE_ORDER, extract
from wakeline.sources.text_lines import read_lines
from wakeline.streaming.job import StreamJob, read_file_stream

_FILES_PER_LOAD = 10_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class RecordLoader(StreamJob):
    """Appends a stream of typed records to a warehouse, each micro-batch in ``src_seq`` order.

    Records that violate database constraints are quarantined in the job's directory with the rejection reason.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.thresholds = thresholds
        warehouse.create()

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self._append(batch_df, SOURCE_ORDER, tag)

    def result(self) -> DataFrame:
        return self.warehouse.read(FACTS)

    def _append(self, records_df: DataFrame, order_by: Sequence[str], tag: str) -> None:
        if self.warehouse.enforces_constraints:
            records_df, rejected_df = split_valid_records(records_df)
            self.table(UNSTORABLE_RECORDS).append(rejected_df, tag)
        append_records(self.warehouse, records_df, order_by, self.thresholds, tag)


class CsvFileLoader(RecordLoader):
    """Appends the CSV files in an inbox directory to a warehouse.

    The stream contains only the paths of new files, as each file must be parsed with its own header.
    Invalid files are rejected entirely, and their invalid lines are quarantined in the job's directory.
    """

    def new_files(self, inbox: str) -> DataFrame:
        """Return the stream of new file paths to use as this job's input."""
        return read_file_stream(self.spark, inbox, _FILE_SCHEMA, "binaryFile").select(
            F.lit(inbox).alias("inbox"), "path"
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Load the files in path order, in bounded chunks. Chunk boundaries don't affect IDs or keys."""
        # Deduplicate, since a glob character in a file name makes Spark list the batch's other files twice.
        files = batch_df.distinct().orderBy("path").toLocalIterator()
        for chunk_index, chunk in enumerate(
            iter(lambda: list(islice(files, _FILES_PER_LOAD)), [])
        ):
            lines_df = read_lines(
                self.spark, chunk[0].inbox, [file.path for file in chunk]
            )
            extraction = extract(lines_df, check_quotes=True)
            extraction.report_faults(self.folder)
            self._append(extraction.records, FILE_ORDER, f"{tag}-{chunk_index}")
