"""Shared support for streaming jobs: checkpointing, output tables and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wakeline.session import settings_applied
from wakeline.sources.scratch import scratch_scope
from wakeline.sources.table import Table

# For low-cardinality aggregations. Only partial aggregates are shuffled, while every shuffle
# partition adds a state store that is checkpointed after each micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_query_start_lock = Lock()


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream new files from an inbox directory, regardless of their modification times.

    By default Spark ignores files over a week older than the newest, which can skip moved or restored files.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    # Parquet subdirectories may encode partition columns, which a recursive lookup would leave null.
    return reader.option("recursiveFileLookup", file_format != "parquet").load(inbox)


class StreamJob(ABC):
    """Base class for jobs that update tables under ``folder`` from any streaming source, such as files or Kafka.

    Spark replays the last micro-batch after a restart. Each batch therefore has a tag that is stable
    across replays and acts as an idempotency key: tables skip writes whose tag is already committed.
    """

    output_mode = "append"
    # Whether to cache each micro-batch. Enable this if ``store`` reads it more than once.
    caches_batch = False
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before a micro-batch is written."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume from the checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        # A query copies the session config when it starts, so the overrides are only needed during startup.
        with _query_start_lock, settings_applied(stream_df.sparkSession, self.settings):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop. Raises if the query fails."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch tags from different checkpoints never collide.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self.caches_batch:
            batch_df.persist()
        try:
            with scratch_scope():
                self.store(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()
