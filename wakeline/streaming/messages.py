"""Streaming jobs for the message log, where individual reports may be late, duplicated, corrected or withdrawn.

None of the jobs uses a watermark, since a delivery must be processed however late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.dates import seconds_between
from wakeline.functions.kpis import with_grades
from wakeline.operators.dedup import keep_last
from wakeline.operators.joins import find_existing_keys
from wakeline.schema import MEASURES, SOURCE_COLUMNS
from wakeline.session import run_concurrently
from wakeline.sources.messages import READABLE, UNREADABLE, WITHDRAWAL, parse_messages
from wakeline.sources.table import MergeTable, Table
from wakeline.streaming.job import SMALL_STATE_CONF, StreamJob

LATE_ARRIVAL_THRESHOLD_SECONDS = 3600


class MessageIngest(StreamJob):
    """Deduplicates, grades and appends readable messages, and quarantines unreadable deliveries.

    Redeliveries are detected against the stored messages in the same month partitions, so there is
    no streaming state that grows with the log.
    """

    caches_batch = True
    _IDENTITY = ["report_id", "sent_at", "payload_digest"]

    @property
    def messages(self) -> Table:
        return self.table("messages", partition_by=["sent_month"])

    @property
    def quarantine(self) -> Table:
        return self.table("unreadable_deliveries")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hashed_df = parse_messages(stream_df).withColumn(
            "payload_digest", F.unhex(F.sha2("payload", 256))
        )
        # Only quarantined rows still need the raw payload, so null out the rest to shrink the cached batch.
        return hashed_df.withColumn(
            "payload", F.when(F.col("status") == UNREADABLE, F.col("payload"))
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        unreadable_df = batch_df.filter(F.col("status") == UNREADABLE).drop(
            "status", "payload_digest", *SOURCE_COLUMNS
        )
        readable_df = batch_df.filter(F.col("status") == READABLE)
        # Concurrent writes would each parse the batch, so let one populate the cache while stored files are listed.
        _, existing_df = run_concurrently(
            self.spark,
            lambda: self.quarantine.append(unreadable_df, tag),
            lambda: self.messages.read() if self.messages.exists() else None,
        )
        self.messages.append(with_grades(self._unseen(readable_df, existing_df)), tag)

    def result(self) -> DataFrame:
        return self.messages.read().drop("payload_digest", "sent_month")

    def _unseen(
        self, readable_df: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0.
        deliveries_df = readable_df.withColumns(
            {name: F.col(name) + 0.0 for name in MEASURES}
        ).select(
            *self._IDENTITY,
            *SOURCE_COLUMNS,
            F.trunc("sent_at", "month").alias("sent_month")
        )
        # The deduplication key determines all other columns, and the join reuses this shuffle.
        deduplicated_df = deliveries_df.dropDuplicates(self._IDENTITY)
        if existing_df is None:
            return deduplicated_df
        existing_keys_df = find_existing_keys(
            existing_df, deliveries_df, self._IDENTITY, "sent_month", time_key="sent_at"
        )
        return deduplicated_df.join(existing_keys_df, self._IDENTITY, "left_anti")


class CurrentReports(StreamJob):
    """Maintains the latest version of each report, even when versions arrive out of order.

    A withdrawal stays in the table as a tombstone, so that an older version can't restore the report.
    """

    @property
    def reports(self) -> MergeTable:
        return MergeTable(self.table("reports"), self._newest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_messages(stream_df).select(
            "report_id", "delivery_id", "sent_at", *SOURCE_COLUMNS, "status"
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.reports.merge(
            self._newest(batch_df.filter(F.col("status") != UNREADABLE)), tag
        )

    def result(self) -> DataFrame:
        return self.reports.read().filter(F.col("status") != WITHDRAWAL).drop("status")

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        return keep_last(versions_df, ["report_id"], ["sent_at", "delivery_id"])


class FeedHealth(StreamJob):
    """Counts deliveries, withdrawals, unreadable payloads and late arrivals by the day they were sent."""

    output_mode = "update"
    settings = SMALL_STATE_CONF

    @property
    def days(self) -> MergeTable:
        return MergeTable(
            self.table("feed_health"),
            lambda df: keep_last(df, ["sent_day"], ["deliveries"]),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_day = parse_messages(stream_df).groupBy(
            F.to_date("sent_at").alias("sent_day")
        )
        return by_day.agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("status") == WITHDRAWAL).alias("withdrawals"),
            F.count_if(F.col("status") == UNREADABLE).alias("unreadable"),
            F.count_if(
                seconds_between("sent_at", "received_at")
                > LATE_ARRIVAL_THRESHOLD_SECONDS
            ).alias("late"),
            F.max("received_at").alias("last_received_at"),
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        # Omit the tag: a replayed batch must execute for Spark to commit its state, and it yields the same totals.
        self.days.merge(batch_df)

    def result(self) -> DataFrame:
        return self.days.read()
