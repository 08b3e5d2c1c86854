"""Streaming ingestion of transponder position fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_position
from wakeline.operators.joins import find_existing_keys
from wakeline.passages.tracks import FIX_KEY, FIX_DEDUP_ORDER, kept_fixes
from wakeline.session import run_concurrently
from wakeline.sources.table import MergeTable, Table
from wakeline.streaming.job import StreamJob


class PositionIngest(StreamJob):
    """Stores valid fixes partitioned by day, quarantines invalid ones, and maintains each ship's latest position."""

    caches_batch = True
    # Even a small batch may write to many date partitions, so avoid coalescing it into a single task.
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

    @property
    def tracks(self) -> MergeTable:
        return MergeTable(
            self.table("tracks", partition_by=["reported_on"]), self._one_per_moment
        )

    @property
    def last_positions(self) -> MergeTable:
        return MergeTable(self.table("last_positions"), self._per_ship)

    @property
    def quarantine(self) -> Table:
        return self.table("invalid_fixes")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("reported_on", F.to_date("reported_at"))

    def store(self, batch_df: DataFrame, tag: str) -> None:
        fixes_df = self._one_per_moment(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(
                batch_df.filter(~is_valid_position("latitude", "longitude")), tag
            ),
            lambda: self.last_positions.merge(
                self._per_ship(self._counted(fixes_df, batch_df)), tag
            ),
        )
        # Write tracks last: once they contain this batch, its fixes would no longer be counted as new.
        self.tracks.merge(fixes_df, tag)

    def result(self) -> DataFrame:
        return self.last_positions.read().drop("received_at")

    def _counted(self, fixes_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Convert each fix to a partial aggregate, with a count of 1 if its key is new and 0 if already stored."""
        is_new = F.lit(True)
        if self.tracks.versions.exists():
            existing_keys_df = find_existing_keys(
                self.tracks.versions.read(), batch_df, FIX_KEY, "reported_on"
            )
            fixes_df = fixes_df.join(
                existing_keys_df.withColumn("is_stored", F.lit(True)),
                list(FIX_KEY),
                "left",
            )
            is_new = F.isnull("is_stored")
        time_range_cols = dict.fromkeys(
            ("first_reported_at", "last_reported_at"), F.col("reported_at")
        )
        return fixes_df.withColumns({"fixes": is_new.cast("long")} | time_range_cols)

    @staticmethod
    def _one_per_moment(fixes_df: DataFrame) -> DataFrame:
        return kept_fixes(fixes_df, "reported_on")

    @staticmethod
    def _per_ship(summaries_df: DataFrame) -> DataFrame:
        newest_first = F.expr("TIMESTAMP_NTZ '1970-01-01' - last_reported_at")
        aggregated_df = summaries_df.groupBy("ship_id").agg(
            F.sum("fixes").alias("fixes"),
            F.min("first_reported_at").alias("first_reported_at"),
            F.min(F.struct(newest_first, *FIX_DEDUP_ORDER, "last_reported_at")).alias(
                "last"
            ),
        )
        latest_fix_cols = [
            f"last.{name}" for name in ("last_reported_at", *FIX_DEDUP_ORDER)
        ]
        return aggregated_df.select(
            "ship_id", "fixes", "first_reported_at", *latest_fix_cols
        )
