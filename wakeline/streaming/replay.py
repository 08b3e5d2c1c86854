"""Backfill a streaming job from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.files import Location
from wakeline.sources.scratch import scratch_folder
from wakeline.streaming.job import StreamJob, read_file_stream


def replay_history(
    history: DataFrame, order_col: str, job: StreamJob, deliveries: int = 2
) -> DataFrame:
    """Replay all rows, unchanged, through a new job and return its result.

    Rows land in an input directory in deliveries of roughly equal size, in ascending order of the
    non-null column ``order_col``. After each delivery, the job restarts from its checkpoint, as it
    would under a scheduler.
    """
    spark = history.sparkSession
    input_dir = scratch_folder(spark, "inbox")
    quantiles = [i / deliveries for i in range(1, deliveries)]
    boundaries = (
        history.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    delivery_index = sum(
        ((F.col(order_col) > boundary).cast("int") for boundary in boundaries or []),
        F.lit(0),
    )
    history.withColumn("pending", delivery_index).write.mode("append").partitionBy(
        "pending"
    ).parquet(input_dir)
    if not boundaries:
        # A job creates its tables in its first batch, which requires an input file even if the history is empty.
        history.limit(0).write.parquet(f"{input_dir}/delivery-empty")
    for i in range(deliveries if boundaries else 1):
        # All deliveries are written in one pass. Renaming a partition to match the source glob exposes it to the stream.
        if (pending_dir := Location(spark, f"{input_dir}/pending={i}")).exists():
            pending_dir.rename(f"delivery-{i}")
        job.catch_up(read_file_stream(spark, f"{input_dir}/delivery-*", history.schema))
    return job.result()
