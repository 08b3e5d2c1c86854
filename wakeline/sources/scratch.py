"""Scratch directories on shared storage, used to materialize DataFrames and truncate lineage.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss. Each
gets a directory with a unique random name. These directories are the only thing this library deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.session import is_single_process
from wakeline.sources.files import Location

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted when the enclosing scope exits, or on application exit if unscoped."""
    path = f"{_get_shared_root(spark)}/wakeline-{purpose}-{uuid.uuid4().hex}"
    scratch_dir = Location(spark, path)
    scratch_dir.file_system.mkdirs(scratch_dir.hadoop_path)
    scoped_dirs = _scope.get()
    if scoped_dirs is None:
        scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Intended for jobs that write all their results before returning, such as a load or a micro-batch.
    """
    scoped_dirs: list[Location] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and return a Parquet scan of the result.

    Unlike a cache, the copy is unaffected by executor loss, and the optimizer knows its size.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
