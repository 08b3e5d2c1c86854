"""Read raw files as numbered lines: ``file_name``, ``line_no`` (1-based) and ``line``.

Lines come from a directory of text files, or from a line archive, which is a Parquet dataset with
those three columns. In both cases, large files are split across multiple tasks.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators.joins import lookup
from wakeline.sources.datasets import SCHEMAS
from wakeline.sources.files import Location
from wakeline.sources.scratch import materialize

# Spark treats paths as glob patterns, in which these are metacharacters.
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_lines(
    spark: SparkSession, source: str, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from a file, a directory, a glob pattern, or a line archive named ``*.parquet``.

    ``file_name`` is relative to the source, so files with the same name in different subdirectories
    don't collide. ``file_paths`` selects a subset of the source's files by full path. Raises
    ``AnalysisException`` if the path doesn't exist.
    """
    if file_paths is None and source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["voyage_csv_lines"]).parquet(source)
    paths = (
        [source]
        if file_paths is None
        else [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in file_paths]
    )
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    root_pattern = (
        f"^[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{_get_root_depth(spark, source)}}}/"
    )
    return _number_lines(
        text_df.withColumn(
            "file_name",
            _percent_decode(F.regexp_replace("_metadata.file_path", root_pattern, "")),
        )
    )


def unpack_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Unpack archived files as text into a new directory, without shuffling the lines.

    Each file becomes a subdirectory of part files, named by a hash so that any file name is safe. Each
    line is prefixed with its line number to preserve gaps, and embedded newlines are percent-encoded.
    """
    file_key = F.sha2("file_name", 256).alias("file_key")
    escaped_line = F.replace(
        F.replace("line", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    lines_df.select(
        file_key, F.concat_ws(",", "line_no", escaped_line)
    ).write.partitionBy("file_key").text(f"{output_dir}/files")
    lines_df.select("file_name").distinct().select(file_key, "file_name").write.parquet(
        f"{output_dir}/names"
    )


def read_unpacked_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of the files written by :func:`unpack_lines`."""
    text_df = spark.read.text(
        f"{input_dir}/files", lineSep="\n", recursiveFileLookup=True
    )
    fields = F.split("value", ",", 2)
    lines_df = text_df.select(
        F.regexp_extract("_metadata.file_path", "/file_key=([^/]*)/[^/]*$", 1).alias(
            "file_key"
        ),
        fields[0].cast("long").alias("line_no"),
        F.replace(
            F.replace(fields[1], F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        ).alias("line"),
    )
    joined_df = lookup(lines_df, spark.read.parquet(f"{input_dir}/names"), ["file_key"])
    return materialize(joined_df.select("file_name", "line_no", "line"))


def _get_root_depth(spark: SparkSession, source: str) -> int:
    """Return the path depth of the base directory that contains all source files."""
    prefix, *glob_suffix = _GLOB_CHARACTER.split(source, maxsplit=1)
    location = Location(spark, f"{prefix}x" if glob_suffix else prefix)
    depth = location.file_system.makeQualified(location.hadoop_path).depth()
    return (
        depth - 1
        if glob_suffix or location.file_system.isFile(location.hadoop_path)
        else depth
    )


def _percent_decode(name: Column) -> Column:
    """Decode the percent-encoding that Spark applies to paths and partition values, preserving plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines without shuffling them: add a line's position in its block to the line count of earlier blocks."""
    # monotonically_increasing_id is not stable across reads, so materialize the IDs before using them.
    scanned_df = materialize(
        text_df.select(
            "file_name",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("scan_id"),
            F.col("value").alias("line"),
        )
    )
    block_keys = ["file_name", "block"]
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = F.coalesce(F.sum("lines").over(preceding_blocks), F.lit(0)) + 1
    offsets_df = (
        scanned_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.min("scan_id").alias("first_id"))
        .select(*block_keys, (first_line_no - F.col("first_id")).alias("shift"))
    )
    line_no = F.col("scan_id") + F.col("shift")
    return lookup(scanned_df, offsets_df, block_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )
