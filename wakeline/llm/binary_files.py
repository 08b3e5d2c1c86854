"""Write raw bytes with Spark's file writer, whose commit protocol handles task failures and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.files import Location


def write_chunks(
    chunks: DataFrame, folder: str, suffix: str, chunks_per_file: int
) -> list[str]:
    """Write a binary column to a new folder as NUL-terminated values and return the file names.

    Spark has no binary sink, but its text sink writes bytes unchanged and supports a custom line separator.
    """
    spark = chunks.sparkSession
    as_text = chunks.toDF("value").select(F.col("value").cast("string"))
    as_text.write.option("maxRecordsPerFile", chunks_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    names = []
    for written_name in Location(spark, folder).entry_names():
        if written_name.startswith("part-"):
            names.append(written_name.removesuffix(".txt") + suffix)
            source = Location(spark, f"{folder}/{written_name}")
            target = Location(spark, f"{folder}/{names[-1]}")
            if not source.file_system.rename(source.hadoop_path, target.hadoop_path):
                raise OSError(f"could not create {folder}/{names[-1]}")
    return names
