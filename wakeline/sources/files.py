"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def entry_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, since one Py4J call per entry would be slow.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        listing = (
            getattr(jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        temp_path = self.hadoop_path.suffix(".draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        Location(self.spark, temp_path.toString()).rename(self.hadoop_path.getName())

    def rename(self, new_name: str) -> None:
        """Rename this file or directory within its parent directory."""
        target_path = Location(
            self.spark, f"{self.hadoop_path.getParent().toString()}/{new_name}"
        ).hadoop_path
        if not self.file_system.rename(self.hadoop_path, target_path):
            raise OSError(f"could not create {target_path.toString()}")
