"""Parquet tables with atomic, idempotent writes.

A plain ``overwrite`` loses the old rows if the job fails midway, and a plain ``append`` duplicates
rows when a batch is replayed. Each write therefore goes to its own subdirectory, and is committed
only once a small marker file is written next to its data::

    fuel_fact/write=00000001_full_<tag>/     full snapshot of the table
    fuel_fact/write=00000002_added_<tag>/    rows appended since the snapshot

Nothing is overwritten or deleted. ``retire`` gives obsolete directories a hidden name, after which
any Parquet reader sees each row once. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.sources.files import Location

_PREFIX, _RETIRED_PREFIX = "write=", "_retired-"
_FULL, _ADDED = "full", "added"
_WRITE_NAME_PATTERN = re.compile(
    rf"(?:{_PREFIX}|{_RETIRED_PREFIX})(\d{{8,}})_({_FULL}|{_ADDED})_(.*)"
)


class _Write(NamedTuple):
    folder: str
    number: int
    kind: str
    tag: str


def get_commit_marker(spark: SparkSession, base_dir: str, commit_id: str) -> Location:
    """Return the marker file whose creation atomically commits all ``commit_id`` writes to tables in ``base_dir``."""
    return Location(spark, f"{base_dir}/_commits/{commit_id}")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet writes read as one table. Writes under a ``commit`` are visible once its marker exists."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    commit: str | None = None

    def exists(self) -> bool:
        return self._latest() is not None

    def schema(self) -> StructType:
        """Return the declared schema, including column metadata."""
        return StructType.fromJson(self._latest_marker()["schema"])

    def notes(self) -> dict[str, Any]:
        """Return the table metadata recorded by the latest committed write."""
        return self._latest_marker()["notes"]

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            write.tag == tag and self._finished_marker(write)
            for write in self._writes()
        )

    def live_folders(self) -> list[str]:
        """Return the table's active directories, newest first. A retention policy may expire the others."""
        latest, active_dirs = self._latest(), []
        for write in reversed(self._writes() if latest else []):
            if (
                write.number <= latest["number"]
                and write.number not in latest["unfinished"]
            ):
                active_dirs.append(write.folder)
                if write.kind == _FULL:
                    break
        return active_dirs

    def retire(self) -> None:
        """Hide superseded and uncommitted writes, keeping their tags. Subsequent reads of superseded rows fail."""
        active_dirs = set(self.live_folders())
        for write in self._writes():
            name = write.folder.rpartition("/")[2]
            if write.folder not in active_dirs and name.startswith(_PREFIX):
                Location(self.spark, write.folder).rename(
                    _RETIRED_PREFIX + name.removeprefix(_PREFIX)
                )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table; later writes don't change the result."""
        schema = self.schema()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self.live_folders()).select(*schema.names)

    def create(self, schema: StructType) -> None:
        """Create an empty table with this schema if the table doesn't exist."""
        if not self.exists():
            self._finish(self._next_folder(_FULL, ""), schema)

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the table's data and schema. Skipped if ``tag`` is already committed."""
        if not (tag and self.holds(tag)):
            self._finish(self._write(df, _FULL, tag), df.schema)

    def rewrite(self, df: DataFrame, metadata: Mapping[str, Any] | None = None) -> None:
        """Replace the table's data, keeping its declared schema and, by default, its current metadata."""
        schema = self.schema()
        self._finish(
            self._write(df.to(schema), _FULL, ""), schema, metadata or self.notes()
        )

    def append(
        self, df: DataFrame, tag: str = "", metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Append rows by column name, creating the table if needed. Skipped if ``tag`` is already committed.

        Missing columns are filled with nulls. Columns not in the table's schema raise ``ValueError``.
        """
        if tag and self.holds(tag):
            return
        schema = self.schema() if self.exists() else df.schema
        unknown_columns = [name for name in df.columns if name not in schema.names]
        if unknown_columns:
            raise ValueError(f"{self.path} has no column {', '.join(unknown_columns)}")
        self._finish(self._write(df.to(schema), _ADDED, tag), schema, metadata)

    def append_once(self, df: DataFrame) -> None:
        """Append idempotently, using the row count and a content checksum as the write's tag."""
        count, checksum = df.agg(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
        ).first()
        self.append(df, tag=f"{count}-rows-{checksum}")

    def _writes(self) -> list[_Write]:
        matches = map(
            _WRITE_NAME_PATTERN.fullmatch, Location(self.spark, self.path).entry_names()
        )
        writes = [
            _Write(f"{self.path}/{match[0]}", int(match[1]), match[2], match[3])
            for match in matches
            if match
        ]
        return sorted(writes, key=lambda write: write.number)

    def _marker(self, write_dir: str) -> Location:
        return Location(self.spark, f"{write_dir}/_finished.json")

    def _finished_marker(self, write: _Write) -> dict[str, Any] | None:
        marker_file = self._marker(write.folder)
        if not marker_file.exists():
            return None
        marker = {
            "number": write.number,
            "unfinished": [],
            "commit": None,
        } | json.loads(marker_file.read_text())
        is_pending = (
            marker["commit"]
            and not get_commit_marker(
                self.spark, f"{self.path}/..", marker["commit"]
            ).exists()
        )
        return None if is_pending else marker

    def _latest(self) -> dict[str, Any] | None:
        return next(
            filter(None, map(self._finished_marker, reversed(self._writes()))), None
        )

    def _latest_marker(self) -> dict[str, Any]:
        marker = self._latest()
        if marker is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return marker

    def _next_folder(self, kind: str, tag: str) -> str:
        write_number = max((write.number for write in self._writes()), default=0) + 1
        return f"{self.path}/{_PREFIX}{write_number:08d}_{kind}_{tag}"

    def _write(self, df: DataFrame, kind: str, tag: str) -> str:
        write_dir = self._next_folder(kind, tag)
        if self.partition_by:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(write_dir)
        return write_dir

    def _finish(
        self,
        write_dir: str,
        schema: StructType,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        # Each marker lists the uncommitted writes, so readers only need the latest marker.
        write_number, kind, _ = _WRITE_NAME_PATTERN.fullmatch(
            write_dir.rpartition("/")[2]
        ).groups()
        uncommitted = []
        if kind == _ADDED:
            latest = self._latest() or {"number": 0, "unfinished": []}
            uncommitted = [
                *latest["unfinished"],
                *range(latest["number"] + 1, int(write_number)),
            ]
        marker = {
            "schema": schema.toNullable().jsonValue(),
            "notes": dict(metadata or {}),
        }
        marker |= {"unfinished": uncommitted, "commit": self.commit}
        self._marker(write_dir).write_text(json.dumps(marker))


@dataclass(frozen=True)
class MergeTable:
    """A keyed merge-on-read table whose upsert cost scales with the size of the update, not of the table.

    Changes are appended, and ``combine`` reduces all versions of a key to one row at read time. It
    must give the same result however the versions are grouped, as a sum or "latest wins" does.

    Every ``compact_after`` writes, the table is compacted by replacing the versions with the merged
    rows, provided the deltas are at least half the size of the base. This keeps the total cost linear.
    """

    versions: Table
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 32

    def read(self) -> DataFrame:
        return self.combine(self.versions.read())

    def merge(self, changes_df: DataFrame, tag: str = "") -> None:
        self.versions.append(changes_df, tag)
        active_dirs = self.versions.live_folders()
        if len(active_dirs) % self.compact_after == 0:
            *delta_sizes, base_size = (
                Location(self.versions.spark, write_dir).size()
                for write_dir in active_dirs
            )
            if 2 * sum(delta_sizes) >= base_size:
                self.versions.rewrite(self.read())
