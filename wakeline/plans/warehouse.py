"""Star schema storage: four tables in a Parquet directory or a relational database."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators.reshape import replace_nans_with_nulls, union_all
from wakeline.plans.star import (
    DIMENSION_KEYS,
    FACTS,
    MONTHS,
    PRIMARY_KEYS,
    ROUTES,
    SHIPS,
    Star,
)
from wakeline.schema import MAX_TEXT_LENGTHS
from wakeline.session import run_concurrently
from wakeline.sources.database import Database, quoted_column
from wakeline.sources.table import Table, get_commit_marker

TABLE_COLUMNS = {
    SHIPS: "ship_id string, ship_type string, fuel_type string",
    ROUTES: "route_id string",
    MONTHS: "month_id bigint, month string, month_num int",
    FACTS: (
        "id bigint, ship_id string, route_id string, month_id bigint, distance double, "
        "fuel_consumption double, co2_emissions double, weather_conditions string, engine_efficiency double, "
        "fuel_per_nm double, co2_per_nm double, eff_grade string, co2_grade string, created_at timestamp_ntz"
    ),
}

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_SQL_DEFAULTS = {
    "id": " GENERATED BY DEFAULT AS IDENTITY",
    "created_at": " DEFAULT CURRENT_TIMESTAMP",
}

# Database table that tracks the tags of completed loads.
_LOADED_TAGS = "loaded_batches"


def get_declared_schema(table_name: str) -> StructType:
    """Return a warehouse table's schema, with ``is_key`` and ``max_length`` in the field metadata."""
    schema = StructType.fromDDL(TABLE_COLUMNS[table_name])
    for field in schema:
        field.metadata = {"is_key": field.name == PRIMARY_KEYS[table_name]}
        if field.name in MAX_TEXT_LENGTHS:
            field.metadata["max_length"] = MAX_TEXT_LENGTHS[field.name]
    return schema


def build_create_table_sql(table_name: str) -> str:
    """Build a warehouse table's DDL, including length limits, defaults, and primary and foreign keys."""
    definitions = []
    for field in get_declared_schema(table_name):
        max_length = field.metadata.get("max_length")
        sql_type = (
            f"VARCHAR({max_length})"
            if max_length
            else _SQL_TYPES[field.dataType.simpleString()]
        )
        sql_type += _SQL_DEFAULTS.get(field.name, "")
        definitions.append(
            f"{quoted_column(field.name)} {sql_type}{' PRIMARY KEY' if field.metadata['is_key'] else ''}"
        )
    if table_name == FACTS:
        definitions += [
            f"FOREIGN KEY ({quoted_column(key)}) REFERENCES {name}"
            for name, key in DIMENSION_KEYS.items()
        ]
    return f"CREATE TABLE {table_name} ({', '.join(definitions)})"


def highest(rows: DataFrame, key: str, *extra_keys: str) -> int | list[int]:
    """Return the maximum of an integer key, or 0 if there is none. Multiple keys return a list from one scan."""
    max_values = [
        value or 0 for value in rows.agg(*map(F.max, (key, *extra_keys))).first()
    ]
    return max_values if extra_keys else max_values[0]


class Warehouse(ABC):
    """Storage interface for loading a star schema. Each write is atomic across its tables."""

    spark: SparkSession
    # Whether a null key or a string over its length limit causes a write to fail.
    enforces_constraints = False

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a warehouse table by name."""

    @abstractmethod
    def replace(self, star: Star) -> None:
        """Replace the given tables, including their schemas."""

    @abstractmethod
    def append(
        self, star: Star, tag: str = "", highest_keys: Mapping[str, int] | None = None
    ) -> None:
        """Append to the given tables, matching columns by name.

        ``highest_keys`` may supply ``last_id`` and ``last_month_id`` as of this load to avoid scanning for them.
        """

    @abstractmethod
    def holds(self, tag: str) -> bool:
        """Return whether facts have been appended with this tag."""

    def last_month_id(self) -> int:
        """Return the highest month key in use, or 0 if there is none."""
        return highest(self.read(MONTHS), "month_id")

    @abstractmethod
    def last_fact_id(self) -> int:
        """Return the highest fact ID assigned so far, or 0 if there is none."""

    @abstractmethod
    def _create_if_absent(self, name: str) -> list[str]:
        """Create the table if it does not exist and return its column names."""

    def create(self) -> None:
        """Create any missing tables with their keys. Raise if an existing table lacks declared columns."""
        for name in TABLE_COLUMNS:
            columns = self._create_if_absent(name)
            if missing_columns := sorted(
                set(get_declared_schema(name).names) - set(columns)
            ):
                raise ValueError(
                    f"{name} lacks {', '.join(missing_columns)}; was it written by a full refresh?"
                )

    def row_counts(self) -> DataFrame:
        """Return each table's row count as ``table_name`` and ``table_rows``."""
        return union_all(
            self.read(name).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("table_rows")
            )
            for name in TABLE_COLUMNS
        )

    def register_views(self) -> None:
        """Register the current state of each table as a temporary view with the same name."""
        for name in TABLE_COLUMNS:
            self.read(name).createOrReplaceTempView(name)


class ParquetWarehouse(Warehouse):
    """Four Parquet tables in one directory. Load jobs validate the declared key and length constraints."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Cached maximum keys of the fact table, indexed by the latest write directory at scan time.
        self._scanned_keys: dict[str, dict[str, int]] = {}

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(self, star: Star) -> None:
        self._write(star, Table.replace)
        for name in star:
            self.table(name).retire()

    def rewrite(
        self, star: Star, highest_keys: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite the given tables' rows, preserving their declared schemas. Active readers are unaffected."""
        self._write(star, lambda table, rows: table.rewrite(rows, highest_keys))

    def append(
        self, star: Star, tag: str = "", highest_keys: Mapping[str, int] | None = None
    ) -> None:
        self._write(star, lambda table, rows: table.append(rows, tag, highest_keys))

    def holds(self, tag: str) -> bool:
        return self.table(FACTS).holds(tag)

    def last_month_id(self) -> int:
        # Include orphaned facts: reusing their key for a new label would assign them to the wrong month.
        recorded_id = self.table(FACTS).notes().get("last_month_id")
        return max(
            super().last_month_id(),
            self._highest_in_facts("month_id") if recorded_id is None else recorded_id,
        )

    def remove_facts(self, ids: DataFrame) -> None:
        """Delete facts by ``id`` by rewriting the table. Deleted IDs are never reused."""
        remaining_facts = self.read(FACTS).join(ids, "id", "left_anti")
        self.rewrite({FACTS: remaining_facts}, {"last_id": self.last_fact_id()})

    def last_fact_id(self) -> int:
        recorded_id = self.table(FACTS).notes().get("last_id")
        return self._highest_in_facts("id") if recorded_id is None else recorded_id

    def describe(self) -> DataFrame:
        """Return one row per table column with its schema metadata, row count and non-null count."""
        return union_all(self._describe(name) for name in TABLE_COLUMNS)

    def _create_if_absent(self, name: str) -> list[str]:
        self.table(name).create(get_declared_schema(name))
        return self.table(name).schema().names

    def _highest_in_facts(self, key: str) -> int:
        """Return the maximum value of a key in the fact table.

        Loads need both ``id`` and ``month_id``, so both are computed in one scan and cached until the next write.
        """
        keys = ("id", "month_id")
        table = self.table(FACTS)
        if not set(keys) <= set(table.schema().names):
            return highest(self.read(FACTS), key)
        latest_dir = table.live_folders()[0]
        if latest_dir not in self._scanned_keys:
            self._scanned_keys = {
                latest_dir: dict(zip(keys, highest(self.read(FACTS), *keys)))
            }
        return self._scanned_keys[latest_dir][key]

    def _write(self, star: Star, write_fn: Callable[[Table, DataFrame], None]) -> None:
        commit_id = uuid.uuid4().hex
        write_actions = {
            name: partial(
                write_fn, Table(self.spark, f"{self.path}/{name}", commit=commit_id), df
            )
            for name, df in star.items()
        }
        run_concurrently(
            self.spark,
            *[action for name, action in write_actions.items() if name != FACTS],
        )
        if FACTS in write_actions:
            write_actions[FACTS]()
        get_commit_marker(self.spark, self.path, commit_id).write_text("")

    def _describe(self, name: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.metadata.get("max_length")).cast("int").alias("max_length"),
                F.lit(field.metadata.get("is_key", False)).alias("is_key"),
                F.count("*").alias("table_rows"),
                F.count(field.name).alias("non_null"),
            )
            for position, field in enumerate(self.table(name).schema(), start=1)
        ]
        return (
            replace_nans_with_nulls(self.read(name))
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )


class DatabaseWarehouse(Warehouse):
    """Four tables in a database that enforces key and length constraints. Each load is one transaction."""

    enforces_constraints = True

    def __init__(self, database: Database):
        self.spark = database.spark
        self.database = database

    def read(self, name: str) -> DataFrame:
        df = self.database.read(name)
        if name != FACTS:
            return df
        if "id" in df.columns:
            return self.database.read(name, split_by="id")
        return self.database.read_scattered(name, "distance")

    def replace(self, star: Star) -> None:
        self.database.replace(star)

    def append(
        self, star: Star, tag: str = "", highest_keys: Mapping[str, int] | None = None
    ) -> None:
        tag_tables = (
            {_LOADED_TAGS: self.spark.range(0, 1, 1, 1).select(F.lit(tag).alias("tag"))}
            if tag
            else {}
        )
        post_statements = []
        if FACTS in star and "id" in star[FACTS].columns:
            # Advance the identity sequence past these IDs so later auto-generated IDs do not collide.
            last_id = (highest_keys or {}).get("last_id") or max(
                highest(star[FACTS], "id"), self.last_fact_id()
            )
            post_statements = [
                f"ALTER TABLE {FACTS} ALTER COLUMN {quoted_column('id')} RESTART WITH {last_id + 1}"
            ]
        self.database.append(star | tag_tables, post_statements)

    def holds(self, tag: str) -> bool:
        if not self.database.has_table(_LOADED_TAGS):
            return False
        # Aggregate instead of filtering to avoid predicate pushdown: Derby cannot compare long text types.
        return (
            self.database.read(_LOADED_TAGS)
            .agg(F.count_if(F.col("tag") == tag))
            .first()[0]
            > 0
        )

    def last_fact_id(self) -> int:
        return max(self.database.extremes(FACTS, "id"))

    def _create_if_absent(self, name: str) -> list[str]:
        if not self.database.has_table(name):
            self.database.execute(build_create_table_sql(name))
        return self.database.read(name).columns
