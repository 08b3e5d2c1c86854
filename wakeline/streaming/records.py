"""Streaming aggregations and alerts over fuel records."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.kpis import filter_valid_measures, with_grades, with_kpis
from wakeline.functions.numeric import all_of, ratio, sum_columns
from wakeline.operators.dedup import top_n_per_group
from wakeline.operators.ordered import OrderedGroups
from wakeline.profiling.summary import kpi_means
from wakeline.sources.scratch import materialize
from wakeline.sources.table import MergeTable, Table
from wakeline.streaming.job import SMALL_STATE_CONF, StreamJob

WINDOW_DAYS = 7
CONSECUTIVE_LOW_GRADE_THRESHOLD = 3


class FuelTypeMeans(StreamJob):
    """Publishes mean KPIs per fuel type after each batch. State is limited to a few sums per fuel type."""

    output_mode = "complete"
    settings = SMALL_STATE_CONF

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_fuel = (
            with_kpis(stream).filter(F.isnotnull("fuel_type")).groupBy("fuel_type")
        )
        return by_fuel.agg(
            F.count("*").alias("records"),
            F.count("fuel_per_nm").alias("fuel_n"),
            F.count("co2_per_nm").alias("co2_n"),
            *kpi_means(),
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        # Omit the tag: a replayed batch must execute for Spark to commit its state, and the overwrite is idempotent.
        self.table("fuel_type_means").replace(batch)

    def result(self) -> DataFrame:
        return self.table("fuel_type_means").read()


class WeeklyEmissions(StreamJob):
    """Maintains CO2 totals per ship type over seven-day sliding windows on delivery time.

    A new window starts every midnight. Each batch is pre-aggregated by ship and day before it is
    joined to the ship dimension and exploded into windows. This avoids join skew from high-volume
    ships and limits the sevenfold fan-out to daily totals.
    """

    _TOTALS = ("records", "distance", "co2_emissions")

    def __init__(self, spark: SparkSession, folder: str, ships: DataFrame):
        super().__init__(spark, folder)
        self.ship_types = ships.select("ship_id", "ship_type")

    @property
    def windows(self) -> MergeTable:
        return MergeTable(self.table("weekly_emissions"), self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = F.to_date("delivered_at").alias("day")
        record_count = F.lit(1).alias("records")
        return filter_valid_measures(stream).select(
            "ship_id", day, record_count, "distance", "co2_emissions"
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        by_ship = batch.groupBy("ship_id", "day").agg(*sum_columns(*self._TOTALS))
        by_type = (
            by_ship.join(self.ship_types, "ship_id", "left")
            .groupBy("ship_type", "day")
            .agg(*sum_columns(*self._TOTALS))
        )
        window_starts = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
        self.windows.merge(
            self._add_up(by_type.withColumn("window_start", window_starts)), tag
        )

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "co2_per_nm", ratio("co2_emissions", "distance")
        )

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("window_start", "ship_type").agg(
            *sum_columns(*self._TOTALS)
        )


class LowGradeAlerts(StreamJob):
    """Appends one alert when a ship reaches three consecutive records with fuel grade C.

    Each ship's last three grades are stored in a table because keyed state would route all records
    for a high-volume ship to a single task. Batches must arrive in ``src_seq`` order.
    """

    caches_batch = True

    @property
    def alerts(self) -> Table:
        return self.table("alerts")

    @property
    def last_grades(self) -> MergeTable:
        return MergeTable(self.table("last_grades"), self._latest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        graded = with_grades(stream.filter(F.isnotnull("ship_id")))
        return graded.select(
            "ship_id",
            "src_seq",
            "delivered_at",
            (F.col("eff_grade") == "C").alias("is_low"),
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        # Grades are written after alerts, so a retry of an incomplete batch still reads the pre-batch grades.
        if self.last_grades.versions.holds(tag):
            return
        grades = batch.withColumn("is_new", F.lit(True))
        if self.last_grades.versions.exists():
            previous_grades = self.last_grades.versions.read().join(
                batch.select("ship_id").distinct(), "ship_id", "left_semi"
            )
            grades = grades.unionByName(
                materialize(self._latest(previous_grades)).withColumn(
                    "is_new", F.lit(False)
                )
            )

        streaks = (
            OrderedGroups.of(grades, ["ship_id"], ["src_seq"])
            .look_back(CONSECUTIVE_LOW_GRADE_THRESHOLD, self._run_columns)
            .rows
        )
        candidates = materialize(
            streaks.filter(F.col("completes_run") | F.col("may_be_last"))
        )
        new_alerts = candidates.filter(
            F.col("is_new") & F.col("completes_run")
        ).withColumnRenamed("src_seq", "alert_seq")
        self.alerts.append(
            new_alerts.select("alert_seq", "ship_id", "first_seq", "delivered_at"), tag
        )
        self.last_grades.merge(
            self._latest(candidates.filter("is_new").select(*batch.columns)), tag
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _latest(grades: DataFrame) -> DataFrame:
        return top_n_per_group(
            grades, ["ship_id"], [F.desc("src_seq")], CONSECUTIVE_LOW_GRADE_THRESHOLD
        ).drop("place")

    @staticmethod
    def _run_columns(ship_window: WindowSpec) -> dict[str, Column]:
        *low_flags, low_before_streak = [
            F.lag("is_low", offset, False).over(ship_window)
            for offset in range(CONSECUTIVE_LOW_GRADE_THRESHOLD + 1)
        ]
        return {
            "completes_run": all_of(low_flags) & ~low_before_streak,
            "first_seq": F.lag("src_seq", CONSECUTIVE_LOW_GRADE_THRESHOLD - 1).over(
                ship_window
            ),
            # True for the last rows in each of a ship's window partitions, which include its latest records overall.
            "may_be_last": F.lead("src_seq", CONSECUTIVE_LOW_GRADE_THRESHOLD)
            .over(ship_window)
            .isNull(),
        }
