"""Per-ship reports.

Windows over calendar months hold at most twelve rows per ship. Windows over individual records use
``OrderedGroups`` to handle skew, as one shared ship ID may account for a large fraction of all records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.kpis import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    filter_valid_measures,
    with_grades,
    with_kpis,
)
from wakeline.functions.numeric import sum_columns
from wakeline.operators.dedup import most_frequent
from wakeline.operators.joins import lookup
from wakeline.operators.ordered import OrderedGroups
from wakeline.schema import AMOUNTS, GRADES, KPIS


def with_calendar_month(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``month_num``, dropping facts whose month key does not map to a calendar month."""
    return lookup(
        facts, months.select("month_id", "month_num").dropna(), ["month_id"], "inner"
    )


def aggregate_ship_months(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Count facts with valid measures and sum their amounts and fuel rates by ship and calendar month."""
    facts_with_month = with_calendar_month(
        with_kpis(filter_valid_measures(facts, "ship_id")), months
    )
    return facts_with_month.groupBy("ship_id", "month_num").agg(
        F.count("*").alias("facts"),
        F.sum("fuel_per_nm").alias("rate_sum"),
        *sum_columns(*AMOUNTS),
    )


def previous_month_value(column: str) -> Column:
    """Return the ship's previous calendar month value in :func:`aggregate_ship_months` output, or null if absent."""
    return F.max(column).over(
        Window.partitionBy("ship_id").orderBy("month_num").rangeBetween(-1, -1)
    )


def build_scorecards(
    facts: DataFrame, ships: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarise each stored ship's activity, overall KPIs, grades and main route. Inactive ships have null grades."""
    by_route = (
        filter_valid_measures(facts)
        .groupBy("ship_id", "route_id")
        .agg(F.count("*").alias("facts"), *sum_columns(*AMOUNTS))
    )
    by_ship = by_route.groupBy("ship_id").agg(
        *sum_columns("facts", *AMOUNTS),
        F.count("route_id").alias("routes"),
        most_frequent("route_id", "facts").alias("main_route"),
    )
    scorecards = ships.join(with_grades(by_ship, thresholds), "ship_id", "left").fillna(
        0, ["facts", "routes"]
    )
    return scorecards.select(
        "ship_id",
        "ship_type",
        "facts",
        "routes",
        "distance",
        *KPIS,
        *GRADES,
        "main_route",
    )


def compute_monthly_emissions(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Compute each ship's CO2 per calendar month, with a running total and month-over-month ratio."""
    return aggregate_ship_months(facts, months).select(
        "ship_id",
        "month_num",
        "co2_emissions",
        F.sum("co2_emissions")
        .over(Window.partitionBy("ship_id").orderBy("month_num"))
        .alias("year_to_date"),
        (F.col("co2_emissions") / previous_month_value("co2_emissions")).alias(
            "vs_previous"
        ),
    )


def fit_efficiency_trends(
    facts: DataFrame, months: DataFrame, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each ship's fuel per mile and evaluate it at the ship's first and last month."""
    month = F.col("month_num")
    weight = F.col("facts")
    rate_sum = F.col("rate_sum")

    def mean_per_fact(total: Column) -> Column:
        return F.sum(total) / F.sum(weight)

    # Centre the months first to keep the slope numerically stable when nearly all facts fall in one month.
    ship_window = Window.partitionBy("ship_id")
    offset = month - F.sum(month * weight).over(ship_window) / F.sum(weight).over(
        ship_window
    )
    centred = aggregate_ship_months(facts, months).withColumn("offset", offset)
    slope = F.try_divide(
        F.sum(F.col("offset") * rate_sum), F.sum(F.col("offset") ** 2 * weight)
    )
    trends = centred.groupBy("ship_id").agg(
        *sum_columns("facts"),
        F.count("*").cast("int").alias("months"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        (mean_per_fact(rate_sum) + slope * F.min("offset")).alias("first_rate"),
        (mean_per_fact(rate_sum) + slope * F.max("offset")).alias("last_rate"),
    )
    return trends.filter(F.col("months") >= min_months)


def find_unreported_months(
    facts: DataFrame, ships: DataFrame, months: DataFrame
) -> DataFrame:
    """Find the stored calendar months in which each ship has no facts, with the last month reported before each gap."""
    active_months = with_calendar_month(
        facts.select("ship_id", "month_id").distinct(), months
    )
    reported_months = active_months.groupBy("ship_id").agg(
        F.collect_set("month_num").alias("reported")
    )
    expected_months = months.agg(F.collect_set("month_num")).scalar()
    coverage = ships.join(reported_months, "ship_id", "left").withColumn(
        "expected", expected_months
    )
    gaps = coverage.withColumn(
        "month_num",
        F.explode(F.array_except("expected", F.coalesce("reported", F.array()))),
    )
    last_reported = F.array_max(
        F.filter("reported", lambda month: month < F.col("month_num"))
    )
    return gaps.select("ship_id", "month_num", last_reported.alias("last_reported"))


def compute_rolling_efficiency(records: DataFrame, window_size: int = 10) -> DataFrame:
    """Compare each record's fuel per mile with that of the ship's previous ``window_size`` records."""

    def build_rolling_columns(ship_window: WindowSpec) -> dict[str, Column]:
        trailing_window = ship_window.rowsBetween(-window_size, -1)
        return {
            "prior_records": F.count("*").over(trailing_window).cast("int"),
            "prior_fuel_per_nm": F.sum("fuel_consumption").over(trailing_window)
            / F.sum("distance").over(trailing_window),
        }

    amounts = filter_valid_measures(records, "ship_id").select(
        "src_seq", "ship_id", *AMOUNTS
    )
    rolling_rates = with_kpis(
        OrderedGroups.of(amounts, ["ship_id"], ["src_seq"])
        .look_back(window_size, build_rolling_columns)
        .rows
    )
    vs_prior = F.try_divide("fuel_per_nm", "prior_fuel_per_nm").alias("vs_prior")
    return rolling_rates.select(
        "src_seq",
        "ship_id",
        "fuel_per_nm",
        "prior_records",
        "prior_fuel_per_nm",
        vs_prior,
    )


def build_fuel_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ship's fuel type, with each version valid until the next fuel change."""
    fuel_records = records.select("ship_id", "src_seq", "fuel_type").dropna()
    versioned = (
        OrderedGroups.of(fuel_records, ["ship_id"], ["src_seq"])
        .look_back(
            1,
            lambda ship_window: {
                "switched": ~F.lag("fuel_type")
                .over(ship_window)
                .eqNullSafe(F.col("fuel_type"))
            },
        )
        .running_totals({"version": F.col("switched").cast("int")})
    )
    # A version's first record also sets the previous version's valid_to, so explode it into both groups.
    version = F.col("version")
    affected_versions = F.when(
        F.col("switched") & (version > 1), F.array(version, version - 1)
    ).otherwise(F.array(version))
    in_version = F.col("affected") == version
    by_version = versioned.rows.withColumn(
        "affected", F.explode(affected_versions)
    ).groupBy("ship_id", "affected")
    return by_version.agg(
        F.max(F.when(in_version, F.col("fuel_type"))).alias("fuel_type"),
        F.min("src_seq").alias("valid_from"),
        F.max(F.when(~in_version, F.col("src_seq"))).alias("valid_to"),
        F.count_if(in_version).alias("records"),
    ).withColumnRenamed("affected", "version")
