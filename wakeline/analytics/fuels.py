"""Like-for-like comparisons of how fuel type and weather affect fuel consumption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.kpis import has_valid_measures, filter_valid_measures, with_kpis
from wakeline.functions.numeric import sum_columns
from wakeline.schema import AMOUNTS


def compute_weather_penalty(
    facts: DataFrame, ships: DataFrame, baseline: str = "Calm"
) -> DataFrame:
    """Compare fuel consumption in each weather condition with the baseline for the same ships and routes."""
    ship_route_keys = ["ship_id", "route_id"]
    totals = (
        filter_valid_measures(facts, *ship_route_keys, "weather_conditions")
        .groupBy(*ship_route_keys, "weather_conditions")
        .agg(F.count("*").alias("facts"), *sum_columns("distance", "fuel_consumption"))
    )
    is_baseline = F.col("weather_conditions") == baseline
    baseline_rates = totals.filter(is_baseline).select(
        *ship_route_keys,
        (F.col("fuel_consumption") / F.col("distance")).alias("calm_rate"),
    )
    with_baseline = (
        totals.filter(~is_baseline)
        .join(baseline_rates, ship_route_keys)
        .join(ships, "ship_id", "left")
    )
    penalties = with_baseline.groupBy("ship_type", "weather_conditions").agg(
        *sum_columns("facts"),
        F.sum("fuel_consumption").alias("actual_fuel"),
        F.sum(F.col("distance") * F.col("calm_rate")).alias("calm_fuel"),
    )
    return penalties.withColumn("fuel_ratio", F.try_divide("actual_fuel", "calm_fuel"))


def compute_misattributed_emissions(records: DataFrame) -> DataFrame:
    """Aggregate CO2 by reported fuel type and the ship dimension's fuel type (the first one each ship reported)."""
    by_fuel = (
        records.filter(F.isnotnull("ship_id"))
        .groupBy("ship_id", F.col("fuel_type").alias("reported_fuel"))
        .agg(
            F.min("src_seq").alias("first_seq"),
            F.count_if(has_valid_measures()).alias("records"),
            F.sum(F.when(has_valid_measures(), F.col("co2_emissions"))).alias(
                "co2_emissions"
            ),
        )
    )
    # In both windows, each partition holds only one row per fuel type.
    first_fuel = F.first("reported_fuel").over(
        Window.partitionBy("ship_id").orderBy("first_seq")
    )
    attributed = (
        by_fuel.withColumn("dimension_fuel", first_fuel)
        .filter(F.col("records") > 0)
        .groupBy("dimension_fuel", "reported_fuel")
        .agg(
            *sum_columns("records"),
            F.count("*").alias("ships"),
            *sum_columns("co2_emissions"),
        )
    )
    reported_total = F.sum("co2_emissions").over(Window.partitionBy("reported_fuel"))
    return attributed.withColumn("share", F.col("co2_emissions") / reported_total)


def compare_fuels(records: DataFrame) -> DataFrame:
    """Compute geometric mean KPI ratios of fuel B to fuel A over ships that used both on the same route.

    Records are aggregated to one rate per ship, route and fuel before the self-join, so its fan-out
    is bounded by the number of fuel types, regardless of how many records a ship has.
    """
    ship_route_keys = ["ship_id", "route_id"]
    rates = with_kpis(
        filter_valid_measures(records, *ship_route_keys, "fuel_type")
        .groupBy(*ship_route_keys, "fuel_type")
        .agg(*sum_columns(*AMOUNTS))
    )
    rates_a, rates_b = (
        rates.select(
            *ship_route_keys,
            F.col("fuel_type").alias(f"fuel_{side}"),
            F.log("fuel_per_nm").alias(f"log_fuel_{side}"),
            F.log("co2_per_nm").alias(f"log_co2_{side}"),
        )
        for side in "ab"
    )
    fuel_pairs = rates_a.join(rates_b, ship_route_keys).filter(
        F.col("fuel_a") < F.col("fuel_b")
    )
    return fuel_pairs.groupBy("fuel_a", "fuel_b").agg(
        F.count("*").alias("matches"),
        F.count_distinct("ship_id").alias("ships"),
        F.exp(F.avg(F.col("log_fuel_b") - F.col("log_fuel_a"))).alias("fuel_ratio"),
        F.exp(F.avg(F.col("log_co2_b") - F.col("log_co2_a"))).alias("co2_ratio"),
    )
