"""Analytics queries over the voyage records and star schema tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import fleet, fuels, grades, ships
from wakeline.sources.datasets import read_dataset, read_datasets


def fleet_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and KPIs for every combination of ship type, fuel and month, with subtotals."""
    return fleet.build_kpi_cube(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships", "stored_months")
    )


def route_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot CO2 per mile into one row per route and one column per calendar month."""
    return fleet.build_route_heat_map(
        *read_datasets(
            spark, data_dir, "stored_facts", "stored_routes", "stored_months"
        )
    )


def top_emitters_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five ships that emit the most CO2 on each route."""
    return fleet.get_top_emitters(read_dataset(spark, data_dir, "stored_facts"))


def emission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ships by CO2 emissions, with their cumulative share of the fleet total."""
    return fleet.rank_ships_by_emissions(read_dataset(spark, data_dir, "stored_facts"))


def voyage_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank voyages by fuel per mile within each route and ship type."""
    return fleet.rank_within_peer_groups(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships")
    )


def approx_active_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ships per route and month, with subtotals."""
    return fleet.estimate_active_ships(read_dataset(spark, data_dir, "stored_facts"))


def approx_route_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of CO2 per mile by route and weather."""
    return fleet.estimate_emission_quantiles(read_dataset(spark, data_dir, "voyages"))


def ship_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored ship's activity, KPIs, grades and main route."""
    return ships.build_scorecards(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships")
    )


def monthly_emissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ship's CO2 emissions by calendar month."""
    return ships.compute_monthly_emissions(
        *read_datasets(spark, data_dir, "stored_facts", "stored_months")
    )


def ship_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ship's trend in fuel per mile; an increase may indicate hull or engine wear."""
    return ships.fit_efficiency_trends(
        *read_datasets(spark, data_dir, "stored_facts", "stored_months")
    )


def missing_ship_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar months in which each stored ship has no facts."""
    return ships.find_unreported_months(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships", "stored_months")
    )


def rolling_ship_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's fuel per mile with that of the ship's previous ten records."""
    return ships.compute_rolling_efficiency(read_dataset(spark, data_dir, "voyages"))


def ship_fuel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ship's SCD Type 2 fuel history, which the ship dimension does not retain."""
    return ships.build_fuel_history(read_dataset(spark, data_dir, "voyages"))


def weather_fuel_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra fuel consumption due to weather for each ship type."""
    return fuels.compute_weather_penalty(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships")
    )


def fuel_type_misattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much CO2 the star schema attributes to the wrong fuel type."""
    return fuels.compute_misattributed_emissions(
        read_dataset(spark, data_dir, "voyages")
    )


def fuel_switch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of fuel types across ships that used both on the same route."""
    return fuels.compare_fuels(read_dataset(spark, data_dir, "voyages"))


def grade_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of fuel and CO2 grades for each ship type."""
    return grades.compute_grade_distribution(
        *read_datasets(spark, data_dir, "stored_facts", "stored_ships")
    )


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ships by CO2 grade transition between consecutive months."""
    return grades.count_grade_transitions(
        *read_datasets(spark, data_dir, "stored_facts", "stored_months")
    )


def grade_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive grade thresholds from KPI quartiles, for the fleet and for each ship type."""
    return grades.compute_quartile_thresholds(read_dataset(spark, data_dir, "voyages"))


def grade_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how grades change with thresholds scaled from 80% to 120% of their defaults."""
    return grades.compute_threshold_sensitivity(
        read_dataset(spark, data_dir, "voyages")
    )
