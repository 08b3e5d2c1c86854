"""Decompose a measure into additive ship and route effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.kpis import filter_valid_measures
from wakeline.functions.numeric import sum_columns
from wakeline.operators.joins import lookup
from wakeline.sources.scratch import materialize


def log_per_mile(amount_col: str) -> Column:
    """Return the natural log of a positive amount per nautical mile."""
    return F.log(amount_col) - F.log("distance")


def fit_alternating_effects(
    df: DataFrame, target: Column, n_iter: int, shrinkage: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Fit ``target = ship_effect + route_effect`` and return the ship and route effect tables.

    Each iteration sets the ship effects to the mean residual given the route effects, then vice versa.
    ``shrinkage`` regularizes each effect towards zero, equivalent to adding that many zero-valued rows.

    The input is scanned once and pre-aggregated by ship and route. The aggregates stay partitioned by
    ship, so an iteration shuffles only one partial sum per route and task.
    """
    sums_df = df.groupBy("ship_id", "route_id").agg(
        F.count("*").alias("records"), F.sum(target).alias("total")
    )
    ship_routes_df = (
        sums_df.repartition("ship_id").sortWithinPartitions("ship_id").persist()
    )

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(F.col("total") - F.col("records") * F.col(effect_col))

    ship_window = Window.partitionBy("ship_id")
    ship_effect = sum_residuals("route_effect").over(ship_window) / (
        F.sum("records").over(ship_window) + shrinkage
    )
    route_effect = (
        sum_residuals("ship_effect") / (F.sum("records") + shrinkage)
    ).alias("route_effect")
    try:
        with_routes_df = ship_routes_df.withColumn("route_effect", F.lit(0.0))
        for _ in range(n_iter):
            with_ships_df = with_routes_df.withColumn("ship_effect", ship_effect)
            routes_df = materialize(
                with_ships_df.groupBy("route_id").agg(
                    *sum_columns("records"), route_effect
                )
            )
            with_routes_df = lookup(
                ship_routes_df,
                routes_df.drop("records"),
                ["route_id"],
                match_nulls=True,
            )
        ships_df = with_ships_df.groupBy("ship_id").agg(
            *sum_columns("records"), F.max("ship_effect").alias("ship_effect")
        )
        return materialize(ships_df), routes_df
    finally:
        ship_routes_df.unpersist()


def compute_fuel_factors(df: DataFrame, n_iter: int = 10) -> DataFrame:
    """Compute each ship's and route's multiplier on the fleet's geometric mean fuel consumption per mile."""
    rates_df = filter_valid_measures(df, "ship_id", "route_id").withColumn(
        "log_rate", log_per_mile("fuel_consumption")
    )
    mean_log_rate = rates_df.agg(F.avg("log_rate")).first()[0]
    ships_df, routes_df = fit_alternating_effects(
        rates_df, F.col("log_rate") - F.lit(mean_log_rate), n_iter
    )

    def to_factors(effects_df: DataFrame, kind: str) -> DataFrame:
        factor = F.exp(f"{kind}_effect").alias("factor")
        return effects_df.select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("name"),
            "records",
            factor,
        )

    return to_factors(ships_df, "ship").unionByName(to_factors(routes_df, "route"))
