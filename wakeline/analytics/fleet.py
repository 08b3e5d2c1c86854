"""Fleet-wide and per-route reports on the fact table.

Facts are aggregated per ship before joining the ship dimension to avoid skew from ships with many facts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import filter_valid_measures, with_kpis
from wakeline.functions.numeric import sum_columns
from wakeline.operators.dedup import top_n_per_group
from wakeline.operators.joins import lookup
from wakeline.operators.ordered import OrderedGroups
from wakeline.schema import AMOUNTS
from wakeline.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_kpi_cube(facts: DataFrame, ships: DataFrame, months: DataFrame) -> DataFrame:
    """Compute totals and KPIs by ship type, fuel type and calendar month, with all subtotals.

    ``level`` is the grouping ID, which distinguishes rolled-up attributes from null values.
    Its bit values are 4 for ship type, 2 for fuel type and 1 for month.
    """
    dimensions = ("ship_type", "fuel_type", "month_num")
    agg_exprs = sum_columns("facts", *AMOUNTS)
    by_ship_month = (
        filter_valid_measures(facts)
        .groupBy("ship_id", "month_id")
        .agg(F.count("*").alias("facts"), *sum_columns(*AMOUNTS))
    )
    cells = (
        lookup(by_ship_month.join(ships, "ship_id", "left"), months, ["month_id"])
        .groupBy(*dimensions)
        .agg(*agg_exprs)
    )
    cube = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"), *agg_exprs
    )
    return with_kpis(cube.select("level", *dimensions, "facts", *AMOUNTS))


def build_route_heat_map(
    facts: DataFrame, routes: DataFrame, months: DataFrame
) -> DataFrame:
    """Pivot CO2 per mile for every stored route into columns ``m01`` to ``m12`` and ``all_months``."""

    def co2_per_nm(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("co2_emissions"))) / F.sum(
            F.when(condition, F.col("distance"))
        )

    by_route_month = (
        filter_valid_measures(facts, "route_id")
        .groupBy("route_id", "month_id")
        .agg(*sum_columns("co2_emissions", "distance"))
    )
    pivoted = (
        lookup(by_route_month, months, ["month_id"])
        .groupBy("route_id")
        .agg(
            *[
                co2_per_nm(F.col("month_num") == month).alias(f"m{month:02d}")
                for month in range(1, 13)
            ],
            co2_per_nm(F.lit(True)).alias("all_months"),
        )
    )
    return routes.join(pivoted, "route_id", "left")


def get_top_emitters(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top ships by CO2 emissions on each route, with their share of the route's total."""
    valid_facts = filter_valid_measures(facts, "route_id", "ship_id")
    emitters = valid_facts.groupBy("route_id", "ship_id").agg(
        F.count("*").alias("facts"),
        F.round(F.sum("co2_emissions"), 2).alias("co2_emissions"),
    )
    route_totals = emitters.groupBy("route_id").agg(
        F.sum("co2_emissions").alias("route_total")
    )
    top_emitters = top_n_per_group(
        emitters, ["route_id"], [F.desc("co2_emissions"), "ship_id"], top_n
    )
    share = F.try_divide("co2_emissions", "route_total").alias("route_share")
    return top_emitters.join(route_totals, "route_id").select(
        "route_id", "place", "ship_id", "facts", "co2_emissions", share
    )


def rank_ships_by_emissions(facts: DataFrame) -> DataFrame:
    """Rank ships by descending CO2 emissions, with their individual and cumulative share of the fleet total."""
    total_co2 = F.round(F.sum("co2_emissions"), 2).alias("co2_emissions")
    ship_totals = materialize(
        filter_valid_measures(facts, "ship_id").groupBy("ship_id").agg(total_co2)
    )
    ranking = OrderedGroups.of(
        ship_totals.withColumn("negated", -F.col("co2_emissions")),
        [],
        ["negated", "ship_id"],
    )
    # Sum whole hundredths to avoid floating-point error, so the cumulative share ends at exactly 1.
    co2_hundredths = F.rint(F.col("co2_emissions") * 100)
    return ranking.running_totals(
        {"place": F.lit(1), "so_far": co2_hundredths}, group_totals=True
    ).rows.select(
        "ship_id",
        "place",
        "co2_emissions",
        F.try_divide(co2_hundredths, "so_far_total").alias("share"),
        F.try_divide("so_far", "so_far_total").alias("cumulative_share"),
    )


def rank_within_peer_groups(facts: DataFrame, ships: DataFrame) -> DataFrame:
    """Rank facts by fuel per mile within each route and ship type. Ties share a rank."""
    ship_types = ships.select("ship_id", "ship_type").filter(F.isnotnull("ship_type"))
    rates = with_kpis(filter_valid_measures(facts, "route_id")).select(
        "id", "ship_id", "route_id", "fuel_per_nm"
    )
    rates_with_type = lookup(rates, ship_types, ["ship_id"], "inner").select(
        "id", "route_id", "ship_type", "fuel_per_nm"
    )
    ranked = OrderedGroups.of(
        materialize(rates_with_type), ["route_id", "ship_type"], ["fuel_per_nm"]
    ).ranks()
    return ranked.select(
        *rates_with_type.columns,
        F.col("rows_total").alias("peers"),
        (F.col("rows_below") + 1).alias("peer_rank"),
        (F.col("rows_below") / F.greatest(F.col("rows_total") - 1, F.lit(1))).alias(
            "percentile"
        ),
    )


def estimate_active_ships(facts: DataFrame) -> DataFrame:
    """Estimate distinct ships per route and month, merging HyperLogLog sketches for the subtotals."""
    group_keys = ("route_id", "month_id")
    valid_facts = facts.dropna(subset=["ship_id", *group_keys])
    # Hash the ID first because the sketch ignores empty strings.
    sketch_expr = F.hll_sketch_agg(F.xxhash64("ship_id"), _HLL_LG_CONFIG_K)
    sketches = valid_facts.groupBy(*group_keys).agg(
        F.count("*").alias("facts"), sketch_expr.alias("sketch")
    )
    agg_exprs = [
        F.coalesce(F.sum("facts"), F.lit(0)).alias("facts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ships"),
    ]
    # cube() returns no grand total for empty input, so compute that row separately.
    subtotals = (
        sketches.cube(*group_keys)
        .agg(*agg_exprs)
        .dropna(how="all", subset=list(group_keys))
    )
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def estimate_emission_quantiles(
    records: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of CO2 per mile by route and weather, within ``rank_error``."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "co2_per_nm", list(probabilities.values()), int(2 / rank_error)
    )
    groups = with_kpis(filter_valid_measures(records, "route_id")).groupBy(
        "route_id", "weather_conditions"
    )
    return groups.agg(
        F.count("*").alias("records"),
        *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
    )
