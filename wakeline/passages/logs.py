"""Deduplication and cargo efficiency metrics for port-to-port passage logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import is_non_negative, is_positive, sum_columns
from wakeline.operators.ordered import OrderedGroups
from wakeline.sources.scratch import materialize

GRAMS_PER_KILOGRAM = 1000


def deduplicate_passages(passages_df: DataFrame, *columns: str) -> DataFrame:
    """Drop exact duplicates caused by resent entries, first selecting ``passage_id`` and ``columns`` if any are given."""
    return (
        passages_df.select("passage_id", *columns) if columns else passages_df
    ).distinct()


def compute_cargo_efficiency(passages_df: DataFrame) -> DataFrame:
    """Compute grams of CO2 per tonne-mile of cargo (EEOI) for each laden passage.

    A ship sails empty to collect its next cargo, so emissions from the empty legs since its previous
    laden passage are included.
    """
    valid_df = passages_df.filter(
        F.isnotnull("ship_id")
        & is_positive("distance")
        & is_non_negative("co2_emissions")
        & is_non_negative("cargo_tonnes")
    )
    legs_df = materialize(
        deduplicate_passages(
            valid_df,
            "ship_id",
            "sailed_at",
            "distance",
            "co2_emissions",
            "cargo_tonnes",
        )
    )
    is_laden = F.col("cargo_tonnes") > 0
    ordered_legs = OrderedGroups.of(
        legs_df, ["ship_id"], ["sailed_at", "passage_id"]
    ).running_totals({"cargoes": is_laden.cast("int")})
    prior_laden_count = F.col("cargoes") - is_laden.cast("int")
    voyages_df = ordered_legs.rows.groupBy("ship_id", prior_laden_count).agg(
        F.max(F.when(is_laden, F.col("passage_id"))).alias("passage_id"),
        F.count_if(~is_laden).alias("empty_legs"),
        *sum_columns("co2_emissions"),
        F.max(F.col("cargo_tonnes") * F.col("distance")).alias("tonne_miles"),
    )
    efficiency_index = F.try_divide(
        GRAMS_PER_KILOGRAM * F.col("co2_emissions"), "tonne_miles"
    )
    return voyages_df.filter(F.isnotnull("passage_id")).select(
        "passage_id",
        "ship_id",
        "empty_legs",
        "co2_emissions",
        "tonne_miles",
        efficiency_index.alias("efficiency_index"),
    )
