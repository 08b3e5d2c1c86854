"""Annual carbon intensity (CII) and A to E ratings per ship."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.numeric import is_non_negative, is_positive, sum_columns
from wakeline.functions.text import folded
from wakeline.operators.dedup import most_frequent
from wakeline.operators.joins import lookup
from wakeline.passages.logs import deduplicate_passages
from wakeline.sources.scratch import materialize


class Baseline(NamedTuple):
    """A ship type's 2019 reference intensity, ``scale * capacity ** -decay``, and the lower bounds of ratings B to E."""

    scale: float
    decay: float
    bands: tuple[float, float, float, float]
    capacity_cap: float = float("inf")


# Baselines from IMO resolution MEPC.353(78) and rating bands from MEPC.354(78), keyed by lower-case ship type.
_CONTAINER_SHIP_BASELINE = Baseline(1984.0, 0.489, (0.83, 0.94, 1.07, 1.19))
IMO_BASELINES = {
    "bulk carrier": Baseline(
        4745.0, 0.622, (0.86, 0.94, 1.06, 1.18), capacity_cap=279_000.0
    ),
    "tanker": Baseline(5247.0, 0.610, (0.82, 0.93, 1.08, 1.28)),
    "container ship": _CONTAINER_SHIP_BASELINE,
    "container feeder": _CONTAINER_SHIP_BASELINE,
}

# Ship types without an IMO baseline use the rating bands for general cargo ships.
FLEET_RATING_BOUNDARIES = (0.83, 0.94, 1.06, 1.19)

# Required intensity reduction from the baseline, in percent: MEPC.338(76) and MEPC.400(83).
REDUCTION_PERCENT_BY_YEAR = {
    2020: 1.0,
    2021: 2.0,
    2022: 3.0,
    2023: 5.0,
    2024: 7.0,
    2025: 9.0,
    2026: 11.0,
    2027: 13.625,
    2028: 16.25,
    2029: 18.875,
    2030: 21.5,
}

# With fewer ship-years, a type's decay exponent (economy of scale) can't be fitted reliably, so a typical one is used.
_MIN_YEARS_FOR_DECAY = 10
_DEFAULT_DECAY = 0.6


def compute_annual_intensity(passages_df: DataFrame) -> DataFrame:
    """Compute grams of CO2 per tonne-mile of capacity for each ship and departure year.

    Passages without a valid distance, capacity or CO2 value are counted as ``skipped``.
    """
    return _aggregate_ship_years(passages_df).drop("ship_type", "capacity")


def compute_intensity_ratings(passages_df: DataFrame) -> DataFrame:
    """Rate each ship-year from A to E by its ratio of attained to required intensity.

    ``basis`` is ``imo`` where the ship type has a published baseline. Tugs, trawlers and other types
    use the ``fleet`` basis: a baseline of the same form, fitted to ships of the same type.
    An E rating, or three consecutive years rated D or worse, sets ``needs_corrective_plan``.
    """
    ship_years_df = _aggregate_ship_years(passages_df).filter(F.isnotnull("intensity"))
    ship_years_df = materialize(
        ship_years_df.withColumns(
            {"kind": folded("ship_type"), "allowance": _allowed_baseline_fraction()}
        )
    )
    imo_baseline = F.coalesce(
        *[
            F.when(F.col("kind") == ship_type, _baseline_to_struct(baseline))
            for ship_type, baseline in IMO_BASELINES.items()
        ]
    )
    with_baseline_df = lookup(
        ship_years_df, _fit_fleet_baselines(ship_years_df), ["kind"], match_nulls=True
    ).withColumns(
        {
            "basis": F.when(imo_baseline.isNotNull(), "imo").otherwise("fleet"),
            "line": F.coalesce(imo_baseline, "fleet_line"),
        }
    )
    capped_capacity = F.least("capacity", "line.capacity_cap")
    required_intensity = (
        F.col("line.scale")
        * capped_capacity ** -F.col("line.decay")
        * F.col("allowance")
    )
    attained_ratio = F.when(F.col("intensity") == 0, 0.0).otherwise(
        F.try_divide("intensity", required_intensity)
    )
    rating_cases = [
        F.when(attained_ratio < F.col("line.bands")[index], rating)
        for index, rating in enumerate("ABCD")
    ]
    rated_df = with_baseline_df.select(
        "ship_id",
        "sail_year",
        "ship_type",
        "capacity",
        "basis",
        "intensity",
        required_intensity.alias("required_intensity"),
        attained_ratio.alias("attained_ratio"),
        F.coalesce(*rating_cases, F.lit("E")).alias("rating"),
    )
    three_year_window = (
        Window.partitionBy("ship_id").orderBy("sail_year").rangeBetween(-2, 0)
    )
    has_three_poor_ratings = (
        F.count_if(F.col("rating") >= "D").over(three_year_window) == 3
    )
    return rated_df.withColumn(
        "needs_corrective_plan", (F.col("rating") == "E") | has_three_poor_ratings
    )


def _aggregate_ship_years(passages_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_passages(
        passages_df.filter(F.isnotnull("ship_id")),
        *(
            "ship_id",
            "ship_type",
            "sailed_at",
            "distance",
            "deadweight_tonnes",
            "co2_emissions",
        ),
    )
    is_valid = (
        is_positive("distance")
        & is_positive("deadweight_tonnes")
        & is_non_negative("co2_emissions")
    )
    measures = {
        "miles": F.col("distance"),
        "co2_emissions": F.col("co2_emissions"),
        "capacity_miles": F.col("deadweight_tonnes") * F.col("distance"),
    }
    by_type_df = deduplicated_df.groupBy(
        "ship_id", F.year("sailed_at").alias("sail_year"), "ship_type"
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(is_valid).alias("passages"),
        *[
            F.sum(F.when(is_valid, measure)).alias(name)
            for name, measure in measures.items()
        ],
    )
    totals_df = by_type_df.groupBy("ship_id", "sail_year").agg(
        most_frequent("ship_type", "entries").alias("ship_type"),
        *sum_columns("entries", "passages", *measures),
    )
    co2_tonnes = F.col("co2_emissions") / 1000
    return totals_df.select(
        "ship_id",
        "sail_year",
        "ship_type",
        F.try_divide("capacity_miles", "miles").alias("capacity"),
        "passages",
        (F.col("entries") - F.col("passages")).alias("skipped"),
        co2_tonnes.alias("co2_tonnes"),
        "capacity_miles",
        F.try_divide(1_000_000 * co2_tonnes, "capacity_miles").alias("intensity"),
    )


def _allowed_baseline_fraction() -> Column:
    """Return the fraction of the baseline allowed in ``sail_year``. The last agreed reduction applies to later years."""
    year_cases = [
        F.when(F.col("sail_year") >= year, 1 - percent / 100)
        for year, percent in reversed(REDUCTION_PERCENT_BY_YEAR.items())
    ]
    return F.coalesce(*year_cases, F.lit(1.0))


def _fit_fleet_baselines(ship_years_df: DataFrame) -> DataFrame:
    """Fit a baseline per ship type by log-log least squares, so that a typical ship has an attained ratio of 1."""
    y = F.log(F.col("intensity") / F.col("allowance"))
    x = F.when(y.isNotNull(), F.log("capacity"))
    fitted_decay = -F.regr_slope(y, x)
    is_reliable_fit = (F.count(y) >= _MIN_YEARS_FOR_DECAY) & fitted_decay.between(
        0, 1.5
    )
    decay = F.when(is_reliable_fit, fitted_decay).otherwise(_DEFAULT_DECAY)
    baseline = Baseline(
        F.exp(F.avg(y) + decay * F.avg(x)), decay, FLEET_RATING_BOUNDARIES
    )
    return ship_years_df.groupBy("kind").agg(
        _baseline_to_struct(baseline).alias("fleet_line")
    )


def _baseline_to_struct(baseline: Baseline) -> Column:
    fields = baseline._asdict() | {"bands": list(baseline.bands)}
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
