"""Validation and imputation of reported fuel consumption and CO2 emissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.kpis import filter_valid_measures, with_kpis
from wakeline.functions.numeric import is_non_negative, is_positive, nan_to_null
from wakeline.operators.joins import lookup
from wakeline.operators.quantiles import with_median, with_median_and_mad

# Scales the median absolute deviation (MAD) so that scores are comparable to standard normal z-scores.
_MAD_TO_SIGMA = 0.6745
_MIN_MAD = 1e-9


def estimate_missing_emissions(records: DataFrame) -> DataFrame:
    """Estimate missing CO2 values and report the imputation ``method`` for each record.

    ``fuel`` uses the CO2 per litre of the record's fuel type. The fallback, ``distance``, uses the
    ship's CO2 per mile. Both rates are computed from records with valid measures.
    """

    def compute_emission_rates(
        group_key: str, denominator: str, output_column: str
    ) -> DataFrame:
        return (
            filter_valid_measures(records, group_key)
            .groupBy(group_key)
            .agg((F.sum("co2_emissions") / F.sum(denominator)).alias(output_column))
        )

    missing_co2 = records.filter(nan_to_null("co2_emissions").isNull())
    missing_co2 = lookup(
        missing_co2,
        compute_emission_rates("fuel_type", "fuel_consumption", "per_litre"),
        ["fuel_type"],
    )
    missing_co2 = lookup(
        missing_co2,
        compute_emission_rates("ship_id", "distance", "per_mile"),
        ["ship_id"],
    )
    fuel_estimate = F.when(
        is_non_negative("fuel_consumption"),
        F.col("fuel_consumption") * F.col("per_litre"),
    )
    distance_estimate = F.when(
        is_positive("distance"), F.col("distance") * F.col("per_mile")
    )
    method = (
        F.when(fuel_estimate.isNotNull(), "fuel")
        .when(distance_estimate.isNotNull(), "distance")
        .otherwise("none")
    )
    return missing_co2.select(
        "src_seq",
        method.alias("method"),
        F.coalesce(fuel_estimate, distance_estimate).alias("estimated_co2"),
    )


def find_implausible_emissions(
    records: DataFrame, ratio_bounds: tuple[float, float] = (0.9, 1.1)
) -> DataFrame:
    """Find records whose CO2 per litre, divided by their fuel type's median, is outside ``ratio_bounds``."""
    valid_records = records.filter(
        F.isnotnull("fuel_type")
        & is_positive("fuel_consumption")
        & is_positive("co2_emissions")
    )
    factors = valid_records.withColumn(
        "factor", F.col("co2_emissions") / F.col("fuel_consumption")
    )
    factors_with_median = with_median(factors, ["fuel_type"], "factor", "median_factor")
    expected_co2 = F.col("fuel_consumption") * F.col("median_factor")
    return factors_with_median.filter(
        ~F.try_divide("factor", "median_factor").between(*ratio_bounds)
    ).select(
        "src_seq",
        "ship_id",
        "fuel_type",
        "factor",
        "median_factor",
        expected_co2.alias("expected_co2"),
    )


def find_fuel_outliers(
    records: DataFrame, threshold: float = 3.5, min_records: int = 10
) -> DataFrame:
    """Find records whose fuel per mile has an absolute robust z-score above ``threshold``.

    Scores are computed per ship and fuel type. Groups with too few records or a near-zero MAD
    cannot be scored reliably and are skipped.
    """
    group_keys = ["ship_id", "fuel_type"]
    rates = with_kpis(filter_valid_measures(records, *group_keys)).select(
        "src_seq", *group_keys, "fuel_per_nm"
    )
    eligible_rates = with_median_and_mad(rates, group_keys, "fuel_per_nm").filter(
        (F.col("group_rows") >= min_records) & (F.col("group_mad") >= _MIN_MAD)
    )
    z_score = F.try_divide(
        _MAD_TO_SIGMA * (F.col("fuel_per_nm") - F.col("group_median")), "group_mad"
    )
    scored_rates = eligible_rates.select(
        *rates.columns, "group_median", "group_mad", z_score.alias("score")
    )
    return scored_rates.filter(F.abs("score") > threshold)
