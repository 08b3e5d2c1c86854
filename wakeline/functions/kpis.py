"""Fuel and CO2 per nautical mile, and their A/B/C grades."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numeric import all_of, as_column, is_positive, ratio
from wakeline.schema import AMOUNTS

# Numerator column for each KPI; the denominator is always distance.
KPI_AMOUNTS = {"fuel_per_nm": "fuel_consumption", "co2_per_nm": "co2_emissions"}


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds of grades B and C for each KPI."""

    fuel_per_nm: tuple[float, float] = (21.1, 34.2)
    co2_per_nm: tuple[float, float] = (58.6, 95.0)

    def __post_init__(self) -> None:
        for kpi, (lower, upper) in self.by_kpi().items():
            if not lower <= upper:
                raise ValueError(
                    f"thresholds of {kpi} must ascend, got {lower} and {upper}"
                )

    def by_kpi(self) -> dict[str, tuple[float, float]]:
        """Return the threshold pairs keyed by KPI column name."""
        return {"fuel_per_nm": self.fuel_per_nm, "co2_per_nm": self.co2_per_nm}


DEFAULT_THRESHOLDS = Thresholds()


def grade(kpi: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Return A below ``lower``, B below ``upper``, and C otherwise. A missing KPI is graded C."""
    kpi = as_column(kpi)
    return F.when(kpi < lower, "A").when(kpi < upper, "B").otherwise("C")


def with_kpis(rows: DataFrame) -> DataFrame:
    """Add ``fuel_per_nm`` and ``co2_per_nm``, unrounded."""
    return rows.withColumns(
        {kpi: ratio(amount, "distance") for kpi, amount in KPI_AMOUNTS.items()}
    )


def with_grades(
    rows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add both KPIs and their grades, ``eff_grade`` and ``co2_grade``."""
    return with_kpis(rows).withColumns(
        {
            "eff_grade": grade("fuel_per_nm", *thresholds.fuel_per_nm),
            "co2_grade": grade("co2_per_nm", *thresholds.co2_per_nm),
        }
    )


def has_valid_measures() -> Column:
    """Check that distance, fuel and CO2 are all finite and positive, as required to compute rates."""
    return all_of(is_positive(name) for name in AMOUNTS)


def filter_valid_measures(rows: DataFrame, *required: str) -> DataFrame:
    """Keep rows that pass :func:`has_valid_measures` and have no nulls in the ``required`` columns."""
    return rows.filter(
        has_valid_measures() & all_of(F.isnotnull(name) for name in required)
    )
