"""Column names, data types and string length limits shared by all jobs."""

from collections.abc import Iterable

# The ten columns of a fuel record, in source order.
SOURCE_COLUMNS = (
    "ship_id",
    "ship_type",
    "route_id",
    "month",
    "distance",
    "fuel_type",
    "fuel_consumption",
    "co2_emissions",
    "weather_conditions",
    "engine_efficiency",
)

# Units, in order: nautical miles, litres, kilograms and percent.
MEASURES = ("distance", "fuel_consumption", "co2_emissions", "engine_efficiency")
AMOUNTS = ("distance", "fuel_consumption", "co2_emissions")
LABELS = tuple(name for name in SOURCE_COLUMNS if name not in MEASURES)
KPIS = ("fuel_per_nm", "co2_per_nm")
GRADES = ("eff_grade", "co2_grade")

SOURCE_TYPES = {
    name: "double" if name in MEASURES else "string" for name in SOURCE_COLUMNS
}
SOURCE_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_TYPES.items()
)

# Maps each column to its name in source CSV headers and JSON keys.
SOURCE_FIELD_NAMES = {name: name for name in SOURCE_COLUMNS} | {
    "co2_emissions": "CO2_emissions"
}

SHIP_COLUMNS = ("ship_id", "ship_type", "fuel_type")

# Source columns stored in the fact table in addition to the three dimension keys.
FACT_VALUE_COLUMNS = (
    "distance",
    "fuel_consumption",
    "co2_emissions",
    "weather_conditions",
    "engine_efficiency",
)

# Maximum lengths of the warehouse's string columns, in characters.
MAX_TEXT_LENGTHS = {
    "ship_id": 50,
    "ship_type": 100,
    "route_id": 50,
    "month": 20,
    "fuel_type": 100,
    "weather_conditions": 50,
    "eff_grade": 1,
    "co2_grade": 1,
}


def get_max_lengths(columns: Iterable[str]) -> dict[str, int]:
    """Return the maximum length of each string column in ``columns``."""
    return {
        name: MAX_TEXT_LENGTHS[name] for name in columns if name in MAX_TEXT_LENGTHS
    }
