"""Month name and duration expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.numeric import as_column

# Only these labels map to a month number.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_number(label: Column | str) -> Column:
    """Return the month number (1 to 12) if the label exactly matches a full English month name, otherwise null."""
    position = F.array_position(F.lit(list(MONTH_NAMES)), as_column(label))
    return F.nullif(position.cast("int"), F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two TIMESTAMP_NTZ values, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def add_hours(start: Column | str, hours: Column | str) -> Column:
    """Add fractional hours to a TIMESTAMP_NTZ value, returning null on overflow."""
    return F.try_add(start, F.try_multiply(F.expr("INTERVAL 3600 SECONDS"), hours))
