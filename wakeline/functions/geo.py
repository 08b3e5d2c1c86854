"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.numeric import as_column, clip

EARTH_RADIUS_NM = 3440.065


def is_valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def great_circle_nm(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in nautical miles between two positions given in degrees."""
    sin_half_dlat = F.sin(F.radians(to_lat - from_lat) / 2)
    sin_half_dlon = F.sin(F.radians(to_lon - from_lon) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_NM * F.asin(clip(F.sqrt(haversine), 1.0))
