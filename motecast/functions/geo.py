"""Geospatial expressions for latitude and longitude in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return coalesce(lat.between(-90, 90) & lon.between(-180, 180), lit(False))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    half_chord = sqrt(
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Return Earth-centred (x, y, z) coordinates, which avoid edge cases at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        axis_distance * cos(radians(lon)),
        axis_distance * sin(radians(lon)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )
