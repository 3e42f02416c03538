"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, split, translate

from landfall.functions.columns import ColumnOrName
from landfall.functions.numbers import plain_number

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check whether the latitude and longitude columns are within valid ranges. Never returns null."""
    return expr(f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)")


def great_circle_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the haversine distance in km between two points, given their coordinate columns in degrees."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
        f" + cos(radians({latitude})) * cos(radians({other_latitude}))"
        f" * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the term just above 1, making asin return NaN.
    return expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert a point to `x`, `y` and `z` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": expr(f"cos(radians({latitude})) * cos(radians({longitude}))"),
        "y": expr(f"cos(radians({latitude})) * sin(radians({longitude}))"),
        "z": expr(f"sin(radians({latitude}))"),
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def parse_point(text: ColumnOrName) -> dict[str, Column]:
    """Parse '(lat;lon)' into `latitude` and `longitude`. Each is null unless it is a plain decimal number."""
    parts = split(translate(text, "()", ""), ";")
    return {
        "latitude": plain_number(get(parts, 0)),
        "longitude": plain_number(get(parts, 1)),
    }
