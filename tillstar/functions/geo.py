"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(start_col: str, end_col: str) -> Column:
    """Return the haversine distance between two latitude/longitude structs (in degrees), or null if either is null."""
    haversine = f"""(
        pow(sin(radians({end_col}.latitude - {start_col}.latitude) / 2), 2)
        + cos(radians({start_col}.latitude)) * cos(radians({end_col}.latitude))
          * pow(sin(radians({end_col}.longitude - {start_col}.longitude) / 2), 2))"""
    # Clamp the haversine: floating-point error can push it just above 1 for antipodal points.
    return F.expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(if({haversine} > 1, 1, {haversine})))"
    )
