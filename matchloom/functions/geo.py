"""Distances between cities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def haversine_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two structs of latitude and longitude in degrees."""
    delta_lat = F.radians(destination["latitude"] - origin["latitude"])
    delta_lon = F.radians(destination["longitude"] - origin["longitude"])
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        F.sin(delta_lon / 2), 2
    )
    # Clamp to 1: rounding error can push antipodal points outside the domain of asin.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
