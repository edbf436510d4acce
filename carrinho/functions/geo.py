"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Bounding box of the country's territory, in degrees.
COUNTRY_LAT_RANGE = (-34.0, 6.0)
COUNTRY_LNG_RANGE = (-75.0, -33.0)


def in_country_box(lat: Column, lng: Column) -> Column:
    """Non-null point inside the country's bounding box (edges included)."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & lat.between(COUNTRY_LAT_RANGE[0], COUNTRY_LAT_RANGE[1])
        & lng.between(COUNTRY_LNG_RANGE[0], COUNTRY_LNG_RANGE[1])
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
