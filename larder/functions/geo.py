"""Distances on a spherical Earth, as native column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.numeric import round_half_away

# Mean Earth radius in metres (IUGG).
EARTH_RADIUS_M = 6_371_008.8


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def great_circle_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres between two (lat, lon) points given in degrees.

    NULL if any coordinate is NULL. The haversine term is clamped to 1 with ``when`` rather than
    ``least`` so that a NULL term stays NULL instead of becoming the antipodal distance.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def round_km(metres: Column) -> Column:
    """Metres to kilometres rounded to two decimals, halves away from zero."""
    return round_half_away(metres / 1000.0, 2)


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in metres of a (lat, lon) point in degrees.

    Straight-line (chord) distance in this space never exceeds the great-circle distance and
    grows monotonically with it, which is what makes the spatial grid in
    ``larder.operators.spatial`` exact.
    """
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def make_point(lon, lat) -> Column:
    """A point as ``struct<lon, lat>`` (longitude first), the layout of ``us_cities.geo_location``."""
    return F.struct(_c(lon).cast("double").alias("lon"), _c(lat).cast("double").alias("lat"))


def point_distance_m(p, q) -> Column:
    """Great-circle metres between two ``struct<lon, lat>`` points; NULL if either is missing."""
    p, q = _c(p), _c(q)
    return great_circle_m(p["lat"], p["lon"], q["lat"], q["lon"])
