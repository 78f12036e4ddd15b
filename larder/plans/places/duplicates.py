"""Cities that the city table holds several times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, round_km
from larder.sources.tables import read_table


def farthest_apart(lat: np.ndarray, lon: np.ndarray) -> float:
    """The largest great-circle distance, in metres, between any two of the points given in degrees.

    A pair can't be farther apart than both points' ways to a common centre together. So only pairs of points far
    enough from it are compared, the outermost first, and nearly all others are left out.
    """
    phi, lmb = np.radians(lat), np.radians(lon)

    def angles(i: int, others) -> np.ndarray:
        h = np.sin((phi[others] - phi[i]) / 2) ** 2
        h += np.cos(phi[i]) * np.cos(phi[others]) * np.sin((lmb[others] - lmb[i]) / 2) ** 2
        return 2 * np.arcsin(np.sqrt(np.minimum(h, 1)))

    middle = np.hypot(phi - np.median(phi), (lmb - np.median(lmb)) * np.cos(np.median(phi))).argmin()
    reach = angles(middle, slice(None))
    order = np.argsort(-reach)
    phi, lmb, reach = phi[order], lmb[order], reach[order]
    best = 0.0
    for i in range(len(reach)):
        if reach[i] * 2 < best:
            break
        # Points up to i have been compared with all that could be farther from them.
        end = np.searchsorted(-reach, reach[i] - best + 1e-12, side="right")
        if end > i + 1:
            best = max(best, float(angles(i, slice(i + 1, end)).max()))
    return best * EARTH_RADIUS_M


def repeated_cities(cities: DataFrame) -> DataFrame:
    """City and state pairs held by several rows of ``cities``, and how far apart these rows lie at most.

    ``spread_km`` is NULL if fewer than two of the rows have coordinates. One task holds the distinct points of a
    pair, which are few even in a table of all the places on Earth.
    """

    @F.pandas_udf("double")
    def spread(groups: pd.Series) -> pd.Series:
        return pd.Series([farthest_apart(*np.stack(g).T) for g in groups], dtype="float64")

    name, state = (F.upper(F.trim(c)).alias(n) for c, n in (("city_name", "city"), ("state_abbr", "state")))
    point = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.array("lat", "lon"))
    found = cities.groupBy(name, state).agg(F.count("*").alias("rows"), F.count(point).alias("placed"), F.collect_set(point).alias("points"))
    found = found.where("rows > 1")
    # Points that are all equal lie 0 km apart; a single point stands in where there are none.
    points = F.when(F.size("points") > 0, F.col("points")).otherwise(F.array(F.array(F.lit(0.0), F.lit(0.0))))
    return found.select("city", "state", "rows", F.when(F.col("placed") > 1, round_km(spread(points))).alias("spread_km"))


def city_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the city table: city and state pairs held by several rows, and how far apart they lie."""
    return repeated_cities(read_table(spark, tables_dir, "us_cities"))
