"""In which order a supplier visits the places it serves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.geo import great_circle_m, unit_xyz
from larder.operators.joins import join_small
from larder.operators.ranking import first_per_group
from larder.operators.spatial import nearest_sites
from larder.plans.places.geocode import dedupe_places, geocode_customers, geocode_suppliers
from larder.sources.store import materialize
from larder.sources.tables import read_table


def visiting_order(points: np.ndarray) -> np.ndarray:
    """Order in which to visit all points, starting at the first.

    The shortest tree that connects the points is grown from the first one, and walked branch by branch, so the
    way there and back is at most twice as long as the tree. Memory grows with the number of points only.
    """
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    parent = np.zeros(len(points), np.int64)
    nearest[0] = np.inf
    branches = [[] for _ in points]
    for _ in range(len(points) - 1):
        new = int(nearest.argmin())
        branches[parent[new]].append(new)
        apart = ((points - points[new]) ** 2).sum(axis=1)
        closer = (apart < nearest) & np.isfinite(nearest)
        nearest[closer], parent[closer] = apart[closer], new
        nearest[new] = np.inf
    order, ahead = [], [0]
    while ahead:
        at = ahead.pop()
        order.append(at)
        ahead.extend(reversed(branches[at]))
    return np.array(order)


def plan_rounds(stops: DataFrame, depots: DataFrame) -> DataFrame:
    """Add ``stop_no`` and ``leg_km`` to ``stops`` (supplier_id, city_id, lat, lon, ...).

    ``depots`` has one row per supplier: supplier_id, lat, lon. A task plans one supplier's round at a time;
    it holds no more than the places of the place table, however many customers these have.
    """
    depot = depots.select("supplier_id", F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"))
    stops = join_small(stops, depot, "supplier_id")

    def numbered(stops: pd.DataFrame) -> pd.DataFrame:
        stops = stops.sort_values("city_id", ignore_index=True)
        points = np.vstack((stops.loc[:0, ["from_x", "from_y", "from_z"]], stops[["x", "y", "z"]]))
        order = visiting_order(points)[1:] - 1
        stops.loc[order, "stop_no"] = np.arange(1, len(order) + 1)
        return stops[["city_id", "stop_no"]].astype({"stop_no": "int32"})

    at = [c.alias(n) for c, n in zip((*unit_xyz("lat", "lon"), *unit_xyz("from_lat", "from_lon")), ("x", "y", "z", "from_x", "from_y", "from_z"))]
    order = stops.select("supplier_id", "city_id", *at).groupBy("supplier_id").applyInPandas(numbered, "city_id long, stop_no int")
    in_order = Window.partitionBy("supplier_id").orderBy("stop_no")
    before = [F.coalesce(F.lag(c).over(in_order), F.col(f"from_{c}")) for c in ("lat", "lon")]
    legs = stops.join(order, "city_id").withColumns({"before_lat": before[0], "before_lon": before[1]})
    leg = great_circle_m("before_lat", "before_lon", "lat", "lon") / 1000.0
    return legs.withColumn("leg_km", leg).drop("from_lat", "from_lon", "before_lat", "before_lon")


def delivery_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery round of every supplier: the places of its customers in visiting order.

    A place belongs to its nearest supplier (equal rounded distances: the lowest id). The round starts and ends at
    the supplier's place with the lowest ``city_id``; with the way back it is at most twice as long as the shortest
    set of links that connects its places.
    """
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    places = materialize(dedupe_places(read_table(spark, tables_dir, "us_cities")).where(placed), "places")
    customers, addresses = (read_table(spark, tables_dir, t) for t in ("customer_data", "customer_address"))
    visited = geocode_customers(customers, addresses, places).groupBy("city_id").agg(F.count_distinct("customer_id").alias("customers"))
    visited = materialize(join_small(places, visited, "city_id"), "visited-places")
    suppliers = geocode_suppliers(read_table(spark, tables_dir, "supplier_info"), places).select("supplier_id", "city_id", "lat", "lon")
    suppliers = materialize(suppliers, "supplier-places")
    nearest = nearest_sites(visited.select("city_id", "lat", "lon"), suppliers, 1, "city_id", "supplier_id")
    stops = materialize(visited.join(nearest.select("city_id", "supplier_id"), "city_id"), "stops")
    rounds = plan_rounds(stops, first_per_group(suppliers, ["supplier_id"], [("city_id", True)]))
    return rounds.select("supplier_id", "stop_no", "city_id", "city", "state", "customers", "leg_km")
