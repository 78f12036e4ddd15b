"""Where to open further distribution centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.coverage import greedy_cover
from larder.operators.joins import join_small
from larder.operators.spatial import pairs_within
from larder.plans.places.geocode import dedupe_places, geocode_customers, geocode_suppliers
from larder.plans.places.suppliers import place_sets
from larder.sources.store import materialize
from larder.sources.tables import read_table

NEAR_M = 100_000.0


def supplier_expansion_sites(spark: SparkSession, tables_dir: str, sites: int = 10) -> DataFrame:
    """Ten places for new suppliers, each bringing the most customers without a near supplier into reach.

    Near means within 100 km of any of the customer's places. Customers are counted once per distinct set of
    places. Ties go to the lowest ``city_id``, and the list ends when no place would serve anyone new.
    """
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    places = materialize(dedupe_places(read_table(spark, tables_dir, "us_cities")).where(placed), "places")
    customers, addresses = (read_table(spark, tables_dir, t) for t in ("customer_data", "customer_address"))
    points = geocode_customers(customers, addresses, places)
    sets = materialize(place_sets(points).groupBy("places").agg(F.count("*").alias("weight")), "place-sets")
    used = sets.select(F.explode("places").alias("city_id")).distinct().join(places, "city_id").select("city_id", "lat", "lon")
    used = materialize(used, "customer-places")
    suppliers = geocode_suppliers(read_table(spark, tables_dir, "supplier_info"), places).select("supplier_id", "lat", "lon")
    served = pairs_within(used, suppliers, NEAR_M, "city_id", "supplier_id").select("city_id").distinct()
    reached = join_small(sets.select("places", F.explode("places").alias("city_id")), served, "city_id").select("places").distinct()
    unserved = sets.join(reached, "places", "left_anti").withColumnRenamed("places", "features")
    candidates = places.select(F.col("city_id").alias("candidate"), "lat", "lon")
    covers = pairs_within(used, candidates, NEAR_M, "city_id", "candidate").withColumnRenamed("city_id", "feature")
    chosen = [(i + 1, *row) for i, row in enumerate(greedy_cover(unserved, covers, sites))]
    rows = spark.createDataFrame(chosen, "site_no int, city_id long, new_customers long, unserved_after long")
    return join_small(places, rows, "city_id").select("site_no", "city_id", "city", "state", "new_customers", "unserved_after")
