"""Where customers and suppliers are, as a map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import make_point
from larder.operators.joins import join_small
from larder.plans.places.geocode import geocoded_customers_frame, geocoded_suppliers, places_query


def place_demand_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per place that has customers or suppliers, with how many of each.

    Whoever matches several places counts at each of them. Places without coordinates have no point.
    """
    customers = geocoded_customers_frame(spark, tables_dir).groupBy("city_id").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    suppliers = geocoded_suppliers(spark, tables_dir).groupBy("city_id").agg(F.count_distinct("supplier_id").alias("suppliers"))
    found = join_small(places_query(spark, tables_dir), customers, "city_id", "left")
    found = join_small(found, suppliers, "city_id", "left").where(F.col("customers").isNotNull() | F.col("suppliers").isNotNull())
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return found.select(
        "city_id",
        "city",
        "state",
        F.when(located, make_point("lon", "lat")).alias("point"),
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce("suppliers", F.lit(0).cast("bigint")).alias("suppliers"),
    )
