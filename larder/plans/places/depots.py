"""Proposing depot sites as centres of where customers live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import collect_small
from larder.operators.kmeans import weighted_kmeans
from larder.plans.places.geocode import geocoded_customers_frame

SITES = 10
ROUNDS = 20


def depot_site_kmeans(spark: SparkSession, tables_dir: str, k: int = SITES, rounds: int = ROUNDS) -> DataFrame:
    """Ten depot sites by k-means over geocoded customer points (lat, lon), fixed start and rounds.

    The start is the k most common locations (ties to the smaller latitude, then longitude).
    """
    points = (
        geocoded_customers_frame(spark, tables_dir)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.count("*").alias("w"))
        .checkpoint()
    )
    seeds = collect_small(points.orderBy(F.col("w").desc(), "lat", "lon").limit(k), k)
    start = [(i + 1, r["lat"], r["lon"]) for i, r in enumerate(seeds)]
    _, table = weighted_kmeans(points, "lat", "lon", "w", start, rounds)
    return table.select("center_no", F.col("x").alias("lat"), F.col("y").alias("lon"), F.col("assigned").alias("customers"))
