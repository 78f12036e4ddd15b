"""Which supplier serves which customer, and how far apart they are.

Distances are computed between *places*, not customers: coordinates come from the place table,
so every customer in a city shares the city's answer. The search runs once per distinct place
(a bounded set even when customers number in the billions) and the answers are joined back to
customers, which keeps a city holding a large share of customers from skewing the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import collect_small, join_small
from larder.operators.ranking import first_per_group, top_k_per_group
from larder.operators.spatial import nearest_sites, pairs_within
from larder.plans.places.geocode import dedupe_places, geocode_customers, geocode_suppliers
from larder.sources.store import materialize
from larder.sources.tables import read_table

RADIUS_M = 50_000.0


def _has_coords() -> F.Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def place_supplier_candidates(customer_points: DataFrame, supplier_points: DataFrame, k: int, tolerance: float = 0.0) -> DataFrame:
    """For every place used by a customer, its ``k`` best suppliers: ``city_id, supplier_id, distance_km``.

    Places and suppliers without coordinates have NULL distance to everything, and NULL ranks
    last; they are added from short id lists (at most ``k`` ids) rather than searched.
    """
    places = customer_points.select("city_id", "lat", "lon").distinct()
    supplier_points = supplier_points.select("supplier_id", "lat", "lon").checkpoint()
    sites = supplier_points.where(_has_coords())
    found = nearest_sites(places.where(_has_coords()), sites, k, "city_id", "supplier_id", tolerance)
    found = found.select("city_id", "supplier_id", "distance_km")

    by_supplier = supplier_points.groupBy("supplier_id").agg(
        F.max(_has_coords()).alias("__placed")
    )
    lowest = by_supplier.orderBy("supplier_id").limit(k).withColumn("__list", F.lit("first"))
    unplaced = by_supplier.where(~F.col("__placed")).orderBy("supplier_id").limit(k).withColumn("__list", F.lit("unplaced"))
    short_lists = collect_small(lowest.unionByName(unplaced), 2 * k)
    first_ids = [r["supplier_id"] for r in short_lists if r["__list"] == "first"]
    unplaced_ids = [r["supplier_id"] for r in short_lists if r["__list"] == "unplaced"]

    def with_ids(df: DataFrame, ids: list[int]) -> DataFrame:
        arr = F.array(*[F.lit(i).cast("bigint") for i in ids]) if ids else F.array().cast("array<bigint>")
        return df.select(
            "city_id", F.explode(arr).alias("supplier_id"), F.lit(None).cast("double").alias("distance_km")
        )

    fill_placed = with_ids(places.where(_has_coords()), unplaced_ids)
    fill_unplaced = with_ids(places.where(~_has_coords()), first_ids)
    return found.unionByName(fill_placed).unionByName(fill_unplaced)


def customer_supplier_ranks(customer_points: DataFrame, supplier_points: DataFrame, k: int, tolerance: float = 0.0) -> DataFrame:
    """Each customer's ``k`` nearest suppliers: ``customer_id, rank, supplier_id, distance_km``."""
    cand = place_supplier_candidates(customer_points, supplier_points, k, tolerance)
    links = customer_points.select("customer_id", "city_id").distinct()
    per_supplier = (
        join_small(links, cand, "city_id")
        .groupBy("customer_id", "supplier_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    if k == 1:
        best = first_per_group(per_supplier, ["customer_id"], [("distance_km", True), ("supplier_id", True)])
        return best.withColumn("rank", F.lit(1))
    return top_k_per_group(per_supplier, ["customer_id"], [("distance_km", True), ("supplier_id", True)], k)


def _inputs(spark: SparkSession, tables_dir: str):
    places = dedupe_places(read_table(spark, tables_dir, "us_cities"))
    customers = read_table(spark, tables_dir, "customer_data")
    # Customer points feed the search, the join back to customers and the reports; materialise
    # them once rather than re-running the normalisation and the place join for each use.
    cpoints = geocode_customers(customers, read_table(spark, tables_dir, "customer_address"), places)
    cpoints = cpoints.select("customer_id", "state", "city_id", "lat", "lon").checkpoint()
    suppliers = read_table(spark, tables_dir, "supplier_info")
    spoints = geocode_suppliers(suppliers, places)
    return customers, cpoints, suppliers, spoints


def nearest_supplier_frame(customers, cpoints, suppliers, spoints, tolerance: float = 0.0) -> DataFrame:
    best = customer_supplier_ranks(cpoints, spoints, 1, tolerance)
    names = suppliers.select("supplier_id", "supplier_name")
    return (
        best.join(customers.select("customer_id", "first_name", "last_name", "email"), "customer_id")
        .join(names, "supplier_id")
        .select("customer_id", "first_name", "last_name", "email", "supplier_id", "supplier_name", "distance_km")
    )


def nearest_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer who can be placed on the map, with the nearest supplier and the distance in km.

    Ties on the rounded distance go to the lowest supplier id. Sorted by last and first name.
    """
    customers, cpoints, suppliers, spoints = _inputs(spark, tables_dir)
    out = nearest_supplier_frame(customers, cpoints, suppliers, spoints)
    return out.orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last())


def approx_nearest_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest supplier allowed to be up to 1% farther than the true nearest (plus 0.01 km).

    The grid search accepts a place as soon as its best candidate is within 1% of what any
    unsearched supplier could reach, so fewer places move on to coarser, costlier levels.
    """
    customers, cpoints, suppliers, spoints = _inputs(spark, tables_dir)
    out = nearest_supplier_frame(customers, cpoints, suppliers, spoints, tolerance=0.01)
    return out.where(F.col("distance_km").isNotNull()).select(
        "customer_id", "first_name", "last_name", "email", "supplier_id", "distance_km"
    )


def supplier_k_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every geocoded customer, the three nearest geocoded suppliers in rank order."""
    _, cpoints, _, spoints = _inputs(spark, tables_dir)
    ranks = customer_supplier_ranks(cpoints, spoints, 3)
    return ranks.select("customer_id", F.col("rank").cast("int").alias("rank"), "supplier_id", "distance_km")


def supplier_service_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers each geocoded supplier would serve as their nearest, and how far they are."""
    customers, cpoints, suppliers, spoints = _inputs(spark, tables_dir)
    nearest = nearest_supplier_frame(customers, cpoints, suppliers, spoints)
    load = nearest.groupBy("supplier_id").agg(
        F.count("*").alias("customers"), F.avg("distance_km").alias("avg_km"), F.max("distance_km").alias("max_km")
    )
    ids = spoints.select("supplier_id").distinct()
    return ids.join(load, "supplier_id", "left").select(
        "supplier_id", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "avg_km", "max_km"
    )


def place_sets(customer_points: DataFrame) -> DataFrame:
    """``customer_id, places``: the sorted places of every customer.

    Customers far outnumber the distinct sets of places, so what depends on places alone is worked out
    once per set.
    """
    return customer_points.groupBy("customer_id").agg(F.sort_array(F.collect_set("city_id")).alias("places"))


def _near_sets(sets: DataFrame, near: DataFrame) -> DataFrame:
    """``places, supplier_id, distance_m``: suppliers near a set of places, at the nearest of them."""
    members = sets.select("places", F.explode("places").alias("city_id"))
    return join_small(members, near, "city_id").groupBy("places", "supplier_id").agg(F.min("distance_m").alias("distance_m"))


def customers_within_radius(spark: SparkSession, tables_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """For every geocoded supplier, the number of distinct geocoded customers within 50 km."""
    _, cpoints, _, spoints = _inputs(spark, tables_dir)
    places = cpoints.where(_has_coords()).select("city_id", "lat", "lon").distinct()
    sites = spoints.where(_has_coords()).select("supplier_id", "lat", "lon")
    near = pairs_within(places, sites, radius_m, "city_id", "supplier_id")
    sets = materialize(place_sets(cpoints).groupBy("places").agg(F.count("*").alias("n")), "place-sets")
    counts = _near_sets(sets, near).join(sets, "places").groupBy("supplier_id").agg(F.sum("n").alias("customers"))
    ids = spoints.select("supplier_id").distinct()
    return ids.join(counts, "supplier_id", "left").select(
        "supplier_id", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )


def state_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: customers, how many are geocoded, suppliers located there, mean nearest distance."""
    customers, cpoints, suppliers, spoints = _inputs(spark, tables_dir)
    addresses = read_table(spark, tables_dir, "customer_address")
    in_state = (
        customers.select("customer_id")
        .join(addresses.select("customer_id", F.upper(F.trim("customer_state")).alias("state")), "customer_id")
        .where(F.col("state").isNotNull())
        .distinct()
    )
    geocoded = cpoints.select("customer_id", "state").distinct().withColumn("__geo", F.lit(True))
    nearest = nearest_supplier_frame(customers, cpoints, suppliers, spoints).select("customer_id", "distance_km")
    per_customer = in_state.join(geocoded, ["customer_id", "state"], "left").join(nearest, "customer_id", "left")
    summary = per_customer.groupBy("state").agg(
        F.count("*").alias("customers"),
        F.count("__geo").alias("geocoded"),
        F.avg(F.when(F.col("__geo"), F.col("distance_km"))).alias("avg_nearest_km"),
    )
    supplier_counts = (
        spoints.select("supplier_id", F.col("supplier_state").alias("state")).distinct().groupBy("state").agg(F.count("*").alias("suppliers"))
    )
    return summary.join(supplier_counts, "state", "left").select(
        "state",
        F.col("customers").cast("bigint"),
        F.col("geocoded").cast("bigint"),
        F.coalesce("suppliers", F.lit(0)).cast("bigint").alias("suppliers"),
        "avg_nearest_km",
    )


REACH_BANDS_KM = (100, 250, 500)


def supplier_reach_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per geocoded customer: how many geocoded suppliers lie within 100, 250 and 500 km.

    A measure of how much choice of supplier each customer has, to size regional supply. The
    radius search runs once per place at the widest band, and suppliers are counted once per distinct set
    of places.
    """
    _, cpoints, _, spoints = _inputs(spark, tables_dir)
    places = cpoints.where(_has_coords()).select("city_id", "lat", "lon").distinct()
    sites = spoints.where(_has_coords()).select("supplier_id", "lat", "lon")
    widest = max(REACH_BANDS_KM) * 1000.0
    near = pairs_within(places, sites, widest, "city_id", "supplier_id")
    customers = materialize(place_sets(cpoints), "place-sets")
    counts = _near_sets(customers.select("places").distinct(), near).groupBy("places").agg(
        *[F.count_if(F.col("distance_m") <= km * 1000.0).alias(f"suppliers_{km}km") for km in REACH_BANDS_KM]
    )
    return customers.join(counts, "places", "left").select(
        "customer_id", *[F.coalesce(f"suppliers_{km}km", F.lit(0)).cast("bigint").alias(f"suppliers_{km}km") for km in REACH_BANDS_KM]
    )
