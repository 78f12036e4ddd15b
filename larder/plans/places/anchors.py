"""Customers in listed towns and their distance to fixed depots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import great_circle_m
from larder.functions.numeric import round_half_away
from larder.operators.joins import join_small
from larder.plans.survey.preferences import active_preference_counts
from larder.sources.tables import read_table

# Default towns by state for the listed-place reports.
LISTED_PLACES = {
    "KY": ["Concord", "Georgetown", "Ashland"],
    "CA": ["Oakland", "Pleasant Hill"],
    "TX": ["Arlington", "Brownsville"],
}
# Depots whose distance is reported, as (column prefix, city name, state) in the city table's spelling.
ANCHORS = [("chicago", "CHICAGO", "IL"), ("gary", "GARY", "IN")]
METRES_PER_MILE = 1609.0


def in_listed_places(addresses: DataFrame, places: dict[str, list[str]]) -> F.Column:
    """Raw state equals a listed state and the trimmed city is one of its towns (case-sensitive)."""
    cond = F.lit(False)
    for state, towns in places.items():
        cond = cond | ((F.col("customer_state") == state) & F.trim("customer_city").isin(*towns))
    return cond


def listed_customers(customers: DataFrame, addresses: DataFrame, places: dict[str, list[str]]) -> DataFrame:
    rows = addresses.where(in_listed_places(addresses, places)).select("customer_id", "customer_city", "customer_state")
    return rows.join(customers.select("customer_id", "first_name", "last_name"), "customer_id").select(
        "customer_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        "customer_city",
        "customer_state",
    )


def listed_place_customers(spark: SparkSession, tables_dir: str, places: dict[str, list[str]] | None = None) -> DataFrame:
    """Customers whose address lies in one of the listed towns, one row per address row."""
    return listed_customers(
        read_table(spark, tables_dir, "customer_data"),
        read_table(spark, tables_dir, "customer_address"),
        places or LISTED_PLACES,
    )


def _anchor_points(cities: DataFrame, name: str, state: str) -> F.Column:
    """All points of a depot as one array; every city row with that exact name and state counts."""
    rows = cities.where((F.col("city_name") == name) & (F.col("state_abbr") == state))
    return rows.agg(F.collect_list(F.struct("lat", "lon"))).scalar()


def customer_anchor_distances(spark: SparkSession, tables_dir: str, places: dict[str, list[str]] | None = None) -> DataFrame:
    """Listed-town customers with their active preference count and whole miles to each depot.

    The customer's city is looked up in the raw city table (all matching rows, upper-cased and
    trimmed on both sides); each depot may itself match several rows, and the output has one
    row per combination, as a depot list is a handful of rows expanded in place rather than joined.
    """
    customers = read_table(spark, tables_dir, "customer_data")
    addresses = read_table(spark, tables_dir, "customer_address")
    cities = read_table(spark, tables_dir, "us_cities")
    listed = addresses.where(in_listed_places(addresses, places or LISTED_PLACES)).join(
        customers.select("customer_id", "first_name", "last_name"), "customer_id"
    )
    listed = listed.select(
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        "customer_city",
        "customer_state",
        "customer_id",
    )
    counts = active_preference_counts(spark, tables_dir)
    rows = listed.join(counts, "customer_id").withColumn(
        "__key", F.concat(F.upper(F.trim("customer_state")), F.upper(F.trim("customer_city")))
    )
    city_keys = cities.select(
        F.concat(F.upper(F.trim("state_abbr")), F.upper(F.trim("city_name"))).alias("__key"),
        F.col("lat").alias("__lat"),
        F.col("lon").alias("__lon"),
    )
    located = join_small(rows, city_keys, "__key", "left")
    out_cols = ["customer_name", "customer_city", "customer_state", "customer_id", "food_pref_count"]
    for prefix, name, state in ANCHORS:
        located = located.withColumn(f"__{prefix}", F.explode(_anchor_points(cities, name, state)))
        miles = round_half_away(
            great_circle_m("__lat", "__lon", F.col(f"__{prefix}.lat"), F.col(f"__{prefix}.lon")) / METRES_PER_MILE
        ).cast("int")
        located = located.withColumn(f"{prefix}_distance_miles", miles)
        out_cols.append(f"{prefix}_distance_miles")
    return located.select(*out_cols)
