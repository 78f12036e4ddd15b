"""Normalising places and placing customers and suppliers on the map.

``us_cities`` is the reference table of places. Customer addresses are typed by hand, so they are
normalised (trimmed, title-cased city; upper-cased state) before matching; supplier records are
matched on their raw text, so a supplier whose city is typed in the wrong case does not match and
is reported by :func:`supplier_geocode_failures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import title_case
from larder.operators.joins import join_small
from larder.operators.ranking import first_per_group
from larder.sources.tables import read_table
from larder.sources.store import new_run_dir, write_snapshot


def dedupe_places(cities: DataFrame) -> DataFrame:
    """One row per (title-cased untrimmed name, upper-cased state): the lowest ``city_id``.

    The group key keeps padding, so ``"GARY "`` and ``"GARY"`` stay separate places even though
    both are emitted as city ``Gary``.
    """
    keyed = cities.select(
        title_case("city_name").alias("__name_key"),
        F.upper("state_abbr").alias("__state_key"),
        "city_id",
        "city_name",
        "state_abbr",
        "lat",
        "lon",
    )
    first = first_per_group(keyed, ["__name_key", "__state_key"], [("city_id", True)])
    return first.select(
        "city_id",
        title_case(F.trim("city_name")).alias("city"),
        F.upper("state_abbr").alias("state"),
        "lat",
        "lon",
    )


def customer_rows(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers joined to their address rows (a customer with two addresses has two rows)."""
    return customers.select("customer_id", "first_name", "last_name", "email").join(
        addresses.select("customer_id", "customer_city", "customer_state"), "customer_id"
    )


def geocode_customers(customers: DataFrame, addresses: DataFrame, places: DataFrame) -> DataFrame:
    """One row per (address row, matching place) with the place's coordinates."""
    rows = customer_rows(customers, addresses).select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        title_case(F.trim("customer_city")).alias("city"),
        F.upper("customer_state").alias("state"),
    )
    return join_small(rows, places, ["city", "state"]).select(
        "customer_id", "first_name", "last_name", "email", "city", "state", "city_id", "lat", "lon"
    )


def geocode_suppliers(suppliers: DataFrame, places: DataFrame) -> DataFrame:
    """One row per (supplier, place) where the raw ``city || state`` text equals the place's."""
    keyed = suppliers.select(
        "supplier_id",
        "supplier_name",
        "supplier_city",
        "supplier_state",
        F.concat("supplier_city", "supplier_state").alias("__key"),
    )
    place_keys = places.select(
        F.concat("city", "state").alias("__key"),
        F.col("city_id"),
        F.col("lat"),
        F.col("lon"),
    )
    return join_small(keyed, place_keys, "__key").select(
        "supplier_id",
        "supplier_name",
        title_case(F.trim("supplier_city")).alias("supplier_city"),
        F.upper("supplier_state").alias("supplier_state"),
        "city_id",
        "lat",
        "lon",
    )


def unmatched_addresses(customers: DataFrame, addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Customers and address rows that cannot be placed, with the first reason that applies."""
    ids = customers.select("customer_id")
    no_address = ids.join(addresses.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id",
        F.lit(None).cast("string").alias("customer_city"),
        F.lit(None).cast("string").alias("customer_state"),
        F.lit("no_address").alias("reason"),
    )
    known = ids.distinct().withColumn("__known", F.lit(True))
    place_keys = places.select("city", "state").distinct().withColumn("__placed", F.lit(True))
    addr = addresses.select(
        "customer_id",
        "customer_city",
        "customer_state",
        title_case(F.trim("customer_city")).alias("city"),
        F.upper("customer_state").alias("state"),
    )
    flagged = join_small(addr, known, "customer_id", "left")
    flagged = join_small(flagged, place_keys, ["city", "state"], "left")
    reason = (
        F.when(F.col("__known").isNull(), F.lit("unknown_customer"))
        .when(F.col("customer_city").isNull() | F.col("customer_state").isNull(), F.lit("missing_field"))
        .when(F.col("__placed").isNull(), F.lit("unknown_city"))
    )
    bad_rows = flagged.select("customer_id", "customer_city", "customer_state", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return no_address.unionByName(bad_rows)


def supplier_failures(suppliers: DataFrame, places: DataFrame) -> DataFrame:
    """Suppliers that match no place, with the reason: missing field, format, or unknown city."""
    matched = geocode_suppliers(suppliers, places).select("supplier_id").distinct()
    failed = suppliers.join(matched, "supplier_id", "left_anti")
    normal_keys = places.select(F.concat("city", "state").alias("__nkey")).distinct().withColumn(
        "__fixable", F.lit(True)
    )
    failed = failed.withColumn(
        "__nkey", F.concat(title_case(F.trim("supplier_city")), F.upper(F.trim("supplier_state")))
    )
    failed = join_small(failed, normal_keys, "__nkey", "left")
    reason = (
        F.when(F.col("supplier_city").isNull() | F.col("supplier_state").isNull(), F.lit("missing_field"))
        .when(F.col("__fixable"), F.lit("format"))
        .otherwise(F.lit("unknown_city"))
    )
    return failed.select("supplier_id", "supplier_name", "supplier_city", "supplier_state", reason.alias("reason"))


# ---------------------------------------------------------------------------------------------
# Queries over a tables folder.


def places_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference table of places: one normalised row per city spelling and state."""
    return dedupe_places(read_table(spark, tables_dir, "us_cities"))


def geocoded_customers_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    places = places_query(spark, tables_dir)
    return geocode_customers(
        read_table(spark, tables_dir, "customer_data"), read_table(spark, tables_dir, "customer_address"), places
    )


def unmatched_customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of customers and address rows that cannot be placed on the map."""
    return unmatched_addresses(
        read_table(spark, tables_dir, "customer_data"),
        read_table(spark, tables_dir, "customer_address"),
        places_query(spark, tables_dir),
    )


def write_geocoded_customers(spark: SparkSession, tables_dir: str, table_root: str, quarantine_root: str) -> str:
    """Publish the geocoded customer table and the unmatched customers beside it."""
    path = write_snapshot(geocoded_customers_frame(spark, tables_dir), table_root)
    write_snapshot(unmatched_customer_addresses(spark, tables_dir), quarantine_root)
    return path


def geocoded_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the geocoded customer table (and its quarantine) to a fresh folder and read it back."""
    run = new_run_dir(spark, "geocoded_customers")
    path = write_geocoded_customers(spark, tables_dir, f"{run}/customers", f"{run}/unmatched")
    return spark.read.parquet(path)


def geocoded_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers with the coordinates of every place their raw city and state text names."""
    return geocode_suppliers(read_table(spark, tables_dir, "supplier_info"), places_query(spark, tables_dir))


def supplier_geocode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers that cannot serve anyone because they match no place."""
    return supplier_failures(read_table(spark, tables_dir, "supplier_info"), places_query(spark, tables_dir))
