"""Declared schemas and the Parquet loader for the retailer's raw tables.

Every table is one Parquet dataset named ``<tables_dir>/<name>.parquet``. Reading with a declared
schema keeps a job's types fixed even when a new file arrives with a drifting footer, and lets
Spark prune columns and push filters straight into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "customer_data": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("email", T.StringType()),
        ]
    ),
    "customer_address": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("customer_city", T.StringType()),
            T.StructField("customer_state", T.StringType()),
        ]
    ),
    "customer_survey": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("tag_id", T.LongType()),
            T.StructField("is_active", T.BooleanType()),
        ]
    ),
    "us_cities": T.StructType(
        [
            T.StructField("city_id", T.LongType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("state_abbr", T.StringType()),
            T.StructField("county_name", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField(
                "geo_location",
                T.StructType(
                    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
                ),
            ),
        ]
    ),
    "supplier_info": T.StructType(
        [
            T.StructField("supplier_id", T.LongType()),
            T.StructField("supplier_name", T.StringType()),
            T.StructField("supplier_city", T.StringType()),
            T.StructField("supplier_state", T.StringType()),
        ]
    ),
    "recipe_tags": T.StructType(
        [T.StructField("tag_id", T.IntegerType()), T.StructField("tag_property", T.StringType())]
    ),
    "recipe": T.StructType(
        [
            T.StructField("recipe_id", T.StringType()),
            T.StructField("recipe_name", T.StringType()),
            T.StructField("tag_list", T.StringType()),
            T.StructField("minutes", T.IntegerType()),
            T.StructField("n_ingredients", T.IntegerType()),
            T.StructField("submitted", T.DateType()),
            T.StructField("description", T.StringType()),
        ]
    ),
    "website_activity": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("session_id", T.StringType()),
            T.StructField("event_timestamp", T.TimestampNTZType()),
            T.StructField("event_details", T.StringType()),
        ]
    ),
    "customer": T.StructType(
        [
            T.StructField("c_custkey", T.LongType()),
            T.StructField("c_name", T.StringType()),
            T.StructField("c_nationkey", T.IntegerType()),
            T.StructField("c_acctbal", T.DoubleType()),
            T.StructField("c_mktsegment", T.StringType()),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("o_orderkey", T.LongType()),
            T.StructField("o_custkey", T.LongType()),
            T.StructField("o_orderstatus", T.StringType()),
            T.StructField("o_totalprice", T.DoubleType()),
            T.StructField("o_orderdate", T.TimestampNTZType()),
            T.StructField("o_orderpriority", T.StringType()),
        ]
    ),
    "lineitem": T.StructType(
        [
            T.StructField("l_orderkey", T.LongType()),
            T.StructField("l_partkey", T.LongType()),
            T.StructField("l_suppkey", T.LongType()),
            T.StructField("l_linenumber", T.IntegerType()),
            T.StructField("l_quantity", T.DoubleType()),
            T.StructField("l_extendedprice", T.DoubleType()),
            T.StructField("l_discount", T.DoubleType()),
            T.StructField("l_tax", T.DoubleType()),
            T.StructField("l_returnflag", T.StringType()),
            T.StructField("l_linestatus", T.StringType()),
            T.StructField("l_shipdate", T.TimestampNTZType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
