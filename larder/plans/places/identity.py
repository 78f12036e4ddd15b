"""Customer records that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.graph import connected_components
from larder.sources.tables import read_table


def identity_keys(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """``customer_id, key`` for every shared trait: the normalised e-mail, and name plus city."""
    email = customers.select(
        "customer_id", F.concat(F.lit("email:"), F.lower(F.trim("email"))).alias("key")
    ).where(F.col("key").isNotNull())
    named = customers.select(
        "customer_id", F.lower(F.trim("first_name")).alias("f"), F.lower(F.trim("last_name")).alias("l")
    ).join(addresses.select("customer_id", F.lower(F.trim("customer_city")).alias("c")), "customer_id")
    name_city = named.select(
        "customer_id", F.concat(F.lit("name:"), F.to_json(F.struct("f", "l", "c"))).alias("key")
    ).where(F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("c").isNotNull())
    return email.unionByName(name_city)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer record with the smallest customer id of its cluster and the cluster's size."""
    customers = read_table(spark, tables_dir, "customer_data")
    addresses = read_table(spark, tables_dir, "customer_address")
    labels = connected_components(
        customers.select("customer_id"), identity_keys(customers, addresses), "customer_id", "key"
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )
