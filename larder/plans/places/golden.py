"""One record per person, merged from all customer records that belong to that person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import title_case
from larder.plans.places.identity import customer_identity_clusters
from larder.plans.survey.preferences import customer_tag_profile
from larder.sources.store import materialize
from larder.sources.tables import read_table


def _filled(col: str) -> Column:
    return F.coalesce(F.trim(col) != "", F.lit(False))


def _first_filled(col: str, value: Column) -> Column:
    """``value`` of the lowest ``customer_id`` whose ``col`` is neither NULL nor blank."""
    return F.min(F.when(_filled(col), F.struct("customer_id", value.alias("value"))))["value"].alias(col)


def merge_records(clusters: DataFrame, customers: DataFrame, addresses: DataFrame, profiles: DataFrame) -> DataFrame:
    """The best known name, e-mail, address and preferences of each cluster of customer records.

    Each name and the e-mail come from the lowest ``customer_id`` that has one; city and state come together
    from one address. Preferences are those of all records. Every figure is an aggregate that tasks
    reduce before the shuffle, so a cluster of very many records isn't gathered anywhere.
    """
    clusters = clusters.select("customer_id", "cluster_id")
    people = customers.join(clusters, "customer_id").groupBy("cluster_id").agg(
        F.count("*").alias("records"),
        _first_filled("first_name", F.trim("first_name")),
        _first_filled("last_name", F.trim("last_name")),
        _first_filled("email", F.lower(F.trim("email"))),
    )
    complete = addresses.where(_filled("customer_city") & _filled("customer_state")).join(clusters, "customer_id")
    home = F.struct(
        "customer_id", title_case(F.trim("customer_city")).alias("city"), F.upper(F.trim("customer_state")).alias("state")
    )
    homes = complete.groupBy("cluster_id").agg(F.min(home).alias("home")).select("cluster_id", "home.city", "home.state")
    likes = profiles.select("customer_id", F.explode("tags").alias("tag")).join(clusters, "customer_id")
    likes = likes.groupBy("cluster_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    merged = people.join(homes, "cluster_id", "left").join(likes, "cluster_id", "left")
    tags = F.coalesce("tags", F.array().cast("array<string>"))
    return merged.select("cluster_id", "records", "first_name", "last_name", "email", "city", "state", tags.alias("tags"))


def customer_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the customer records that belong to one person into a single record."""
    return merge_records(
        materialize(customer_identity_clusters(spark, tables_dir), "identity-clusters"),
        read_table(spark, tables_dir, "customer_data"),
        read_table(spark, tables_dir, "customer_address"),
        customer_tag_profile(spark, tables_dir),
    )
