"""Customers with alike food preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import join_large, join_small
from larder.operators.overlap import most_similar
from larder.operators.ranking import top_k_per_group
from larder.sources.store import materialize
from larder.sources.tables import read_table


def alike_customers(chosen: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar other customers of each, from distinct rows of ``customer_id, tag_id``.

    Many customers share the same set of tags, so the search runs once per distinct set. It looks for one
    member more than needed, because a customer finds itself too.
    """
    customers = chosen.groupBy("customer_id").agg(F.array_sort(F.collect_list("tag_id")).alias("items"))
    customers = materialize(customers, "preference-sets")
    sets = customers.groupBy("items").agg(F.min("customer_id").alias("set_id"))
    of_set = join_large(customers, sets, "items").select("customer_id", "set_id", "items")
    members = top_k_per_group(of_set, ["set_id"], [("customer_id", True)], k + 1)
    members = members.groupBy("set_id").agg(F.first("items").alias("items"), F.array_sort(F.collect_list("customer_id")).alias("members"))
    nearest = most_similar(members, k + 1)
    others = F.slice(F.filter("nearest", lambda x: x.member != F.col("customer_id")), 1, k)
    ranked = join_large(of_set, nearest, "set_id").select("customer_id", F.posexplode(others).alias("place", "other"))
    return ranked.select(
        "customer_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("other.member").alias("other_id"), "other.similarity"
    )


def similar_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer, the five others whose current preference sets are most alike.

    Similarity is the Jaccard index of the sets of active, known tags. Only customers sharing a tag are
    listed, and ties go to the smaller id.
    """
    tags = read_table(spark, tables_dir, "recipe_tags").select(F.col("tag_id").cast("bigint").alias("tag_id")).distinct()
    survey = read_table(spark, tables_dir, "customer_survey").where("is_active and customer_id is not null")
    chosen = join_small(survey.select("customer_id", "tag_id"), tags, "tag_id", "left_semi").distinct()
    return alike_customers(chosen, 5)
