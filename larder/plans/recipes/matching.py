"""Matching recipes with the food preferences of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.coverage import greedy_cover
from larder.operators.joins import join_large, join_small
from larder.operators.overlap import largest_overlap
from larder.plans.recipes.catalog import clean_catalog, tag_index
from larder.plans.survey.preferences import customer_tag_profile
from larder.sources.store import materialize
from larder.sources.tables import read_table


def best_recipes(profiles: DataFrame, index: DataFrame) -> DataFrame:
    """The recipe sharing the most tags with each customer, from ``customer_id, tags`` and ``recipe_id, tag``.

    The search runs once per distinct set of tags, over the distinct sets that recipes have of these tags.
    """
    profiles = materialize(profiles.select("customer_id", "tags"), "profiles")
    sets = materialize(profiles.groupBy("tags").agg(F.min("customer_id").alias("set_id")), "tag-sets")
    wanted = sets.select(F.explode("tags").alias("tag")).distinct().withColumn("wanted", F.lit(True))
    tagged = join_small(index.select("recipe_id", "tag").distinct(), wanted, "tag", "left")
    recipes = tagged.groupBy("recipe_id").agg(
        F.count("*").cast("int").alias("recipe_tags"), F.array_sort(F.collect_list(F.when(F.col("wanted"), F.col("tag")))).alias("items")
    )
    indexed = recipes.groupBy("items").agg(F.min(F.struct("recipe_id", "recipe_tags")).alias("target"))
    best = largest_overlap(sets.select("set_id", F.col("tags").alias("items")), indexed)
    found = join_large(join_large(profiles, sets, "tags"), best, "set_id")
    return found.select("customer_id", "target.recipe_id", F.col("overlap").cast("int").alias("overlap"), "target.recipe_tags")


def best_recipe_by_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer, the recipe sharing the most tags with their current preferences.

    Ties go to the smallest recipe id; customers who share no tag with any recipe are left out.
    """
    return best_recipes(customer_tag_profile(spark, tables_dir), tag_index(read_table(spark, tables_dir, "recipe")))


def weekly_menu(spark: SparkSession, tables_dir: str, recipes: int = 10) -> DataFrame:
    """Ten recipes for the next menu, each suiting the most customers whom no earlier one suits.

    A recipe suits a customer if they share a tag. Recipes with the same tags suit the same customers, so
    only the smallest id of each set of tags is considered. Ties go to the smallest id.
    """
    groups = customer_tag_profile(spark, tables_dir).groupBy(F.col("tags").alias("features")).agg(F.count("*").alias("weight"))
    catalog = read_table(spark, tables_dir, "recipe")
    tagged = tag_index(catalog).groupBy("recipe_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    alike = tagged.groupBy("tags").agg(F.min("recipe_id").alias("candidate"))
    chosen = greedy_cover(materialize(groups, "tag-sets"), alike.select("candidate", F.explode("tags").alias("feature")), recipes)
    rows = spark.createDataFrame(
        [(i + 1, *row) for i, row in enumerate(chosen)], "menu_no int, recipe_id string, new_customers long, unserved_after long"
    )
    names = join_small(catalog, rows.select("recipe_id"), "recipe_id", "left_semi")
    named = rows.join(clean_catalog(names).select("recipe_id", "name"), "recipe_id", "left")
    return named.select("menu_no", "recipe_id", "name", "new_customers", "unserved_after")
