"""Recipes that visitors put into the cart together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.clicklog.events import load_events
from larder.sources.store import materialize


def frequent_bundles(carts: DataFrame, one_in: int = 1000, at_least: int = 3) -> DataFrame:
    """Sets of two or more recipes that lie together in one of ``one_in`` carts, and in ``at_least`` carts.

    ``carts`` has one row per cart with its distinct ``recipes``. ``lift`` is above 1 for recipes that meet more
    often than by chance. Recipes too rare for any bundle leave the carts before they are searched.
    """
    total = carts.count()
    needed = max(at_least, -(-total // one_in))
    single = carts.select(F.explode("recipes").alias("recipe")).groupBy("recipe").agg(F.count("*").alias("alone"))
    single = single.where(F.col("alone") >= needed)
    # Half a cart less, so that rounding the share can't raise the number of carts needed.
    growth = FPGrowth(itemsCol="recipes", minSupport=min(1.0, (needed - 0.5) / max(total, 1)))
    found = growth.fit(carts).freqItemsets.where(F.size("items") > 1)
    found = materialize(found.select(F.sort_array("items").alias("recipes"), F.col("freq").alias("carts")), "recipe-sets")
    chance = F.product(F.col("alone") / F.lit(float(max(total, 1))))
    members = found.withColumn("recipe", F.explode("recipes")).join(single, "recipe")
    share = F.col("carts") / F.lit(float(max(total, 1)))
    return members.groupBy("recipes", "carts").agg(chance.alias("chance")).select(
        "recipes", "carts", share.alias("share"), (share / F.col("chance")).alias("lift")
    )


def recipe_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of recipes, of any size, that visitors put into the cart together, to sell them as bundles."""
    added = load_events(spark, tables_dir).where(
        (F.col("event_type") == "add_to_cart") & F.col("session_id").isNotNull() & F.col("recipe_id").isNotNull()
    )
    carts = added.groupBy("session_id").agg(F.collect_set("recipe_id").alias("recipes"))
    return frequent_bundles(materialize(carts.select("recipes"), "carts"))
