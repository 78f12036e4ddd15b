"""Word index of the recipe catalogue for the site search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.sources.store import materialize
from larder.sources.tables import read_table


def words(col: str) -> Column:
    """The lower-cased runs of letters and digits of a text, in order; none if it is NULL."""
    runs = F.regexp_extract_all(F.coalesce(F.col(col), F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(runs, lambda word: F.lower(word))


def recipe_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every recipe's name and description, with how telling it is for the recipe.

    The weight is the word's share of the recipe's words times the logarithm of how rare it is among
    recipes, so a word that all recipes have weighs nothing.
    """
    texts = read_table(spark, tables_dir, "recipe").dropDuplicates(["recipe_id"]).select(
        "recipe_id", words("recipe_name").alias("name"), words("description").alias("description")
    )
    marked = F.concat(
        F.transform("name", lambda w: F.struct(w.alias("word"), F.lit(True).alias("named"))),
        F.transform("description", lambda w: F.struct(w.alias("word"), F.lit(False).alias("named"))),
    )
    places = texts.select("recipe_id", (F.size("name") + F.size("description")).alias("length"), F.explode(marked).alias("at"))
    found = places.groupBy("recipe_id", "length", F.col("at.word").alias("word")).agg(
        F.count_if("at.named").alias("in_name"), F.count_if(~F.col("at.named")).alias("in_description")
    )
    found = materialize(found, "recipe-words")
    recipes = found.select("recipe_id").distinct().count()
    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    weight = (F.col("in_name") + F.col("in_description")) / F.col("length") * F.log(F.lit(recipes) / F.col("holders"))
    return join_small(found, holders, "word").select("word", "recipe_id", "in_name", "in_description", weight.alias("weight"))
