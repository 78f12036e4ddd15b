"""Parsing recipe tag lists and tidying the recipe catalogue.

``tag_list`` is JSON text typed in many styles (pretty-printed, compact, padded tags inside the
quotes, occasionally cut short). It is parsed once with Spark's variant type; a list is valid
when it is a JSON array of strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.payload import strict_json
from larder.functions.text import title_case
from larder.sources.store import new_run_dir, write_snapshot
from larder.sources.tables import read_table

_VALID_LIST_SCHEMAS = ("ARRAY<STRING>", "ARRAY<VOID>")


def tag_list_valid(col: str = "tag_list") -> Column:
    """True when the text is a JSON array of strings (the empty array included); never NULL."""
    value = strict_json(col)
    strings = F.forall(F.try_variant_get(value, "$", "array<string>"), lambda t: t.isNotNull())
    return F.coalesce(F.schema_of_variant(value).isin(*_VALID_LIST_SCHEMAS) & strings, F.lit(False))


def clean_tags(col: str = "tag_list") -> Column:
    """Tags of a valid list: quotes removed, padding trimmed, empty ones dropped; NULL otherwise."""
    items = F.try_variant_get(F.try_parse_json(col), "$", "array<string>")
    cleaned = F.transform(items, lambda t: F.trim(F.replace(t, F.lit('"'), F.lit(""))))
    kept = F.filter(cleaned, lambda t: t.isNotNull() & (F.length(t) > 0))
    return F.when(tag_list_valid(col), kept)


def tag_index(recipe: DataFrame) -> DataFrame:
    """One row per distinct (recipe_id, tag) with the recipe's raw name."""
    return (
        recipe.select("recipe_id", "recipe_name", F.explode(clean_tags("tag_list")).alias("tag"))
        .select("recipe_id", "tag", "recipe_name")
        .distinct()
    )


def recipe_tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index from recipes to the tags in their JSON tag lists."""
    return tag_index(read_table(spark, tables_dir, "recipe"))


def first_recipe_per_tag(index: DataFrame) -> DataFrame:
    """Per tag: the alphabetically first raw recipe name (NULL names ignored) and the recipe count."""
    return index.groupBy("tag").agg(
        F.min("recipe_name").alias("__first"), F.count_distinct("recipe_id").alias("recipes")
    )


def tag_first_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tag, the one recipe suggested for it, tidied for display, and how many recipes carry it."""
    firsts = first_recipe_per_tag(recipe_tag_index(spark, tables_dir)).where(F.col("__first").isNotNull())
    return firsts.select("tag", title_case(F.trim("__first")).alias("recipe"), "recipes")


def clean_catalog(recipe: DataFrame) -> DataFrame:
    """One row per recipe id whose tag list is NULL or valid, with a tidy name and sorted tags."""
    one = recipe.dropDuplicates(["recipe_id"])
    ok = one.where(F.col("tag_list").isNull() | tag_list_valid())
    tags = F.coalesce(F.array_sort(F.array_distinct(clean_tags())), F.array().cast("array<string>"))
    return ok.select(
        "recipe_id",
        title_case(F.trim("recipe_name")).alias("name"),
        tags.alias("tags"),
        "minutes",
        "n_ingredients",
        "submitted",
    )


def invalid_catalog_rows(recipe: DataFrame) -> DataFrame:
    """Recipes whose tag list is present but not a JSON array of strings."""
    one = recipe.dropDuplicates(["recipe_id"])
    return one.where(F.col("tag_list").isNotNull() & ~tag_list_valid()).select(
        "recipe_id", "recipe_name", "tag_list", F.lit("invalid_tag_list").alias("reason")
    )


def repeated_recipe_rows(recipe: DataFrame) -> DataFrame:
    """Recipe ids stored in more than one row, with the number of rows."""
    return recipe.groupBy("recipe_id").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def write_recipe_catalog(spark: SparkSession, tables_dir: str, run_root: str) -> str:
    """Publish the clean catalogue, the quarantined recipes and the repeated-row report."""
    recipe = read_table(spark, tables_dir, "recipe")
    path = write_snapshot(clean_catalog(recipe), f"{run_root}/catalog")
    write_snapshot(invalid_catalog_rows(recipe), f"{run_root}/quarantine")
    write_snapshot(repeated_recipe_rows(recipe), f"{run_root}/repeated")
    return path


def recipe_catalog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and store the recipe catalogue in a fresh folder; return the stored table."""
    path = write_recipe_catalog(spark, tables_dir, new_run_dir(spark, "recipe_catalog_clean"))
    return spark.read.parquet(path)
