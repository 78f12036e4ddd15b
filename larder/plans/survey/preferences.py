"""Reports over the customers' food-preference survey.

The tag table is a small fixed vocabulary and is broadcast after a size check; survey rows are
reduced per customer (top three tags, counts) before they meet other large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import title_case
from larder.operators.joins import join_small
from larder.operators.ranking import top_k_per_group
from larder.plans.places.geocode import dedupe_places, geocode_customers
from larder.plans.recipes.catalog import first_recipe_per_tag, tag_index
from larder.sources.tables import read_table

TOP_TAGS = 3
DISTINCT_RSD = 0.004


def tagged_answers(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Survey rows with a known tag: ``customer_id, tag_id, is_active, tag`` (trimmed text)."""
    vocab = tags.select(F.col("tag_id").cast("bigint").alias("tag_id"), F.trim("tag_property").alias("tag"))
    return join_small(survey.select("customer_id", "tag_id", "is_active"), vocab, "tag_id")


def ranked_tags(survey: DataFrame, tags: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Each customer's first ``k`` tag texts in code-point order (NULL last, repeats kept)."""
    return top_k_per_group(tagged_answers(survey, tags), ["customer_id"], [("tag", True)], k, "rank")


def active_preference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of active survey rows per customer (repeats and unknown tags included)."""
    survey = read_table(spark, tables_dir, "customer_survey")
    return survey.where(F.col("is_active")).groupBy("customer_id").agg(F.count("*").alias("food_pref_count"))


def customer_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each surveyed customer's first three tags in alphabetical order, one row per rank."""
    ranked = ranked_tags(read_table(spark, tables_dir, "customer_survey"), read_table(spark, tables_dir, "recipe_tags"))
    return ranked.select("customer_id", F.col("rank").cast("int").alias("rank"), "tag")


def recommendations(points: DataFrame, survey: DataFrame, tags: DataFrame, recipe: DataFrame) -> DataFrame:
    """Customers in a known place with their first three tags and a recipe for the first one.

    Every matched (address, place) pair of a customer repeats their survey answers, so a
    customer matched twice sees each tag twice. Rather than joining survey rows to every pair,
    the customer's sorted top three are expanded by the number of pairs and cut to three again,
    which gives the same list. Customer fields come with the matched pairs (one customer_data
    row per customer), so the customer table is read once.
    """
    pairs = points.groupBy("customer_id").agg(
        F.count("*").alias("__pairs"),
        F.min("first_name").alias("first_name"),
        F.min("last_name").alias("last_name"),
        F.min("email").alias("email"),
    )
    ranked = ranked_tags(survey, tags)
    top = ranked.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("rank", "tag"))).alias("__ranked"))
    top = top.join(pairs, "customer_id")
    reps = F.least(F.col("__pairs"), F.lit(TOP_TAGS)).cast("int")
    expanded = F.slice(
        F.flatten(F.transform("__ranked", lambda r: F.array_repeat(r["tag"], reps))), 1, TOP_TAGS
    )
    prefs = top.select("customer_id", "first_name", "last_name", "email", expanded.alias("__tags")).select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        *[F.get("__tags", i).alias(f"preference{i + 1}") for i in range(TOP_TAGS)],
    )
    firsts = first_recipe_per_tag(tag_index(recipe)).select(
        F.col("tag").alias("preference1"), title_case(F.trim("__first")).alias("suggested_recipe")
    )
    out = join_small(prefs, firsts, "preference1", "left")
    return out.select(
        "customer_id", "first_name", "last_name", "email", "preference1", "preference2", "preference3", "suggested_recipe"
    )


def recommendation_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = read_table(spark, tables_dir, "customer_data")
    places = dedupe_places(read_table(spark, tables_dir, "us_cities"))
    points = geocode_customers(customers, read_table(spark, tables_dir, "customer_address"), places)
    return recommendations(
        points,
        read_table(spark, tables_dir, "customer_survey"),
        read_table(spark, tables_dir, "recipe_tags"),
        read_table(spark, tables_dir, "recipe"),
    )


def recipe_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail campaign list: three preferences and a suggested recipe per eligible customer, by e-mail."""
    return recommendation_frame(spark, tables_dir).orderBy(F.col("email").asc_nulls_last())


def customer_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current (active) preferences as a sorted list of distinct tag texts."""
    answers = tagged_answers(read_table(spark, tables_dir, "customer_survey"), read_table(spark, tables_dir, "recipe_tags"))
    active = answers.where(F.col("is_active") & F.col("tag").isNotNull())
    prof = active.groupBy("customer_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    return prof.select("customer_id", "tags", F.size("tags").cast("int").alias("n_tags"))


def tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every known tag: customers who chose it, who still hold it, and recipes carrying it."""
    tags = read_table(spark, tables_dir, "recipe_tags")
    survey = read_table(spark, tables_dir, "customer_survey")
    chosen = survey.groupBy("tag_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("is_active"), F.col("customer_id"))).alias("active_customers"),
    )
    recipes = tag_index(read_table(spark, tables_dir, "recipe")).groupBy("tag").agg(
        F.count_distinct("recipe_id").alias("recipes")
    )
    base = tags.select("tag_id", F.trim("tag_property").alias("tag"))
    out = base.join(chosen, base.tag_id.cast("bigint") == chosen.tag_id, "left").drop(chosen.tag_id)
    out = out.join(recipes, "tag", "left")
    return out.select(
        "tag_id",
        "tag",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("recipes", F.lit(0)).cast("bigint").alias("recipes"),
    )


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who chose both tags of each pair of known tags.

    Only pairs that occur are counted: each tag of a customer is paired with that customer's later tags,
    and equal pairs are summed before the shuffle.
    """
    tags = read_table(spark, tables_dir, "recipe_tags").select(F.col("tag_id").cast("bigint").alias("tag_id")).distinct()
    survey = read_table(spark, tables_dir, "customer_survey").select("customer_id", "tag_id")
    known = join_small(survey, tags, "tag_id", "left_semi")
    chosen = known.groupBy("customer_id").agg(F.array_sort(F.collect_set("tag_id")).alias("__tags"))
    first = chosen.select("__tags", F.posexplode("__tags").alias("__at", "tag_a"))
    later = F.slice("__tags", F.col("__at") + 2, F.size("__tags"))
    pairs = first.select("tag_a", F.explode(later).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("customers"))


def survey_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row summarising problems in the survey answers."""
    survey = read_table(spark, tables_dir, "customer_survey")
    customers = read_table(spark, tables_dir, "customer_data").select("customer_id")
    tags = read_table(spark, tables_dir, "recipe_tags").select(F.col("tag_id").cast("bigint").alias("tag_id"))
    exact = survey.groupBy("customer_id", "tag_id", "is_active").agg(F.count("*").alias("n"))
    pairs = exact.groupBy("customer_id", "tag_id").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("is_active").isNull(), F.col("n"))).alias("null_active")
    )
    pairs = join_small(pairs, tags.withColumn("__known_tag", F.lit(True)), "tag_id", "left")
    pairs = pairs.join(customers.withColumn("__known_customer", F.lit(True)), "customer_id", "left")
    per_pair = pairs.agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_pairs"),
        F.sum(F.when(F.col("__known_tag").isNull(), F.col("n"))).alias("unknown_tag_rows"),
        F.sum(F.when(F.col("__known_customer").isNull(), F.col("n"))).alias("unknown_customer_rows"),
        F.sum("null_active").alias("null_active_rows"),
    )
    per_row = exact.agg(F.count("*").alias("distinct_rows"))
    without = customers.join(survey.select("customer_id"), "customer_id", "left_anti").agg(
        F.count("*").alias("customers_without_answers")
    )
    metrics = (
        per_pair.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("bigint").alias("v")) for c in per_pair.columns])))
        .unionByName(per_row.select(F.explode(F.array(F.struct(F.lit("distinct_rows").alias("k"), F.col("distinct_rows").cast("bigint").alias("v"))))))
        .unionByName(without.select(F.explode(F.array(F.struct(F.lit("customers_without_answers").alias("k"), F.col("customers_without_answers").cast("bigint").alias("v"))))))
        .select("col.k", "col.v")
    )

    def m(name: str):
        return F.coalesce(F.max(F.when(F.col("k") == name, F.col("v"))), F.lit(0))

    return metrics.agg(
        m("rows").alias("rows"),
        (m("rows") - m("distinct_rows")).alias("repeated_rows"),
        (m("rows") - m("distinct_pairs")).alias("repeated_tags"),
        m("unknown_tag_rows").alias("unknown_tag_rows"),
        m("unknown_customer_rows").alias("unknown_customer_rows"),
        m("null_active_rows").alias("null_active_rows"),
        m("customers_without_answers").alias("customers_without_answers"),
    )


def approx_distinct_customers_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per surveyed tag id (HyperLogLog++)."""
    survey = read_table(spark, tables_dir, "customer_survey")
    return survey.groupBy("tag_id").agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"))
