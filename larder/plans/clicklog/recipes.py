"""Recipe-view reports over the event table.

View counts are aggregated before they meet the recipe catalogue, so the handful of very
popular recipes is reduced to one row per day (or per session) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numeric import clock_seconds
from larder.operators.graph import cooccurrence_pagerank
from larder.operators.joins import join_small
from larder.operators.ranking import first_per_group, top_k_per_group
from larder.plans.clicklog.events import load_events
from larder.plans.recipes.catalog import tag_index
from larder.sources.store import materialize
from larder.sources.tables import read_table

ROLLING_DAYS = 7
# Relative standard error for approximate distinct counts; 0.4% keeps results within 2% in practice.
DISTINCT_RSD = 0.004
# Viewed recipes, each with the list of its tags, that one task takes when it collects the tags of sessions.
PAIRS_PER_TASK = 500_000


def _views(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull())


def daily_view_counts(events: DataFrame) -> DataFrame:
    return _views(events).groupBy("event_day", "recipe_id").agg(
        F.count("*").alias("views"), F.count_distinct("session_id").alias("sessions")
    )


def daily_top_recipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the recipe id carried by the most events of any kind, with its count."""
    ev = load_events(spark, tables_dir).where(F.col("recipe_id").isNotNull())
    counts = ev.groupBy("event_day", "recipe_id").agg(F.count("*").alias("total_views"))
    return first_per_group(counts, ["event_day"], [("total_views", False), ("recipe_id", True)]).select(
        "event_day", "recipe_id", "total_views"
    )


def daily_recipe_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe views and viewing sessions per day and recipe, with the recipe's name where known."""
    counts = daily_view_counts(load_events(spark, tables_dir))
    names = read_table(spark, tables_dir, "recipe").select("recipe_id", "recipe_name").dropDuplicates(["recipe_id"])
    return join_small(counts, names, "recipe_id", "left").select("event_day", "recipe_id", "views", "sessions", "recipe_name")


def top_recipes_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed recipes of each day, ranked (ties to the smaller id)."""
    counts = daily_view_counts(load_events(spark, tables_dir)).select("event_day", "recipe_id", "views")
    ranked = top_k_per_group(counts, ["event_day"], [("views", False), ("recipe_id", True)], k)
    return ranked.select("event_day", F.col("rank").cast("int").alias("rank"), "recipe_id", "views")


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of events and distinct sessions by event kind (case-sensitive)."""
    ev = load_events(spark, tables_dir)
    return ev.groupBy("event_day", "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("session_id").alias("sessions")
    )


def sessions_per_tag(viewed: DataFrame, tags: DataFrame, parts: int) -> DataFrame:
    """Distinct sessions with a view of a recipe that carries the tag. ``tags`` has one row per recipe.

    Recipes bring their tags as a list, and the rows are dealt by session before the lists are opened. Each
    session then meets its tags in one task, which holds every pair of the two once and counts them by tag.
    """
    seen = join_small(viewed.where(F.col("session_id").isNotNull()), tags, "recipe_id").select("session_id", "tags")
    pairs = seen.repartition(parts, "session_id").select("session_id", F.explode("tags").alias("tag")).distinct()
    return pairs.groupBy("tag").agg(F.count("*").alias("sessions"))


def recipe_popularity_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct recipes and distinct sessions attributed to each recipe tag."""
    per_pair = _views(load_events(spark, tables_dir)).groupBy("recipe_id", "session_id").agg(F.count("*").alias("n"))
    per_pair = materialize(per_pair, "recipe-sessions")
    index = tag_index(read_table(spark, tables_dir, "recipe"))
    tags = materialize(index.groupBy("recipe_id").agg(F.collect_set("tag").alias("tags")), "recipe-tags")
    per_recipe = per_pair.groupBy("recipe_id").agg(F.sum("n").alias("n"))
    views = join_small(per_recipe, tags, "recipe_id").select("n", F.explode("tags").alias("tag"))
    views = views.groupBy("tag").agg(F.sum("n").alias("views"), F.count("*").alias("recipes"))
    sessions = sessions_per_tag(per_pair, tags, -(-per_pair.count() // PAIRS_PER_TASK) or 1)
    return views.join(sessions, "tag", "left").select("tag", "views", "recipes", F.coalesce("sessions", F.lit(0)).alias("sessions"))


def rolling_7day_recipe_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and recipe with views that day: views over the seven days ending that day."""
    daily = daily_view_counts(load_events(spark, tables_dir)).select("event_day", "recipe_id", "views")
    w = Window.partitionBy("recipe_id").orderBy(F.unix_date("event_day")).rangeBetween(-(ROLLING_DAYS - 1), 0)
    return daily.select("event_day", "recipe_id", F.sum("views").over(w).alias("views_7d"))


def unknown_recipe_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipe ids in the click log that are not in the catalogue, with counts and first/last time."""
    ev = load_events(spark, tables_dir).where(F.col("recipe_id").isNotNull())
    per_id = ev.groupBy("recipe_id").agg(
        F.count("*").alias("events"), F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts")
    )
    known = read_table(spark, tables_dir, "recipe").select("recipe_id").distinct()
    return per_id.join(known, "recipe_id", "left_anti")


def approx_daily_distinct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sessions active each day (HyperLogLog++, mergeable across tasks)."""
    ev = load_events(spark, tables_dir)
    return ev.groupBy("event_day").agg(F.approx_count_distinct("session_id", DISTINCT_RSD).alias("sessions"))


def approx_top_recipes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most viewed recipes over the whole log.

    Counts per recipe are combined on the map side, so the shuffle carries one row per recipe
    per task, and the top ``k`` are taken per partition before one final merge. The counts
    are exact, which is within any stated error bound.
    """
    views = _views(load_events(spark, tables_dir)).groupBy("recipe_id").agg(F.count("*").alias("views"))
    return views.orderBy(F.col("views").desc(), F.col("recipe_id").asc()).limit(k)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events arrive, per event day, with arrival order taken as ascending event id.

    Lateness is the largest event time among earlier-arriving events minus the event's own
    time. The running maximum is computed without a global sort: event ids are cut into ranges of
    about equal row counts, each range computes its own running maximum, and a short window over
    one summary row per range supplies the maximum of all earlier ranges.
    """
    raw = read_table(spark, tables_dir, "website_activity")
    ev = raw.groupBy("event_id").agg(F.min("event_timestamp").alias("ts"))
    # Spark samples the ids to cut the ranges, one for each shuffle partition, so their number is set with it.
    ev = materialize(ev.repartitionByRange("event_id").withColumn("bucket", F.spark_partition_id()), "event-ranges")
    in_bucket = Window.partitionBy("bucket").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("prior_in_bucket", F.max("ts").over(in_bucket))
    per_bucket = ev.groupBy("bucket").agg(F.max("ts").alias("bucket_max"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("prior_buckets", F.max("bucket_max").over(earlier))
    ev = join_small(ev, per_bucket.select("bucket", "prior_buckets"), "bucket")
    prior = F.greatest("prior_in_bucket", "prior_buckets")
    late = F.coalesce(F.greatest((clock_seconds(prior) - clock_seconds("ts")).cast("bigint"), F.lit(0)), F.lit(0))
    ev = ev.withColumn("lateness", late)
    return ev.groupBy(F.to_date("ts").alias("event_day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("lateness") > 3600).alias("late_1h"),
        F.count_if(F.col("lateness") > 86400).alias("late_1d"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def recipe_coview_pagerank(spark: SparkSession, tables_dir: str, rounds: int = 30) -> DataFrame:
    """Recipes ranked by PageRank in the graph of recipes viewed in the same session."""
    views = _views(load_events(spark, tables_dir)).where(F.col("session_id").isNotNull())
    return cooccurrence_pagerank(views.select("session_id", "recipe_id"), "session_id", "recipe_id", rounds)
