"""What visitors do next: moves from recipe to recipe, and searches that lead to a recipe view.

Both reports need the row that follows each row within its session. Sessions are cut into hours, so
that many tasks share one very long session; only the first row of each hour is put in order across
the whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numeric import hour_start
from larder.functions.payload import parse_payload, payload_columns
from larder.operators.partitions import spread_if_narrow
from larder.operators.ranking import top_k_per_group
from larder.plans.clicklog.events import load_events
from larder.sources.store import materialize
from larder.sources.tables import read_table


def with_next(rows: DataFrame, order: list[str], value: str) -> DataFrame:
    """Add ``next``: the ``value`` of the following row of the session, NULL for the last one.

    ``order`` starts with ``event_timestamp`` and leaves no ties; ``value`` is never NULL.
    """
    rows = rows.withColumn("hour", hour_start("event_timestamp"))
    in_hour = Window.partitionBy("session_id", "hour").orderBy(*order)
    firsts = rows.groupBy("session_id", "hour").agg(
        F.min(F.struct(*order, F.col(value).alias("first_value"))).alias("first")
    )
    by_hour = Window.partitionBy("session_id").orderBy("hour")
    later = firsts.select("session_id", "hour", F.lead("first.first_value").over(by_hour).alias("later"))
    found = rows.withColumn("next", F.lead(value).over(in_hour)).join(later, ["session_id", "hour"])
    return found.withColumn("next", F.coalesce("next", "later")).drop("hour", "later")


def next_recipe_moves(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each recipe, the ``k`` recipes most often viewed directly after it, for links on its page.

    ``share`` is a move's part of all moves away from the recipe. Viewing the same recipe again is no move.
    """
    views = load_events(spark, tables_dir).where(
        (F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull()
    )
    views = materialize(views.select("session_id", "event_timestamp", "event_id", "recipe_id"), "recipe-views")
    steps = with_next(views, ["event_timestamp", "event_id", "recipe_id"], "recipe_id")
    moves = steps.where(F.col("next") != F.col("recipe_id")).groupBy("recipe_id", F.col("next").alias("next_recipe_id"))
    moves = materialize(moves.agg(F.count("*").alias("moves")), "recipe-moves")
    away = moves.groupBy("recipe_id").agg(F.sum("moves").alias("away"))
    top = top_k_per_group(moves, ["recipe_id"], [("moves", False), ("next_recipe_id", True)], k)
    return top.join(away, "recipe_id").select(
        "recipe_id",
        F.col("rank").cast("int").alias("rank"),
        "next_recipe_id",
        "moves",
        (F.col("moves") / F.col("away")).alias("share"),
    )


def searches_and_views(raw: DataFrame) -> DataFrame:
    """Distinct searches, with their tidied term, and recipe views of the raw click log."""
    ids = ["event_id", "session_id", "event_timestamp"]
    parsed = spread_if_narrow(raw, 0.5).select(*ids, parse_payload("event_details", "query").alias("payload"))
    event_type, _, readable = payload_columns(F.col("payload"))
    query = F.get("payload", F.lit(0))["query"]
    text = F.when(F.schema_of_variant(query) == F.lit("STRING"), query.cast("string"))
    term = F.nullif(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), F.lit(""))
    # As for the event table, readability is aggregated, so that no filter parses the payloads twice.
    keyed = parsed.select(*ids, event_type, readable, term.alias("term")).groupBy(*ids, "event_type", "term")
    return keyed.agg(F.max("readable").alias("readable")).where(
        F.col("readable") & F.col("event_type").isin("search", "view_recipe")
    )


def search_term_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term: searches, sessions, and searches that led to a recipe view.

    A view belongs to the latest search before it. A search therefore led to a view exactly if one
    happened at the session's next moment with a search or a view.
    """
    steps = materialize(searches_and_views(read_table(spark, tables_dir, "website_activity")), "searches")
    is_search = F.col("event_type") == "search"
    moments = steps.where(F.col("session_id").isNotNull()).groupBy("session_id", "event_timestamp").agg(
        F.max(is_search).alias("searched"), F.max(~is_search).alias("viewed")
    )
    outcome = with_next(moments, ["event_timestamp"], "viewed").where("searched")
    searches = steps.where(is_search & F.col("term").isNotNull()).select("session_id", "event_timestamp", "term")
    joined = searches.join(
        outcome.select("session_id", "event_timestamp", F.col("next").alias("led")), ["session_id", "event_timestamp"], "left"
    )
    return joined.groupBy("term").agg(
        F.count("*").alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if("led").alias("led_to_view"),
    )
