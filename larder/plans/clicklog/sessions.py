"""Per-session summaries and the reports built on them.

Sessions are stored ids, not inferred from gaps. One automated session can hold a large share
of all events, so every per-session figure is an aggregate that Spark combines on the map side
(min, max, counts): each task reduces its slice of that session to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numeric import clock_seconds, hour_start, round_half_away, whole_seconds_between
from larder.operators.joins import join_small
from larder.operators.ranking import first_per_group
from larder.plans.clicklog.events import all_events, load_events
from larder.sources.store import materialize
from larder.sources.tables import read_table

VISIT_GAP_SECONDS = 30 * 60


def session_summary(events: DataFrame) -> DataFrame:
    """Per session_id (NULL is one session): first/last time, counts and searches per view."""
    is_search = F.col("event_type") == "search"
    is_view = F.col("event_type") == "view_recipe"
    agg = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if(is_search).alias("searches"),
        F.count_if(is_view).alias("views"),
    )
    spv = F.when(F.col("views") > 0, round_half_away(F.col("searches") / F.col("views"))).cast("bigint")
    return agg.withColumn("searches_per_view", spv)


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per browser session: first and last event time, event counts, and searches per recipe view."""
    return session_summary(load_events(spark, tables_dir)).select(
        "session_id", "first_ts", "last_ts", "events", "searches", "views", "searches_per_view"
    )


def _stored_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = session_summary(load_events(spark, tables_dir)).where(F.col("session_id").isNotNull())
    return s.withColumn("length_s", whole_seconds_between("first_ts", "last_ts")).withColumn(
        "start_day", F.to_date("first_ts")
    )


def sessions_crossing_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start day: sessions, how many end on a later day, and the longest in seconds."""
    s = _stored_sessions(spark, tables_dir)
    return s.groupBy(F.col("start_day").alias("event_day")).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.to_date("last_ts") > F.col("start_day")).alias("crossing"),
        F.max("length_s").alias("longest_seconds"),
    )


def weekly_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per ISO week (Monday start): count, mean length and mean searches per view."""
    s = _stored_sessions(spark, tables_dir)
    return s.groupBy(F.trunc(F.to_date("first_ts"), "week").alias("week_start")).agg(
        F.count("*").alias("sessions"),
        round_half_away(F.avg("length_s")).cast("bigint").alias("average_session_length"),
        F.avg("searches_per_view").alias("avg_searches_per_view"),
    )


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of session length per start day (rank error < 0.01%)."""
    s = _stored_sessions(spark, tables_dir)
    q = F.percentile_approx("length_s", [0.5, 0.9], 10000)
    return (
        s.groupBy(F.col("start_day").alias("event_day"))
        .agg(F.count("*").alias("sessions"), q.alias("__q"))
        .select("event_day", "sessions", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def recipe_view_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start day: sessions reaching search, recipe view, add to cart and checkout."""
    ev = load_events(spark, tables_dir).where(F.col("session_id").isNotNull())
    per_session = ev.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max(F.col("event_type") == "search").alias("s"),
        F.max(F.col("event_type") == "view_recipe").alias("v"),
        F.max(F.col("event_type") == "add_to_cart").alias("c"),
        F.max(F.col("event_type") == "checkout").alias("k"),
    )
    return per_session.groupBy(F.to_date("first_ts").alias("event_day")).agg(
        F.count("*").alias("sessions"),
        F.count_if("s").alias("with_search"),
        F.count_if("v").alias("with_view"),
        F.count_if("c").alias("with_cart"),
        F.count_if("k").alias("with_checkout"),
    )


def session_recipe_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each session, the recipe ids it viewed in time order (ties by event id, then recipe id)."""
    ev = load_events(spark, tables_dir).where(
        (F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull()
    )
    steps = F.array_sort(F.collect_list(F.struct("event_timestamp", "event_id", "recipe_id")))
    paths = ev.groupBy("session_id").agg(F.transform(steps, lambda s: s["recipe_id"]).alias("path"))
    return paths.select(
        "session_id",
        "path",
        F.size("path").cast("int").alias("views"),
        F.size(F.array_distinct("path")).cast("int").alias("distinct_recipes"),
    )


def split_visits(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Split sessions into visits at gaps longer than ``gap_seconds``.

    Events are cut into (session, hour) chunks so that one very large session is processed by
    many tasks. Inside a chunk a window finds the gaps; one summary row per chunk (first and
    last time, gaps inside) then goes through a window per session, which decides whether the
    chunk's first event opens a visit and how many visits earlier chunks opened. One join
    brings that back to the events, and visits are numbered from it.
    """
    def long_gap(prev, cur):
        return clock_seconds(cur) - clock_seconds(prev) > gap_seconds

    ts = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id", hour_start("event_timestamp").alias("chunk"), "event_timestamp")
        .agg(F.count("*").alias("n"))
    )
    in_chunk = Window.partitionBy("session_id", "chunk").orderBy("event_timestamp")
    ts = ts.withColumn("prev_ts", F.lag("event_timestamp").over(in_chunk))
    ts = ts.withColumn("inner_start", (F.col("prev_ts").isNotNull() & long_gap(F.col("prev_ts"), F.col("event_timestamp"))).cast("int"))

    chunks = ts.groupBy("session_id", "chunk").agg(
        F.min("event_timestamp").alias("c_first"),
        F.max("event_timestamp").alias("c_last"),
        F.sum("inner_start").alias("c_inner"),
    )
    by_chunk = Window.partitionBy("session_id").orderBy("chunk")
    before = F.lag("c_last").over(by_chunk)
    chunks = chunks.withColumn("first_start", (before.isNull() | long_gap(before, F.col("c_first"))).cast("int"))
    chunks = chunks.withColumn(
        "offset",
        F.coalesce(
            F.sum(F.col("first_start") + F.col("c_inner")).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    ts = ts.join(chunks.select("session_id", "chunk", "first_start", "offset"), ["session_id", "chunk"])
    is_start = F.when(F.col("prev_ts").isNull(), F.col("first_start")).otherwise(F.col("inner_start"))
    running = F.sum(is_start).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ts = ts.withColumn("visit_no", (F.col("offset") + running).cast("int"))
    return ts.groupBy("session_id", "visit_no").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.sum("n").alias("events"),
    )


def gap_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each stored session into visits separated by more than thirty minutes of inactivity."""
    return split_visits(load_events(spark, tables_dir))


def session_figures(events: DataFrame) -> DataFrame:
    """Additive per-session figures of a set of distinct events: first/last time, searches, views.

    Figures of disjoint event sets combine with min, max and sum, which is what lets a stream
    keep them as per-batch increments.
    """
    return events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count_if(F.col("event_type") == "search").alias("searches"),
        F.count_if(F.col("event_type") == "view_recipe").alias("views"),
    )


def day_recipe_figures(events: DataFrame) -> DataFrame:
    """Additive counts of events carrying each recipe id, per day."""
    # Counting the non-NULL ids and dropping empty groups afterwards keeps the filter above the
    # aggregate, so this branch and the session branch share one deduplication of the events.
    counts = events.groupBy(F.to_date("event_timestamp").alias("event_day"), "recipe_id").agg(
        F.count("recipe_id").alias("n")
    )
    return counts.where(F.col("n") > 0)


def session_and_recipe_figures(events: DataFrame) -> DataFrame:
    """:func:`session_figures` and :func:`day_recipe_figures` from one pass over the events.

    ``of_session`` tells the two kinds of rows apart. The result is small, so a report can store it and
    read it twice, while the log is scanned, parsed and deduplicated once.
    """
    session, day, recipe = F.col("session_id"), F.col("event_day"), F.col("recipe_id")
    dated = events.withColumn("event_day", F.to_date("event_timestamp")).withColumn("named", recipe)
    return dated.groupingSets([[session], [day, recipe]], session, day, recipe).agg(
        (F.grouping("session_id") == 0).alias("of_session"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count_if(F.col("event_type") == "search").alias("searches"),
        F.count_if(F.col("event_type") == "view_recipe").alias("views"),
        F.count("named").alias("n"),
    )


def report_from_figures(sessions: DataFrame, day_recipes: DataFrame, recipe: DataFrame) -> DataFrame:
    """The daily session report from session figures and per-day recipe counts.

    Sessions join the top recipe of their start day and then every catalogue row with that id;
    a day whose top recipe is not in the catalogue drops out.
    """
    spv = F.when(F.col("views") > 0, round_half_away(F.col("searches") / F.col("views")))
    sessions = sessions.select("session_id", "first_ts", "last_ts", spv.alias("spv"), F.to_date("first_ts").alias("event_day"))
    top = first_per_group(day_recipes, ["event_day"], [("n", False), ("recipe_id", True)])
    day_recipe = top.join(recipe.select("recipe_id", "recipe_name"), "recipe_id").select("event_day", "recipe_name")
    joined = join_small(sessions, day_recipe, "event_day")
    return joined.groupBy("event_day").agg(
        F.count("session_id").alias("total_sessions"),
        round_half_away(F.avg(whole_seconds_between("first_ts", "last_ts"))).cast("bigint").alias("average_session_length"),
        F.avg("spv").alias("avg_search_per_recipe_per_day"),
        F.max("recipe_name").alias("days_top_recipe"),
    )


def daily_report(events: DataFrame, recipe: DataFrame) -> DataFrame:
    """Per start day: sessions, mean length, mean searches per view, and the top recipe's name."""
    return report_from_figures(session_figures(events), day_recipe_figures(events), recipe)


def daily_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: sessions started, mean length, mean searches per view, most viewed recipe. Latest day first."""
    raw = read_table(spark, tables_dir, "website_activity")
    figures = materialize(session_and_recipe_figures(all_events(raw)), "day-figures")
    report = report_from_figures(
        figures.where("of_session"), figures.where(~F.col("of_session") & (F.col("n") > 0)), read_table(spark, tables_dir, "recipe")
    )
    return report.orderBy(F.col("event_day").desc())


def visit_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of visit start: visits (sessions split at 30-minute gaps), mean length, events per visit."""
    visits = split_visits(load_events(spark, tables_dir))
    return visits.groupBy(F.to_date("start_ts").alias("event_day")).agg(
        F.count("*").alias("visits"),
        round_half_away(F.avg(whole_seconds_between("start_ts", "end_ts"))).cast("bigint").alias("average_visit_seconds"),
        F.avg("events").alias("events_per_visit"),
    )
