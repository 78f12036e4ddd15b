"""The click log as a stream: exactly-once event store, hourly counts and the daily report.

Log files arrive in a folder and are read with Structured Streaming. Each micro-batch is handed
to :class:`ClickLogState`, which keeps every piece of state as an append-only table under one
root folder:

``events/``          distinct events, partitioned by ``readable`` and ``event_day``. The unreadable ones have
                     NULL fields; the daily report counts their sessions too. ``counted`` marks one row
                     of an event that came both readable and unreadable
``quarantine/``      raw rows whose payload cannot be read, with the reason
``session_figures/`` per-batch, additive per-session figures (first/last time, searches, views)
``day_recipes/``     per-batch counts of events per day and recipe id
``hourly/``          per-batch counts of events per clock hour and event kind
``cart_steps/``      per-batch counts of cart additions and checkouts per session and time

New events are found by grouping the batch with the stored events of the days it touches,
so a replayed batch, a repeated delivery hours later and a row three days late are all handled
the same way and nothing is dropped for lateness. Other days' events are neither listed nor read.
The rows are dealt by day and a slot of the session's hour, which serves the grouping and the write by day: a
batch is shuffled once, and a session's events of an hour stay together for the figures. The number of slots
and tasks follows the number of rows, so that a larger batch means more tasks and not larger ones.
The additive tables are partitioned by batch. A batch's part is written from the rows that the batch
added to the stores, and appears whole or not at all, so a batch that is re-run after a failure never
counts twice. Readers combine the parts with min/max/sum; the figures are small next to the events
(one row per session or hour per batch).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numeric import hour_start
from larder.plans.clicklog.events import EVENT_COLUMNS, EVENT_KEY, invalid_payloads, parse_events
from larder.plans.clicklog.sessions import day_recipe_figures, report_from_figures, session_figures
from larder.session import session_like
from larder.sources.store import (
    current_snapshot_path,
    is_folder,
    materialize,
    new_run_dir,
    path_exists,
    write_once,
    write_snapshot,
)
from larder.sources.tables import SCHEMAS, read_table, table_path
from larder.streaming.carts import cart_steps, open_carts

_SCHEMAS = {
    "events": "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_type string, "
    "recipe_id string, counted boolean, batch_id bigint, readable boolean, event_day date",
    "quarantine": "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string, "
    "reason string, batch_id bigint",
    "session_figures": "session_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, searches bigint, "
    "views bigint, batch_id bigint",
    "day_recipes": "event_day date, recipe_id string, n bigint, batch_id bigint",
    "hourly": "window_start timestamp_ntz, event_type string, events bigint, batch_id bigint",
    "cart_steps": "session_id string, recipe_id string, event_timestamp timestamp_ntz, checkout boolean, n bigint, batch_id bigint",
}


def read_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw click log as a stream, with its declared schema.

    ``source`` is a folder that log files arrive in; a single Parquet file is also accepted.
    """
    reader = spark.readStream.schema(SCHEMAS["website_activity"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, source):
        return reader.parquet(source)
    parent = source.rstrip("/").rsplit("/", 1)[0]
    return reader.option("basePath", parent).option("pathGlobFilter", source.rstrip("/").rsplit("/", 1)[1]).parquet(source + "*")


# A day's events are dealt in slots of about this many rows, and a task takes in about so many rows in all.
# It can then group and sort them in memory.
SLOT_ROWS, TASK_ROWS = 50_000, 150_000


# A task reads about so much of a stored log. Its rows take many times that in memory, where they lie until they are
# shuffled: with Spark's default of 128 MB a task reads millions, and spills most of them.
LOG_SPLIT = "16m"


def _log_session(spark: SparkSession) -> SparkSession:
    """The session that a whole stored log is read in."""
    return session_like(spark, **{"spark.sql.files.maxPartitionBytes": LOG_SPLIT})


def _rows_by_day(rows: DataFrame, day: Column) -> dict[date | None, int]:
    return {r["event_day"]: r["n"] for r in rows.groupBy(day.alias("event_day")).agg(F.count("*").alias("n")).collect()}


class ClickLogState:
    """Append-only state of the click-log jobs under ``root``; see the module documentation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, partitions: list[str] | None = None) -> DataFrame:
        """A state table, or those of its ``partitions`` that exist; no others are listed or read."""
        folders = [self.path(name)] if partitions is None else [f"{self.path(name)}/{p}" for p in partitions]
        found = [folder for folder in folders if path_exists(self.spark, folder)]
        if found:
            return self.spark.read.schema(_SCHEMAS[name]).option("basePath", self.path(name)).parquet(*found)
        return self.spark.createDataFrame([], _SCHEMAS[name])

    def of_batch(self, name: str, batch_id: int) -> DataFrame:
        """What one batch added to an additive table."""
        return self.read(name, [f"batch_id={batch_id}"])

    def of_days(self, days: list[date | None]) -> DataFrame:
        """The stored events of some days."""
        names = [f"event_day={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days]
        return self.read("events", [f"readable={kind}/{name}" for kind in ("true", "false") for name in names])

    def _add(self, name: str, df: DataFrame, batch_id: int) -> None:
        write_once(df, f"{self.path(name)}/batch_id={batch_id}")

    def new_events(self, raw: DataFrame, arrived: dict[date | None, int]) -> DataFrame:
        """The events of raw log rows that aren't stored yet (NULL equals NULL). ``arrived`` counts the rows by day.

        An event stored as unreadable is new once more when it comes readable, but isn't ``counted`` again.
        """
        stored = self.of_days(list(arrived))
        rows_of = Counter(arrived) + Counter(_rows_by_day(stored, F.col("event_day")))
        slots = -(-max(rows_of.values(), default=1) // SLOT_ROWS)
        tasks = max(self.spark.sparkContext.defaultParallelism, -(-rows_of.total() // TASK_ROWS))

        fresh = parse_events(raw).select(*EVENT_KEY, "readable", F.lit(False).alias("stored"))
        rows = fresh.unionByName(stored.select(*EVENT_KEY, "readable", F.lit(True).alias("stored")))
        slot = F.pmod(F.xxhash64("session_id", F.hour("event_timestamp")), F.lit(slots))
        rows = rows.select("*", F.to_date("event_timestamp").alias("event_day"), slot.alias("slot"))
        known = rows.repartition(tasks, "event_day", "slot").groupBy("event_day", "slot", *EVENT_KEY).agg(
            (~F.bool_or("stored")).alias("counted"),
            (F.bool_or("readable") & ~F.bool_or(F.col("readable") & F.col("stored"))).alias("readable"),
        )
        return known.where(F.col("counted") | F.col("readable")).drop("slot")

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw log rows into the state."""
        arrived = _rows_by_day(raw, F.to_date("event_timestamp"))
        fresh = self.new_events(raw, arrived).withColumn("batch_id", F.lit(batch_id))
        fresh.write.mode("append").partitionBy("readable", "event_day").parquet(self.path("events"))
        self._add("quarantine", invalid_payloads(raw), batch_id)

        # The figures come from what is stored of this batch, also if an earlier attempt stored a part.
        added = self.of_days(list(arrived)).where(F.col("batch_id") == batch_id)
        self._add("session_figures", session_figures(added.where("counted")), batch_id)
        self._add("day_recipes", day_recipe_figures(added.where("counted")), batch_id)
        readable = added.where("readable")
        hourly = readable.groupBy(hour_start("event_timestamp").alias("window_start"), "event_type")
        self._add("hourly", hourly.agg(F.count("*").alias("events")), batch_id)
        self._add("cart_steps", cart_steps(readable), batch_id)

    # Views over the state.

    def events(self) -> DataFrame:
        return self.read("events").where("readable").select(*EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.read("quarantine").drop("batch_id")

    def hourly_counts(self) -> DataFrame:
        return self.read("hourly").groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))

    def changed_days(self, batch_id: int) -> DataFrame:
        """``event_day`` of every day whose report a batch may have changed.

        These are the days of its events, and the days on which its sessions start now and started before.
        """
        touched = self.of_batch("session_figures", batch_id).select(F.col("session_id").alias("touched"))
        figures = self.read("session_figures").join(touched, F.col("session_id").eqNullSafe(F.col("touched")), "left_semi")
        before = F.when(F.col("batch_id") != batch_id, F.col("first_ts"))
        starts = figures.groupBy("session_id").agg(
            F.array(F.to_date(F.min("first_ts")), F.to_date(F.min(before))).alias("days")
        )
        days = starts.select(F.explode("days").alias("event_day"))
        return days.union(self.of_batch("day_recipes", batch_id).select("event_day")).distinct()

    def daily_report(self, recipe: DataFrame, days: DataFrame | None = None) -> DataFrame:
        """The daily session report, of all days or of those in ``days``."""
        sessions = self.read("session_figures").groupBy("session_id").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("searches").alias("searches"),
            F.sum("views").alias("views"),
        )
        day_recipes = self.read("day_recipes")
        if days is not None:
            started = days.select(F.col("event_day").alias("start_day"))
            sessions = sessions.join(started, F.to_date("first_ts") == F.col("start_day"), "left_semi")
            day_recipes = day_recipes.join(days, "event_day", "left_semi")
        day_recipes = day_recipes.groupBy("event_day", "recipe_id").agg(F.sum("n").alias("n"))
        return report_from_figures(sessions, day_recipes, recipe)


def start_click_log_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[ClickLogState, int], None] | None = None,
) -> StreamingQuery:
    """Start the streaming job that folds arriving log files into the state at ``state_root``.

    Progress is kept in ``checkpoint``; a restarted query resumes after the last committed batch.
    With ``available_now`` the query processes what has arrived and stops. ``after_batch`` is called with
    the state and the batch id once a batch is folded in, and again if the batch is repeated.
    """
    state = ClickLogState(spark, state_root)

    def fold(df: DataFrame, batch_id: int) -> None:
        state.apply(df, batch_id)
        if after_batch:
            after_batch(state, batch_id)

    writer = (
        read_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _run_stream(spark: SparkSession, tables_dir: str, name: str) -> ClickLogState:
    run = new_run_dir(spark, name)
    source = table_path(tables_dir, "website_activity")
    query = start_click_log_stream(_log_session(spark), source, f"{run}/state", f"{run}/checkpoint")
    query.awaitTermination()
    return ClickLogState(spark, f"{run}/state")


def click_log_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over the click log until it is consumed; return the event table."""
    return _run_stream(spark, tables_dir, "click_log_stream_ingest").events()


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per clock hour and kind, from the streaming job's hourly increments."""
    return _run_stream(spark, tables_dir, "hourly_event_counts").hourly_counts()


def daily_session_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily session report maintained by the streaming job."""
    state = _run_stream(spark, tables_dir, "daily_session_report_stream")
    return state.daily_report(read_table(spark, tables_dir, "recipe"))


def upsert_daily_report(spark: SparkSession, raw_slice: DataFrame, slice_id: int, state_root: str, recipe: DataFrame, report_root: str) -> str:
    """Merge one newly arrived slice of the click log into the stored daily report, keyed by day.

    Days whose figures the slice changes (late rows included) are restated, new days appear,
    and untouched days keep their rows. Re-running a slice adds nothing; a slice whose run failed
    has to be run again before the next one.
    """
    state = ClickLogState(spark, state_root)
    state.apply(raw_slice, slice_id)
    changed = materialize(state.changed_days(slice_id), "changed-days")
    report = state.daily_report(recipe, changed)
    stored = current_snapshot_path(spark, report_root)
    if stored:
        report = report.unionByName(spark.read.parquet(stored).join(changed, "event_day", "left_anti"))
    return write_snapshot(report, report_root)


def _numbered(path: str) -> list[str | int]:
    """Sort key by which file 10 comes after file 9."""
    return [int(part) if i % 2 else part for i, part in enumerate(re.split("([0-9]+)", path))]


def daily_report_upsert(spark: SparkSession, tables_dir: str, files_per_run: int = 256) -> DataFrame:
    """Bring a stored daily report up to date from the click log, as its files arrive.

    The files of the log are taken in their stored order, ``files_per_run`` at a time, and each slice is
    merged as one run would merge it. A slice reads its own files only, and of the stored events those of its
    days, which are few if the files are taken in the order of their numbers.
    """
    run = new_run_dir(spark, "daily_report_upsert")
    files = sorted(read_table(spark, tables_dir, "website_activity").inputFiles(), key=_numbered)
    recipe = read_table(spark, tables_dir, "recipe")
    log, path = _log_session(spark), None
    for number, start in enumerate(range(0, len(files), files_per_run)):
        arrived = log.read.schema(SCHEMAS["website_activity"]).parquet(*files[start : start + files_per_run])
        path = upsert_daily_report(spark, arrived, number, f"{run}/state", recipe, f"{run}/report")
    return spark.read.parquet(path)


def upsert_open_carts(state: ClickLogState, batch_id: int, table_root: str) -> str:
    """Bring the stored table of open carts up to date with a batch that the state has taken in.

    The carts of the batch's sessions are worked out anew and replace their stored rows, so a late
    checkout withdraws what it paid for. Other sessions keep their rows, and repeating a batch changes nothing.
    """
    touched = state.of_batch("cart_steps", batch_id).select("session_id").distinct()
    carts = open_carts(state.read("cart_steps").join(touched, "session_id", "left_semi"))
    stored = current_snapshot_path(state.spark, table_root)
    if stored:
        carts = carts.unionByName(state.spark.read.parquet(stored).join(touched, "session_id", "left_anti"))
    return write_snapshot(carts, table_root)


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes left in the cart without a later checkout, kept current by the streaming job."""
    run = new_run_dir(spark, "abandoned_carts")
    query = start_click_log_stream(
        _log_session(spark),
        table_path(tables_dir, "website_activity"),
        f"{run}/state",
        f"{run}/checkpoint",
        after_batch=lambda state, batch_id: upsert_open_carts(state, batch_id, f"{run}/carts"),
    )
    query.awaitTermination()
    stored = current_snapshot_path(spark, f"{run}/carts")
    # A log without rows gives no batch, and so no stored table.
    return spark.read.parquet(stored) if stored else open_carts(ClickLogState(spark, f"{run}/state").read("cart_steps"))
