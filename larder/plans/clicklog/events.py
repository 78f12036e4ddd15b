"""From raw click-log rows to typed, deduplicated events.

A delivery may repeat, sometimes with the payload spelt differently (other key order or
spacing), so events are deduplicated on the parsed fields, not the raw text. The
deduplication key includes ``event_id``, which spreads any single session, however large,
over every shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.payload import parse_payload, payload_columns, unreadable_reason
from larder.operators.partitions import gathered_for_write, spread_if_narrow
from larder.sources.store import new_run_dir, write_snapshot
from larder.sources.tables import read_table

EVENT_KEY = ["event_id", "session_id", "event_timestamp", "event_type", "recipe_id"]
EVENT_COLUMNS = ["event_id", "session_id", "event_timestamp", "event_day", "event_type", "recipe_id"]


def parse_events(raw: DataFrame) -> DataFrame:
    """Raw rows with the payload parsed once: adds ``event_type, recipe_id, readable``."""
    cols = ["event_id", "session_id", "event_timestamp", "event_details"]
    parsed = spread_if_narrow(raw, 0.5).select(
        *cols, parse_payload("event_details").alias("__j")
    )
    return parsed.select(*cols, *payload_columns(F.col("__j")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Distinct readable events with their day: the event table of the click log."""
    # Readability is aggregated with the deduplication rather than filtered before it: a filter
    # on parsed fields would be pushed down to the scan and parse every payload a second time.
    keyed = parse_events(raw).groupBy(*EVENT_KEY).agg(F.max("readable").alias("__readable"))
    return keyed.where("__readable").withColumn("event_day", F.to_date("event_timestamp")).select(*EVENT_COLUMNS)


def all_events(raw: DataFrame) -> DataFrame:
    """Distinct events of every row, unreadable payloads included with NULL fields.

    A payload that is not a JSON object gives NULL for both fields; a JSON object without a
    string ``event`` keeps whatever text its fields hold.
    """
    return parse_events(raw).select(*EVENT_KEY).distinct()


def invalid_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows (repeats kept) whose payload cannot be read, with the reason."""
    return parse_events(raw).where(~F.col("readable")).select(
        "event_id", "session_id", "event_timestamp", "event_details", unreadable_reason("event_details").alias("reason")
    )


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_events(read_table(spark, tables_dir, "website_activity"))


def write_event_table(spark: SparkSession, tables_dir: str, table_root: str, quarantine_root: str) -> str:
    """Ingest job: publish the event table partitioned by day, and the unreadable rows beside it.

    Each run publishes a new snapshot, so a re-run on the same input leaves the same current
    table instead of appending a second copy.
    """
    raw = read_table(spark, tables_dir, "website_activity")
    events = gathered_for_write(clean_events(raw), "event_day")
    path = write_snapshot(events, table_root, partition_by=["event_day"])
    write_snapshot(invalid_payloads(raw), quarantine_root)
    return path


def click_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job into a fresh folder and return the stored event table."""
    run = new_run_dir(spark, "click_log_ingest")
    path = write_event_table(spark, tables_dir, f"{run}/events", f"{run}/quarantine")
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


def invalid_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of click-log rows whose payload cannot be read, with the reason."""
    return invalid_payloads(read_table(spark, tables_dir, "website_activity"))


def distinct_event_payloads(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Probe of the click log: the first ``limit`` distinct raw payloads in code-point order."""
    raw = read_table(spark, tables_dir, "website_activity")
    return raw.select("event_details").distinct().orderBy(F.col("event_details").asc_nulls_last()).limit(limit)


def payload_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw payload text with its row count."""
    raw = read_table(spark, tables_dir, "website_activity")
    return raw.groupBy("event_details").agg(F.count("*").alias("rows"))


def duplicate_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once: raw copies, payload spellings, distinct parsed events."""
    raw = read_table(spark, tables_dir, "website_activity")
    copies = (
        raw.groupBy("event_id")
        .agg(F.count("*").alias("copies"), F.count_distinct(F.struct("event_details")).alias("payloads"))
        .where(F.col("copies") >= 2)
    )
    parsed = (
        clean_events(raw)
        .join(copies.select("event_id"), "event_id", "left_semi")
        .groupBy("event_id")
        .agg(F.count("*").alias("parsed"))
    )
    return copies.join(parsed, "event_id", "left").select(
        "event_id", "copies", "payloads", F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed")
    )
