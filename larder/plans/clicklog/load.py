"""How many visits are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.numeric import clock_seconds
from larder.plans.clicklog.events import load_events
from larder.plans.clicklog.sessions import split_visits


def peak_open(visits: DataFrame) -> DataFrame:
    """Per day, how many visits are open at some time, the most open at one instant, and when that is first so.

    A visit is open from ``start_ts`` to ``end_ts``, both included. Openings and closings are added up minute
    by minute, so that many tasks share a day; only one row per minute is put in order across the day.
    """
    last_day = F.to_date("end_ts")
    days = visits.select("start_ts", "end_ts", F.explode(F.sequence(F.to_date("start_ts"), last_day)).alias("event_day"))
    opened = F.struct(F.greatest("start_ts", F.col("event_day").cast("timestamp_ntz")).alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("end_ts").alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    # A visit that goes on after midnight doesn't close on this day.
    changes = F.when(F.col("event_day") == last_day, F.array(opened, closed)).otherwise(F.array(opened))
    instants = days.select("event_day", F.inline(changes)).groupBy("event_day", "ts").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    instants = instants.withColumn("minute", F.floor(clock_seconds("ts") / 60))
    in_minute = Window.partitionBy("event_day", "minute").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    # Visits that close at an instant still count at it.
    still_open = F.sum(F.col("opened") - F.col("closed")).over(in_minute) + F.col("closed")
    minutes = instants.withColumn("open", still_open).groupBy("event_day", "minute").agg(
        F.min(F.struct((-F.col("open")).alias("less"), "ts")).alias("peak"),
        F.sum("opened").alias("opened"),
        F.sum(F.col("opened") - F.col("closed")).alias("left_open"),
    )
    earlier = Window.partitionBy("event_day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("before", F.coalesce(F.sum("left_open").over(earlier), F.lit(0)))
    peak = F.min(F.struct((F.col("peak.less") - F.col("before")).alias("less"), F.col("peak.ts").alias("ts")))
    return minutes.groupBy("event_day").agg(F.sum("opened").alias("visits"), peak.alias("peak")).select(
        "event_day", "visits", (-F.col("peak.less")).alias("peak_visits"), F.col("peak.ts").alias("peak_ts")
    )


def peak_open_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the largest number of visits open at the same time, and when, to size the web servers."""
    return peak_open(split_visits(load_events(spark, tables_dir)))
