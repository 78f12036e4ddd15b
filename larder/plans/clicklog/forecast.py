"""Expected recipe views, for buying ingredients in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.clicklog.events import load_events
from larder.plans.clicklog.recipes import daily_view_counts
from larder.sources.store import materialize

HORIZON_DAYS = 7
WINDOW_DAYS = 28


def forecast_views(daily: DataFrame, start: dt.date) -> DataFrame:
    """Views expected of every known recipe on each of the seven days from ``start``.

    ``daily`` holds ``event_day, recipe_id, views``; only days before ``start`` are used. A recipe's mean
    daily views of the last four weeks are scaled by how busy the shop is on that day of the week.
    A recipe without a view in these weeks is expected to have none.
    """
    known = daily.where(F.col("event_day") < F.lit(start))
    recent = F.when(F.col("event_day") >= F.lit(start - dt.timedelta(days=WINDOW_DAYS)), F.col("views"))
    first_day = known.agg(F.min("event_day")).first()[0] or start
    days = min(WINDOW_DAYS, max(1, (start - first_day).days))
    level = known.groupBy("recipe_id").agg((F.coalesce(F.sum(recent), F.lit(0)) / days).alias("level"))

    weekdays = known.groupBy(F.weekday("event_day").alias("weekday")).agg(F.sum(recent).alias("views")).collect()
    busy = {r["weekday"]: r["views"] or 0 for r in weekdays}
    total = sum(busy.values())
    # Less than four whole weeks don't hold every day of the week equally often.
    shares = {d: 7 * busy.get(d, 0) / total if total and days == WINDOW_DAYS else 1.0 for d in range(7)}
    ahead = [start + dt.timedelta(days=i) for i in range(HORIZON_DAYS)]
    calendar = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(float(shares[d.weekday()])).alias("share")) for d in ahead])
    return level.select("recipe_id", "level", F.explode(calendar).alias("ahead")).select(
        "recipe_id", F.col("ahead.day").alias("forecast_day"), (F.col("level") * F.col("ahead.share")).alias("views_forecast")
    )


def recipe_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each recipe's daily views for the log's last seven complete days, from the days before.

    The log's latest day may be incomplete and is left out, so the forecast can be held against what happened.
    """
    daily = daily_view_counts(load_events(spark, tables_dir)).select("event_day", "recipe_id", "views")
    daily = materialize(daily, "daily-views")
    latest = daily.agg(F.max("event_day")).first()[0] or dt.date(1970, 1, 1)
    return forecast_views(daily, latest - dt.timedelta(days=HORIZON_DAYS))
