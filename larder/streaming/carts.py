"""Recipes that visitors put in the cart and didn't buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cart_steps(events: DataFrame) -> DataFrame:
    """Cart additions and checkouts, counted per session, recipe and time. Counts of disjoint events add up."""
    checkout = F.col("event_type") == "checkout"
    added = (F.col("event_type") == "add_to_cart") & F.col("recipe_id").isNotNull()
    steps = events.where(F.col("session_id").isNotNull() & (checkout | added))
    return steps.groupBy("session_id", "recipe_id", "event_timestamp", checkout.alias("checkout")).agg(F.count("*").alias("n"))


def open_carts(steps: DataFrame) -> DataFrame:
    """Per session and recipe, the additions later than every checkout of the session, if there are any."""
    paid = steps.where("checkout").groupBy("session_id").agg(F.max("event_timestamp").alias("paid"))
    still = steps.where(~F.col("checkout")).join(paid, "session_id", "left")
    still = still.where(F.col("paid").isNull() | (F.col("event_timestamp") > F.col("paid")))
    return still.groupBy("session_id", "recipe_id").agg(
        F.sum("n").alias("additions"),
        F.min("event_timestamp").alias("first_added"),
        F.max("event_timestamp").alias("last_added"),
    )
