"""Proposing the right city for misspelt customer addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.operators.ranking import first_per_group
from larder.plans.places.geocode import places_query, unmatched_customer_addresses
from larder.sources.store import materialize


def _without_one(texts: Column) -> Column:
    """All texts that arise from deleting one character of one of ``texts``."""

    def shorter(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        )

    return F.array_distinct(F.flatten(F.transform(texts, shorter)))


def closest_cities(typed: DataFrame, cities: DataFrame, max_edits: int = 2) -> DataFrame:
    """The known cities nearest to each misspelt one within its state, by insertions, deletions, replacements.

    ``typed`` holds ``typed, state`` and ``cities`` ``city, state``; typed texts are in lower case. Two texts
    within ``max_edits`` edits become equal by deleting at most as many characters from each, so they are
    found by joining on what is left, not by comparing all pairs. Returns ``typed, state, edits,
    candidates, suggested_city`` where there is a candidate; the suggestion is NULL if there are several.
    """
    known = cities.select("state", "city", F.lower(F.trim("city")).alias("name")).distinct()
    longest = known.agg(F.max(F.length("name"))).first()[0] or 0

    def filed(rows: DataFrame, text: str) -> DataFrame:
        variants = [F.array(text)]
        for _ in range(max_edits):
            variants.append(_without_one(variants[-1]))
        return rows.withColumn("left", F.explode(F.array_distinct(F.concat(*variants))))

    # Longer texts can't be within reach of any city.
    short = typed.where(F.length("typed") <= longest + max_edits)
    pairs = filed(short, "typed").join(filed(known, "name"), ["state", "left"]).select("typed", "state", "city", "name").distinct()
    close = pairs.withColumn("edits", F.levenshtein("typed", "name")).where(F.col("edits") <= max_edits)
    counted = close.groupBy("typed", "state", "edits").agg(F.count("*").alias("candidates"), F.min("city").alias("city"))
    nearest = first_per_group(counted, ["typed", "state"], [("edits", True)])
    suggestion = F.when(F.col("candidates") == 1, F.col("city"))
    return nearest.select("typed", "state", "edits", "candidates", suggestion.alias("suggested_city"))


def address_city_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For addresses whose city matches no known place, the city that was probably meant."""
    unknown = unmatched_customer_addresses(spark, tables_dir).where(F.col("reason") == "unknown_city").select(
        "customer_id",
        "customer_city",
        "customer_state",
        F.lower(F.trim("customer_city")).alias("typed"),
        F.upper(F.trim("customer_state")).alias("state"),
    )
    unknown = materialize(unknown, "unknown-cities")
    found = closest_cities(unknown.select("typed", "state").distinct(), places_query(spark, tables_dir))
    return join_small(unknown, found, ["typed", "state"], "left").select(
        "customer_id",
        "customer_city",
        "customer_state",
        "suggested_city",
        "edits",
        F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
    )
