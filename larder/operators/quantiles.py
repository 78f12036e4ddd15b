"""Exact ranks over a whole table, shared by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.sources.store import materialize


def rows_below(df: DataFrame, value: str) -> DataFrame:
    """For each distinct ``value``, how many rows of ``df`` hold a strictly smaller one: ``below``.

    A window over the whole table would run in one task. Here the distinct values, with their counts, are
    cut into ranges; each range adds up its own counts, and one row per range tells what lies before it.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("n"))
    ranges = materialize(counts.repartitionByRange(value).withColumn("range", F.spark_partition_id()), "value-ranges")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range").agg(F.sum("n").alias("total"))
    offsets = totals.select("range", F.coalesce(F.sum("total").over(before.orderBy("range")), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n").over(before.partitionBy("range").orderBy(value)), F.lit(0))
    return join_small(ranges.withColumn("within", within), offsets, "range").select(
        value, (F.col("within") + F.col("offset")).alias("below")
    )
