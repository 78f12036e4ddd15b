"""How rows are spread over tasks before CPU-heavy work and before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, share: float = 1.0) -> DataFrame:
    """Spread rows over all cores when the input arrives in partitions for less than a ``share`` of them.

    A file written as one large row group is read by a single task, and everything before the
    first shuffle (such as parsing JSON payloads) would then run on one core. Large inputs come
    in many splits and are returned unchanged, so no shuffle is added where it is not needed.
    Spark packs whole files into splits, so a large table of many files may come in a few splits less than
    there are cores, though never in less than half as many: give 0.5 where its rows are costly to shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < share * cores:
        return df.repartition(cores, *df.columns[:1])
    return df


def gathered_for_write(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of each value of ``column`` together before a write partitioned by it.

    Otherwise every task writes a file for every value. Adaptive execution splits values that hold many
    rows over several tasks.
    """
    return df.hint("rebalance", column)
