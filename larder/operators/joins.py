"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that may be shipped whole to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


# Rows in memory take several times the space of their encoded Parquet columns.
ROW_EXPANSION = 10


def estimated_bytes(df: DataFrame) -> int:
    """A careful estimate of the size of ``df``'s rows in memory; it costs no job.

    Catalyst derives its figure from the sizes of the files and the columns read. Encoded columns were
    seen to grow up to eightfold as rows, so the figure is multiplied by ``ROW_EXPANSION``.
    """
    return ROW_EXPANSION * int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    return estimated_bytes(df) <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is broadcast only when its estimated size is within ``max_bytes``; beyond
    that the join is a shuffle join, where adaptive execution can still switch to a broadcast
    from runtime sizes and splits skewed keys.
    """
    if fits_broadcast(small, max_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_large(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join two sides that both grow with the input, without a broadcast.

    Repeated values make small files, so by the size of its files Spark may take a table for small whose
    rows don't fit into the driver's memory.
    """
    return left.join(right.hint("merge"), on, how)


def collect_small(df: DataFrame, max_rows: int) -> list:
    """Bring a small result to the driver after checking that it is small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, found more")
    return rows
