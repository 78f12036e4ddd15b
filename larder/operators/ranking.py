"""Per-group ranking: first row, top-k rows, ranks spread into columns.

Ordering is given as a list of ``(column, ascending)`` pairs; NULL always sorts last (as the
largest value when ascending, the smallest when descending), so a missing value never wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str | Column, bool]]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_exprs(order: Order) -> list[Column]:
    return [_col(c).asc_nulls_last() if asc else _col(c).desc_nulls_last() for c, asc in order]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered 1..k in ``rank_col``.

    ``row_number`` filtered by a literal bound is planned as a ``WindowGroupLimit`` on both sides
    of the shuffle, so each task forwards at most ``k`` rows per key: a group holding a large share
    of the rows does not land in one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*sort_exprs(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """One row per group: the first by ``order`` (all columns kept).

    Implemented as ``min`` of a struct whose leading fields encode the order, which aggregates
    partially on the map side: every task reduces its share of a hot key to one row before the
    shuffle, and no window sort is needed. A descending key is negated inside the struct, so it
    must be numeric; use :func:`top_k_per_group` with ``k=1`` for descending text.
    """
    rest = [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, (c, asc) in enumerate(order):
        c = _col(c)
        sort_fields.append(c.isNull().alias(f"__n{i}"))
        if asc:
            sort_fields.append(c.alias(f"__v{i}"))
        else:
            sort_fields.append((-c).alias(f"__v{i}"))
    packed = F.struct(*sort_fields, *[F.col(c).alias(c) for c in rest])
    return df.groupBy(*keys).agg(F.min(packed).alias("__best")).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in rest]
    )


def rank_columns(rank_col: str, columns: dict[str, str], k: int) -> list[Column]:
    """Aggregate expressions spreading ranks 1..k into column groups.

    ``columns`` maps an output pattern containing ``{n}`` to the source column, for example
    ``{"part_{n}_key": "l_partkey"}``; use inside a ``groupBy(...).agg(...)``.
    """
    return [
        F.max(F.when(F.col(rank_col) == n, F.col(source))).alias(pattern.format(n=n))
        for n in range(1, k + 1)
        for pattern, source in columns.items()
    ]


def ranks_to_columns(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    columns: dict[str, str],
    k: int,
) -> DataFrame:
    """Spread ranked rows into column groups, one row per key: a single aggregation replaces a
    self-join per rank."""
    return df.groupBy(*keys).agg(*rank_columns(rank_col, columns, k))
