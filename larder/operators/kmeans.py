"""Weighted k-means with a fixed start and a fixed number of rounds.

Repeated points are first collapsed to distinct points with a weight, so each round touches one
row per distinct location. The k centres are bounded and travel inside the expression that
assigns points (no join); each round's new centres come back to the driver as k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import collect_small


def _assign(points: DataFrame, centres: list[tuple[int, float, float]], x: str, y: str, weight: str) -> DataFrame:
    """Points labelled with the centre at least squared distance, ties to the lower number."""
    dists = [
        (F.pow(F.col(x) - F.lit(cx), 2) + F.pow(F.col(y) - F.lit(cy), 2)).alias(f"__d{no}") for no, cx, cy in centres
    ]
    with_d = points.select(x, y, weight, *dists)
    closest = F.least(*[F.col(f"__d{no}") for no, _, _ in centres]) if len(centres) > 1 else F.col(f"__d{centres[0][0]}")
    label = None
    for no, _, _ in centres:
        hit = F.col(f"__d{no}") == closest
        label = F.when(hit, F.lit(no)) if label is None else label.when(hit, F.lit(no))
    return with_d.select(label.alias("center_no"), x, y, weight)


def weighted_kmeans(
    points: DataFrame, x: str, y: str, weight: str, start: list[tuple[int, float, float]], rounds: int
) -> tuple[list[tuple[int, float, float]], DataFrame]:
    """Run ``rounds`` rounds from ``start`` (``[(number, x, y)]``).

    Returns the final centres and the weight assigned to each centre in the last round
    (``center_no, assigned``). A centre that receives no point keeps its position;
    without centres to start from there are none in the end.
    """
    centres = list(start)
    assigned = None
    for _ in range(rounds if centres else 0):
        labelled = _assign(points, centres, x, y, weight)
        sums = labelled.groupBy("center_no").agg(
            F.sum(F.col(x) * F.col(weight)).alias("sx"),
            F.sum(F.col(y) * F.col(weight)).alias("sy"),
            F.sum(weight).alias("w"),
        )
        rows = {r["center_no"]: r for r in collect_small(sums, len(centres))}
        centres = [
            (no, rows[no]["sx"] / rows[no]["w"], rows[no]["sy"] / rows[no]["w"]) if no in rows else (no, cx, cy)
            for no, cx, cy in centres
        ]
        assigned = {no: (rows[no]["w"] if no in rows else 0) for no, _, _ in centres}
    spark = points.sparkSession
    table = spark.createDataFrame(
        [(no, float(cx), float(cy), int(assigned.get(no, 0) if assigned else 0)) for no, cx, cy in centres],
        "center_no int, x double, y double, assigned bigint",
    )
    return centres, table
