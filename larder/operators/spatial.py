"""Exact nearest-neighbour and radius search on the sphere, without a cross join.

Points are placed in a grid of cubes over Earth-centred Cartesian coordinates. Two points within
great-circle distance ``d`` are within straight-line distance ``d``, so with cube side ``s`` every
site within ``s`` of a point lies in the 27 cubes around the point's own cube. The search is an
equi-join on the cube key.

Nearest neighbours are found level by level with growing cubes. A point's answer at a level is
*certified* when its k-th candidate is closer than anything outside the searched block can be;
the lower bound is the straight-line distance from the point to the block's faces, turned back
into a great-circle distance. Points that are not certified move on to the next, coarser level;
the last level's block covers the whole sphere, so every point ends with its exact answer.
The inputs and each level's outcome are checkpointed, which keeps every level's plan short and
lets the search stop as soon as no point is left.
Rounded kilometres are ranked, with a small margin so that rounding can never reorder a site
outside the block ahead of a certified one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, great_circle_m, round_km, unit_xyz
from larder.operators.joins import fits_broadcast
from larder.operators.ranking import top_k_per_group

# Cube sides in metres, finest first; the last one exceeds the Earth's diameter.
LEVELS_M = (400_000.0, 3_200_000.0, 13_000_000.0)
# Kilometres of slack between a certified k-th distance and the block bound (covers rounding).
_ROUNDING_MARGIN_KM = 0.02


def _with_cells(df: DataFrame, lat: str, lon: str, side: float, prefix: str) -> DataFrame:
    x, y, z = unit_xyz(lat, lon)
    xyz = df.select("*", x.alias(f"{prefix}x"), y.alias(f"{prefix}y"), z.alias(f"{prefix}z"))
    return xyz.select(
        "*",
        *[F.floor(F.col(f"{prefix}{a}") / side).alias(f"{prefix}c{a}") for a in ("x", "y", "z")],
    )


def _probe_cells(pts: DataFrame, prefix: str) -> DataFrame:
    """Each point repeated for the 27 cubes around (and including) its own: columns ``gx, gy, gz``."""
    out = pts.select("__pid", "lat", "lon", f"{prefix}cx", f"{prefix}cy", f"{prefix}cz")
    for axis in ("x", "y", "z"):
        c = F.col(f"{prefix}c{axis}")
        out = out.select("*", F.explode(F.sequence(c - 1, c + 1)).alias(f"g{axis}"))
    return out.select("__pid", "lat", "lon", "gx", "gy", "gz")


def _block_bound_km(prefix: str, side: float) -> F.Column:
    """Smallest great-circle distance (km) from the point to anything outside its 3x3x3 block."""
    gaps = []
    for axis in ("x", "y", "z"):
        v, c = F.col(f"{prefix}{axis}"), F.col(f"{prefix}c{axis}")
        gaps.append(v - (c - 1) * side)
        gaps.append((c + 2) * side - v)
    chord = F.least(*gaps)
    half = chord / (2 * EARTH_RADIUS_M)
    half = F.when(half > 1.0, F.lit(1.0)).otherwise(half)
    return F.lit(2 * EARTH_RADIUS_M / 1000.0) * F.asin(half)


def _site_cells(sites: DataFrame, site_id: str, side: float, broadcast: bool) -> DataFrame:
    cells = _with_cells(
        sites.select(F.col(site_id).alias("__sid"), F.col("lat").alias("__slat"), F.col("lon").alias("__slon")),
        "__slat",
        "__slon",
        side,
        "__s",
    ).select(
        "__sid",
        "__slat",
        "__slon",
        F.col("__scx").alias("gx"),
        F.col("__scy").alias("gy"),
        F.col("__scz").alias("gz"),
    )
    return F.broadcast(cells) if broadcast else cells


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    k: int,
    point_id: str,
    site_id: str,
    tolerance: float = 0.0,
    levels: tuple[float, ...] = LEVELS_M,
) -> DataFrame:
    """The ``k`` nearest distinct sites of every point.

    ``points`` has ``point_id, lat, lon`` and ``sites`` has ``site_id, lat, lon``, all coordinates
    non-NULL; a site id may appear with several points, and counts once at its closest point.
    Returns ``point_id, rank, site_id, distance_km`` with distance in kilometres rounded to two
    decimals, ranked by distance then site id.

    With ``tolerance > 0`` a point is accepted as soon as its candidates are within that relative
    factor of the bound, trading exactness for stopping at finer levels.
    """
    # Both inputs are read by every level: materialise them once, so that the levels share them
    # instead of re-running the stages that produced them.
    sites = sites.select(site_id, "lat", "lon").checkpoint()
    broadcast = fits_broadcast(sites)
    remaining = points.select(F.col(point_id).alias("__pid"), "lat", "lon").checkpoint()
    results: list[DataFrame] = []
    for i, side in enumerate(levels):
        final = i == len(levels) - 1
        pts = _with_cells(remaining, "lat", "lon", side, "__p")
        pts = pts.select("*", _block_bound_km("__p", side).alias("__bound_km"))
        probes = _probe_cells(pts, "__p")
        cand = probes.join(_site_cells(sites, site_id, side, broadcast), ["gx", "gy", "gz"])
        pairs = cand.groupBy("__pid", "__sid").agg(
            F.min(round_km(great_circle_m("lat", "lon", "__slat", "__slon"))).alias("__km")
        )
        best = top_k_per_group(pairs, ["__pid"], [("__km", True), ("__sid", True)], k, "__rank")
        if final:
            results.append(best)
            break
        stats = best.groupBy("__pid").agg(F.count("*").alias("__n"), F.max("__km").alias("__kth"))
        certified = (F.col("__n") >= k) & (
            F.col("__kth") + _ROUNDING_MARGIN_KM < F.col("__bound_km") * (1.0 + tolerance)
        )
        status = pts.select("__pid", "lat", "lon", "__bound_km").join(stats, "__pid", "left")
        status = status.select("__pid", "lat", "lon", F.coalesce(certified, F.lit(False)).alias("__ok"))
        # One table per level holds the verdict and the candidates, so later levels and the final
        # union read it instead of repeating this level's search.
        level = status.join(best, "__pid", "left").checkpoint()
        results.append(level.where(F.col("__ok") & F.col("__sid").isNotNull()).select("__pid", "__rank", "__sid", "__km"))
        remaining = level.where(~F.col("__ok")).select("__pid", "lat", "lon").distinct()
        if remaining.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        F.col("__pid").alias(point_id),
        F.col("__rank").cast("int").alias("rank"),
        F.col("__sid").alias(site_id),
        F.col("__km").alias("distance_km"),
    )


def pairs_within(
    points: DataFrame, sites: DataFrame, radius_m: float, point_id: str, site_id: str
) -> DataFrame:
    """Every (point, site) pair at most ``radius_m`` metres apart (inclusive).

    Inputs are as for :func:`nearest_sites`. Returns ``point_id, site_id, distance_m``; a pair of
    ids appears once per pair of their points within range.
    """
    side = float(radius_m)
    broadcast = fits_broadcast(sites)
    pts = _with_cells(points.select(F.col(point_id).alias("__pid"), "lat", "lon"), "lat", "lon", side, "__p")
    probes = _probe_cells(pts, "__p")
    cand = probes.join(_site_cells(sites, site_id, side, broadcast), ["gx", "gy", "gz"])
    dist = great_circle_m("lat", "lon", "__slat", "__slon")
    return cand.select(
        F.col("__pid").alias(point_id), F.col("__sid").alias(site_id), dist.alias("distance_m")
    ).where(F.col("distance_m") <= radius_m)

