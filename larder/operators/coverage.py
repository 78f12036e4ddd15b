"""Choosing a few candidates that together serve as many members as possible.

The greedy choice takes the candidate that serves the most members not yet served, again and again. Each
round works out an upper bound of what every candidate would gain, and counts exactly only for those with
the highest bounds, until the best of them beats every bound left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.store import materialize

POPULAR = 6  # features whose combinations are counted exactly in the bounds


def gain_bounds(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """At most how many members each candidate serves: ``candidate, bound``, without those that serve nobody.

    Members with several of a candidate's features must not count several times, or the bounds say little.
    So members are counted exactly by the most popular features they have. Those whom a candidate's popular
    features don't serve are added up over its other features, which few members have in common.
    """
    wanted = groups.select(F.explode("features").alias("feature"), "weight").groupBy("feature").agg(F.sum("weight").alias("demand"))
    top = wanted.orderBy(F.desc("demand"), "feature").limit(POPULAR).collect()
    popular = F.array(*[F.lit(r["feature"]) for r in top]).cast(groups.schema["features"].dataType)

    def common(features: str) -> Column:
        return F.array_intersect(popular, features)

    members = groups.select("weight", common("features").alias("theirs"), F.array_except("features", popular).alias("others"))
    split = candidates.select("candidate", common("offered").alias("own"), F.array_except("offered", popular).alias("others"))
    kinds = F.broadcast(split.select("own").distinct())
    served = F.arrays_overlap("own", "theirs")
    sure = members.groupBy("theirs").agg(F.sum("weight").alias("weight")).join(kinds, served)
    sure = sure.groupBy("own").agg(F.sum("weight").alias("sure"))
    rest = members.select("theirs", "weight", F.explode("others").alias("feature")).groupBy("theirs", "feature")
    rest = rest.agg(F.sum("weight").alias("weight")).join(kinds, ~served)
    rest = rest.groupBy("own", "feature").agg(F.sum("weight").alias("more"))
    offered = split.select("candidate", "own", F.explode_outer("others").alias("feature"))
    more = offered.join(rest, ["own", "feature"], "left").groupBy("candidate", "own").agg(F.sum("more").alias("more"))
    bound = F.coalesce("sure", F.lit(0)) + F.coalesce("more", F.lit(0))
    return more.join(sure, "own", "left").select("candidate", bound.alias("bound")).where("bound > 0")


def greedy_cover(groups: DataFrame, covers: DataFrame, rounds: int, batch: int = 64) -> list[tuple]:
    """The candidates chosen in up to ``rounds`` rounds: (candidate, members newly served, members left).

    ``groups`` has ``features`` (an array) and ``weight``, the number of members with exactly these features,
    one row per distinct array. ``covers`` has ``candidate`` and ``feature``; a candidate serves all members
    with a feature it covers. Ties go to the smallest candidate. It ends early when no candidate serves
    anyone. Members stay in Spark; the driver sees ``batch`` candidates at a time, more if that isn't enough.
    """
    groups = materialize(groups.select("features", "weight"), "members")
    left = groups.agg(F.sum("weight")).first()[0] or 0
    candidates = materialize(covers.groupBy("candidate").agg(F.collect_set("feature").alias("offered")), "covers")
    served = F.arrays_overlap("features", "offered")
    chosen = []
    while left and len(chosen) < rounds:
        bounds = materialize(gain_bounds(groups, candidates), "bounds")
        gains, size = {}, batch
        while True:
            top = bounds.orderBy(F.desc("bound"), "candidate").limit(size).collect()
            new = [r["candidate"] for r in top if r["candidate"] not in gains]
            gains |= dict.fromkeys(new, 0)
            asked = candidates.where(F.col("candidate").isin(new))
            counted = groups.join(F.broadcast(asked), served).groupBy("candidate").agg(F.sum("weight"))
            gains |= {r[0]: r[1] for r in counted.collect()}
            best = min(gains, key=lambda c: (-gains[c], c), default=None)
            if len(top) < size or (-gains[best], best) <= (-top[-1]["bound"], top[-1]["candidate"]):
                break
            size *= 4
        if best is None or not gains[best]:
            break
        left -= gains[best]
        chosen.append((best, gains[best], left))
        taken = candidates.where(F.col("candidate") == F.lit(best))
        groups = materialize(groups.join(F.broadcast(taken), served, "left_anti"), "members")
    return chosen
