"""Searching sets by the items they share, without comparing every pair.

Items are put in one order for all sets, rarest first. If two sets share at least ``o`` items, the first
``size - o + k`` items of both have ``k`` in common, for any ``k`` up to ``o``. So sets are joined on
combinations of a few rare items instead of on single, popular ones, and combinations are only taken
from the front of each set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_large, join_small
from larder.operators.ranking import top_k_per_group
from larder.sources.store import materialize

MOST_ITEMS = 3  # in a key
CLOSE = 0.75  # Sets this similar differ in few items, so keys of
CLOSE_ITEMS = 5  # are few as well, and far fewer sets share them.


def rarest_first(sets: DataFrame, items: str) -> DataFrame:
    """``sets`` with the array ``items`` ordered by how few sets hold each item, then by item."""
    others = [c for c in sets.columns if c != items]
    long = sets.select(F.struct(*others).alias("__set"), F.explode(items).alias("__item"))
    held = long.groupBy("__item").agg(F.count("*").alias("__held"))
    ordered = join_small(long, held, "__item").groupBy("__set").agg(
        F.array_sort(F.collect_list(F.struct("__held", "__item"))).alias("__items")
    )
    return ordered.select("__set.*", F.col("__items.__item").alias(items))


def item_keys(sets: DataFrame, items: str, length: Column, count: int) -> DataFrame:
    """One row per combination of ``count`` of the first ``length`` items, in the array ``key``."""
    item_type = sets.schema[items].dataType.elementType.simpleString()
    out = sets.select("*", F.slice(items, 1, length).alias("__front"), F.array().cast(f"array<{item_type}>").alias("key"))
    for _ in range(count):
        kept = [c for c in out.columns if c not in ("__front", "key")]
        out = out.select(*kept, "__front", "key", F.posexplode("__front").alias("__at", "__item"))
        rest = F.slice("__front", F.col("__at") + 2, F.size("__front"))
        out = out.select(*kept, rest.alias("__front"), F.array_append("key", F.col("__item")).alias("key"))
    return out.drop("__front")


def _share(share: float, size: Column) -> Column:
    """Items that a set must share with one that is at least ``share`` alike."""
    return F.greatest(F.ceil(F.lit(share) * size - 1e-9), F.lit(1)).cast("int")


def _longest(share: float) -> int:
    return CLOSE_ITEMS if share >= CLOSE else MOST_ITEMS


def _similar_keys(sets: DataFrame, share: float) -> DataFrame:
    size = F.size("items")
    needed = _share(share, size)
    # A partner has at most size / share items, and the larger of both decides how long the keys are.
    most = _share(share, F.floor(size / share + 1e-9)) if share else F.lit(1)
    found = None
    for count in range(1, _longest(share) + 1):
        own = sets.where((F.least(needed, F.lit(_longest(share))) <= count) & (F.lit(count) <= F.least(most, size)))
        keyed = item_keys(own, "items", size - needed + count, count)
        found = keyed if found is None else found.unionByName(keyed)
    return found


def similar_pairs(waiting: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Each of the ``waiting`` sets with every set at least ``share`` alike: ``set_id, with, first, similarity``.

    Sets have ``set_id``, ``items`` in one common order and ``first``, the smallest member. Every pair comes
    out of the join once, so no repeats have to be stored and removed.
    """
    left = _similar_keys(waiting, share).select("set_id", "items", "key")
    right = _similar_keys(sets, share).select(F.col("set_id").alias("with"), F.col("items").alias("theirs"), "first", "key")
    sizes = F.size("items"), F.size("theirs")
    alike = F.least(*sizes) >= F.lit(share) * F.greatest(*sizes) - 1e-9
    pairs = join_large(left, right, "key").where(alike).withColumn("shared", F.array_intersect("items", "theirs"))
    # Of the keys that a pair has in common, only the one made of its first shared items counts.
    count = F.least(_share(share, F.greatest(*sizes)), F.lit(_longest(share)))
    pairs = pairs.where((F.size("key") == count) & (F.col("key") == F.slice("shared", 1, count)))
    shared = F.size("shared")
    similar = pairs.select("set_id", "with", "first", (shared / (sizes[0] + sizes[1] - shared)).alias("similarity"))
    return similar.where(F.col("similarity") >= share)


def most_similar(sets: DataFrame, k: int, levels: tuple[float, ...] = (0.75, 0.5, 0.3, 0.0)) -> DataFrame:
    """For every distinct set, the ``k`` members of any sets that are most similar to it.

    ``sets`` has ``set_id``, ``items`` and ``members``, the ``k`` smallest ids that have exactly these items.
    Similarity is the Jaccard index, and ties go to the smaller member. Sets with enough members of their own
    need no search. For the others the required similarity falls from level to level, and a set leaves as soon
    as ``k`` members reach it. Returns ``set_id`` and ``nearest``, an array of (similarity, member), best first.
    """
    sets = materialize(rarest_first(sets, "items").withColumn("first", F.element_at("members", 1)), "item-sets")
    full = F.size("members") >= k
    own = F.transform("members", lambda m: F.struct(F.lit(1.0).alias("similarity"), m.alias("member")))
    results = [sets.where(full).select("set_id", own.alias("nearest"))]
    waiting = sets.where(~full)
    for share in levels:
        similar = similar_pairs(waiting, sets, share)
        # The nearest k members lie in the nearest k sets, in the order of their first members.
        close = top_k_per_group(similar, ["set_id"], [("similarity", False), ("first", True)], k).drop("rank")
        close = join_large(close, sets.select(F.col("set_id").alias("with"), "members"), "with")
        close = close.select("set_id", "similarity", F.explode("members").alias("member"))
        best = top_k_per_group(close, ["set_id"], [("similarity", False), ("member", True)], k)
        nearest = F.array_sort(F.collect_list(F.struct("rank", "similarity", "member")))
        best = best.groupBy("set_id").agg(nearest.alias("nearest"))
        best = materialize(best.select("set_id", F.transform("nearest", lambda x: F.struct(x.similarity.alias("similarity"), x.member.alias("member"))).alias("nearest")), "similar-sets")
        done = best.where((F.size("nearest") >= k) | F.lit(share == levels[-1]))
        results.append(done)
        waiting = join_large(waiting, done, "set_id", "left_anti")
        if share != levels[-1]:
            waiting = materialize(waiting, "waiting-sets")
            if waiting.isEmpty():
                break
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def largest_overlap(sets: DataFrame, indexed: DataFrame) -> DataFrame:
    """For every set, the entry of an index that shares the most items with it: ``set_id, overlap, target``.

    ``sets`` has ``set_id`` and ``items``, ``indexed`` has ``target`` and ``items``; ties go to the smallest
    target. Sets first look for entries that hold all their items, then for those that lack one, and so on, and
    leave when one is found, so no smaller overlap is ever looked at. Overlaps of up to three items are read
    off an index that keeps one target per combination. Sets that share no item with any entry are left out.
    """
    indexed = materialize(indexed.where(F.size("items") > 0), "indexed-sets")
    held = indexed.select(F.explode("items").alias("__item")).groupBy("__item").agg(F.count("*").alias("__held"))
    known = join_small(sets.select("set_id", F.explode("items").alias("__item")), held, "__item")
    ordered = F.array_sort(F.collect_list(F.struct("__held", "__item")))
    waiting = known.groupBy("set_id").agg(ordered.alias("ordered")).select("set_id", F.col("ordered.__item").alias("items"))
    waiting = materialize(waiting, "waiting-sets")

    def keyed(rows, length, count):
        return item_keys(rows, "items", length, count).withColumn("key", F.array_sort("key"))

    firsts = {n: keyed(indexed, F.size("items"), n).groupBy("key").agg(F.min("target").alias("target")) for n in range(1, MOST_ITEMS + 1)}
    firsts = {n: materialize(rows, "first-targets") for n, rows in firsts.items()}
    entries = keyed(indexed, F.size("items"), MOST_ITEMS).select("key", "target", F.col("items").alias("theirs"))
    results, missing = [], 0
    while not waiting.isEmpty():
        overlap = F.size("items") - missing
        large = keyed(waiting.where(overlap > MOST_ITEMS), F.lit(missing + MOST_ITEMS), MOST_ITEMS)
        large = join_large(large, entries, "key")
        found = large.where(F.size(F.array_intersect("items", "theirs")) == overlap).select("set_id", overlap.alias("overlap"), "target")
        for count, first in firsts.items():
            small = join_large(keyed(waiting.where(overlap == count), F.size("items"), count), first, "key")
            found = found.unionByName(small.select("set_id", overlap.alias("overlap"), "target"))
        found = materialize(found.groupBy("set_id", "overlap").agg(F.min("target").alias("target")), "overlaps")
        results.append(found)
        waiting = materialize(join_large(waiting, found, "set_id", "left_anti"), "waiting-sets")
        missing += 1
    if not results:
        return waiting.join(indexed.select("target"), F.lit(False)).select("set_id", F.lit(0).alias("overlap"), "target")
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out
