"""Searches over sets equal a comparison of every pair."""

import random

import pytest

from larder.operators.coverage import gain_bounds, greedy_cover
from larder.operators.joins import join_large
from larder.operators.overlap import rarest_first, similar_pairs
from larder.plans.recipes.matching import best_recipes
from larder.plans.survey.similar import alike_customers


def expected(sets, k):
    out = []
    for a, own in sets.items():
        found = sorted((-len(own & x) / len(own | x), b) for b, x in sets.items() if b != a and own & x)
        out += [(a, i + 1, b, -s) for i, (s, b) in enumerate(found[:k])]
    return sorted(out)


@pytest.mark.parametrize("tags, most", [(6, 4), (30, 9), (400, 12)])
def test_alike_customers_equal_all_pairs(spark, tags, most):
    rng = random.Random(tags)
    sets = {3 * i: {min(int(rng.expovariate(4 / tags)), tags) for _ in range(rng.randrange(1, most))} for i in range(250)}
    sets |= {5000 + i: {1, 2, 3} for i in range(9)} | {6000: {9999}, 6001: set(range(40))}
    rows = [(c, t) for c, own in sets.items() for t in own]
    found = alike_customers(spark.createDataFrame(rows, "customer_id long, tag_id long"), 5)
    assert sorted(map(tuple, found.collect())) == expected(sets, 5)


def test_alike_customers_of_an_empty_survey(spark):
    assert alike_customers(spark.createDataFrame([], "customer_id long, tag_id long"), 5).count() == 0


def test_best_recipes_equal_all_pairs(spark):
    rng = random.Random(3)
    tags = [chr(97 + i) for i in range(14)]
    customers = {i: set(rng.sample(tags, rng.randrange(1, 12))) for i in range(200)} | {900: {"nowhere"}, 901: {"nowhere", "a"}}
    recipes = {str(i): set(rng.sample([*tags, "x", "y"], rng.randrange(1, 8))) for i in range(60)}
    recipes["7"] = {"x", "y"}
    wanted = []
    for c, own in customers.items():
        overlap, recipe = min((-len(own & r), name) for name, r in recipes.items())
        wanted += [(c, recipe, -overlap, len(recipes[recipe]))] if overlap else []
    profiles = spark.createDataFrame([(c, sorted(own)) for c, own in customers.items()], "customer_id long, tags array<string>")
    index = spark.createDataFrame([(r, t, "n") for r, own in recipes.items() for t in own], "recipe_id string, tag string, recipe_name string")
    assert sorted(map(tuple, best_recipes(profiles, index).collect())) == sorted(wanted)
    assert best_recipes(profiles, index.limit(0)).count() == best_recipes(profiles.limit(0), index).count() == 0


@pytest.mark.parametrize("batch", [1, 64])
def test_greedy_cover_equals_a_direct_computation(spark, batch):
    rng = random.Random(batch)
    groups = {tuple(sorted(rng.sample(range(30), rng.randrange(1, 5)))): rng.randrange(1, 9) for _ in range(80)}
    covers = {c: set(rng.sample(range(32), 4)) for c in range(40)}
    left, wanted = dict(groups), []
    for _ in range(12):
        gains = {c: sum(n for f, n in left.items() if own & set(f)) for c, own in covers.items()}
        best = min(gains, key=lambda c: (-gains[c], c))
        if not gains[best]:
            break
        left = {f: n for f, n in left.items() if not covers[best] & set(f)}
        wanted.append((best, gains[best], sum(left.values())))
    members = spark.createDataFrame([(list(f), n) for f, n in groups.items()], "features array<long>, weight long")
    table = spark.createDataFrame([(c, f) for c, own in covers.items() for f in own], "candidate long, feature long")
    assert greedy_cover(members, table, 12, batch) == wanted
    assert greedy_cover(members.limit(0), table, 3) == greedy_cover(members, table.limit(0), 3) == []


def test_gain_bounds_count_members_with_several_offered_features_once(spark):
    groups = spark.createDataFrame([(["a", "b", "c"], 10), (["a", "b"], 5), (["d"], 2), (["e"], 1)], "features array<string>, weight long")
    offers = [("x", ["a", "b", "c"]), ("y", ["b", "d", "nowhere"]), ("z", ["nowhere"])]
    bounds = gain_bounds(groups, spark.createDataFrame(offers, "candidate string, offered array<string>"))
    assert sorted(map(tuple, bounds.collect())) == [("x", 15), ("y", 17)]


def test_large_joins_never_broadcast_a_table_for_its_small_files(spark, tmp_path):
    spark.range(20000).selectExpr("id div 20000 AS kind", "array_repeat('tag', 50) AS tags").write.parquet(f"{tmp_path}/alike")
    alike = spark.read.parquet(f"{tmp_path}/alike")
    found = join_large(alike, alike.withColumnRenamed("kind", "other"), "tags", "left_semi")
    assert found.count() == 20000
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("share", [0.75, 0.3, 0.0])
def test_similar_sets_meet_once_however_many_items_they_share(spark, share):
    rng = random.Random(5)
    sets = {i: frozenset(rng.sample(range(9), rng.randrange(1, 9))) for i in range(60)}
    table = spark.createDataFrame([(i, sorted(own), i) for i, own in sets.items()], "set_id long, items array<long>, first long")
    table = rarest_first(table, "items")
    wanted = [(a, b) for a, own in sets.items() for b, x in sets.items() if own & x and len(own & x) / len(own | x) >= share]
    assert sorted((r["set_id"], r["with"]) for r in similar_pairs(table, table, share).collect()) == sorted(wanted)
