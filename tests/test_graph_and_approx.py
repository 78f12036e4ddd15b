"""Queries without reference SQL, checked against brute force on the same rows or their error bounds."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from larder.catalog import QUERIES
from larder.operators.graph import group_blocks, received_from_groups
from larder.plans.clicklog.events import load_events
from larder.plans.clicklog.sessions import session_summary
from larder.plans.places.geocode import geocoded_customers_frame
from larder.sources.tables import read_table


def test_pagerank_matches_dense_iteration(spark, sf0001):
    got = {r["recipe_id"]: r["rank"] for r in QUERIES["recipe_coview_pagerank"](spark, sf0001).collect()}
    views = (
        load_events(spark, sf0001)
        .where((F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull())
        .select("session_id", "recipe_id")
        .distinct()
        .collect()
    )
    sessions = defaultdict(set)
    for r in views:
        sessions[r["session_id"]].add(r["recipe_id"])
    nodes = sorted({r["recipe_id"] for r in views})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for members in sessions.values():
        ids = [idx[m] for m in members]
        for a in ids:
            for b in ids:
                if a != b:
                    w[a, b] += 1
    total = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(30):
        dangling = r[total == 0].sum()
        flow = np.zeros(n)
        nz = total > 0
        flow += (r[nz] / total[nz]) @ w[nz]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v, i in idx.items():
        assert math.isclose(got[v], r[i], rel_tol=1e-9, abs_tol=1e-12)


def test_a_block_of_groups_takes_and_returns_each_node_once(spark):
    # 200 groups hold the nodes a, b and c; one holds c and d, and one only e.
    pairs = [(f"g{i}", v) for i in range(200) for v in "abc"] + [("h", "c"), ("h", "d"), ("i", "e")]
    ids = {v: i for i, v in enumerate("edcba")}
    nodes = spark.createDataFrame(list(ids.items()), "v string, id bigint")
    blocks = group_blocks(spark.createDataFrame(pairs, "g string, v string"), nodes, 100).cache()
    moved = blocks.select("block", F.explode("nodes").alias("id"))
    assert 2 <= blocks.count() <= 7
    assert moved.count() <= 3 * blocks.count() + 1
    sent = moved.groupBy("id").agg(F.collect_list("block").alias("blocks")).withColumn("x", F.pow(F.lit(10.0), "id"))
    got = {r["id"]: r["received"] for r in received_from_groups(blocks, sent).collect()}
    a, b, c, d = (10.0 ** ids[v] for v in "abcd")
    assert got == {ids["a"]: 200 * (b + c), ids["b"]: 200 * (a + c), ids["c"]: 200 * (a + b) + d, ids["d"]: c}


def test_identity_clusters_match_union_find(spark, odd):
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in QUERIES["customer_identity_clusters"](spark, odd).collect()}
    customers = read_table(spark, odd, "customer_data").collect()
    addresses = read_table(spark, odd, "customer_address").collect()
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(s):
        return s.strip().lower() if s is not None else None

    by_key = defaultdict(list)
    info = {}
    for c in customers:
        info[c["customer_id"]] = c
        if norm(c["email"]) is not None:
            by_key[("e", norm(c["email"]))].append(c["customer_id"])
    for a in addresses:
        c = info.get(a["customer_id"])
        if c is None:
            continue
        f, l, city = norm(c["first_name"]), norm(c["last_name"]), norm(a["customer_city"])
        if f is not None and l is not None and city is not None:
            by_key[("n", f, l, city)].append(c["customer_id"])
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    comp = {c: find(c) for c in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert got == {c: (comp[c], sizes[comp[c]]) for c in comp}


def test_kmeans_matches_numpy(spark, sf001):
    got = sorted(tuple(r) for r in QUERIES["depot_site_kmeans"](spark, sf001).collect())
    pts = [
        (r["lat"], r["lon"])
        for r in geocoded_customers_frame(spark, sf001).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).collect()
    ]
    counts = defaultdict(int)
    for p in pts:
        counts[p] += 1
    start = sorted(counts, key=lambda p: (-counts[p], p[0], p[1]))[:10]
    centres = np.array(start, dtype=float)
    arr = np.array(pts, dtype=float)
    for _ in range(20):
        d = ((arr[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        label = d.argmin(axis=1)
        assigned = np.bincount(label, minlength=len(centres))
        for i in range(len(centres)):
            if assigned[i]:
                centres[i] = arr[label == i].mean(axis=0)
    assert len(got) == len(centres)
    for (no, lat, lon, customers), c, a in zip(got, centres, assigned):
        assert math.isclose(lat, c[0], abs_tol=1e-9) and math.isclose(lon, c[1], abs_tol=1e-9)
        assert customers == a


def test_approx_nearest_supplier_within_bound(spark, sf001):
    exact = {r["customer_id"]: r["distance_km"] for r in QUERIES["nearest_supplier"](spark, sf001).collect()}
    approx = QUERIES["approx_nearest_supplier"](spark, sf001).collect()
    assert {r["customer_id"] for r in approx} == {c for c, d in exact.items() if d is not None}
    for r in approx:
        assert r["distance_km"] <= exact[r["customer_id"]] * 1.01 + 0.01 + 1e-9


def test_approx_distinct_counts_within_two_percent(spark, sf001):
    got = {r["event_day"]: r["sessions"] for r in QUERIES["approx_daily_distinct_sessions"](spark, sf001).collect()}
    ev = load_events(spark, sf001)
    exact = {r["event_day"]: r["n"] for r in ev.groupBy("event_day").agg(F.count_distinct("session_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 50 else 0.02 * n)
    got_tags = {r["tag_id"]: r["customers"] for r in QUERIES["approx_distinct_customers_per_tag"](spark, sf001).collect()}
    survey = read_table(spark, sf001, "customer_survey")
    exact_tags = {r["tag_id"]: r["n"] for r in survey.groupBy("tag_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got_tags) == set(exact_tags)
    for t, n in exact_tags.items():
        assert abs(got_tags[t] - n) <= (1 if n < 50 else 0.02 * n)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = {r["event_day"]: r for r in QUERIES["approx_session_length_quantiles"](spark, sf001).collect()}
    s = session_summary(load_events(spark, sf001)).where(F.col("session_id").isNotNull())
    lengths = defaultdict(list)
    for r in s.select(
        F.to_date("first_ts").alias("d"),
        F.timestamp_diff("SECOND", F.date_trunc("second", "first_ts"), F.date_trunc("second", "last_ts")).alias("l"),
    ).collect():
        lengths[r["d"]].append(r["l"])
    assert set(got) == set(lengths)
    for day, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert got[day]["sessions"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((50, "p50"), (90, "p90")):
            target = math.ceil(q / 100 * n)
            value = got[day][col]
            lo = sum(1 for x in ls if x < value) + 1
            hi = sum(1 for x in ls if x <= value)
            assert lo - slack <= target <= hi + slack


def test_approx_top_recipes_within_bound(spark, sf001):
    got = {r["recipe_id"]: r["views"] for r in QUERIES["approx_top_recipes"](spark, sf001).collect()}
    ev = load_events(spark, sf001).where((F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull())
    exact = {r["recipe_id"]: r["n"] for r in ev.groupBy("recipe_id").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    assert len(got) <= 20
    for rid, v in got.items():
        assert abs(v - exact[rid]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for rid, v in exact.items():
        if v > twentieth + 0.002 * total:
            assert rid in got


def test_tag_popularity_does_not_repeat_its_rows_for_each_distinct_count(spark, sf0001):
    # An Expand node copies every pair of tag and session for every distinct count, and each task holds the copies.
    plan = QUERIES["recipe_popularity_by_tag"](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
