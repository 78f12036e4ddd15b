"""Small hand-built inputs for the conventions every query relies on."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, great_circle_m, round_km
from larder.functions.numeric import round_half_away, whole_seconds_between
from larder.functions.payload import payload_fields, unreadable_reason
from larder.functions.text import title_case
from larder.operators.spatial import nearest_sites, pairs_within
from larder.plans.clicklog.sessions import split_visits
from larder.plans.orders.urgent import ranked_lines, summarise_top_lines
from larder.plans.places.geocode import dedupe_places, geocode_suppliers


def test_title_case(spark):
    df = spark.createDataFrame([("winston-salem",), ("o'NEIL  élan",), (None,), ("",), ("  PLEASANT hill ",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Winston-Salem", "O'neil  Élan", None, "", "  Pleasant Hill "]


def test_round_half_away(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (-2.5,), (0.374,), (None,)], "x double")
    got = [tuple(r) for r in df.select(round_half_away("x", 2), round_half_away("x")).collect()]
    assert got == [(0.13, 0.0), (-0.13, -0.0), (2.5, 3.0), (-2.5, -3.0), (0.37, 0.0), (None, None)]


def test_whole_seconds_counts_boundaries(spark):
    a, b = dt.datetime(2026, 3, 1, 0, 0, 0, 900000), dt.datetime(2026, 3, 1, 0, 0, 1, 100000)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_seconds_between("a", "b")).first()[0] == 1


def test_chicago_to_gary(spark):
    df = spark.createDataFrame([(41.88, -87.63, 41.59, -87.35)], "a double, b double, c double, d double")
    m = great_circle_m("a", "b", "c", "d")
    km, miles = df.select(round_km(m), round_half_away(m / 1609.0)).first()
    assert km == 39.74 and miles == 25.0


def test_distance_null_stays_null(spark):
    df = spark.createDataFrame([(None, -87.63, 41.59, -87.35)], "a double, b double, c double, d double")
    assert df.select(great_circle_m("a", "b", "c", "d")).first()[0] is None


def test_payload_reasons(spark):
    # Payloads below are made up for the test, including deliberately broken ones.
    rows = [
        ('{"event":"view_recipe","recipe_id":100005}', "view_recipe", "100005", True, None),
        ('{ "recipe_id" : "7", "event" : "search" }', "search", "7", True, None),
        ('{"event":"VIEW_RECIPE"}', "VIEW_RECIPE", None, True, None),
        (None, None, None, False, "null"),
        ("   ", None, None, False, "empty"),
        ('{"event":"view_recipe","recipe_id":"1000', None, None, False, "invalid_json"),
        ('{"event":"search"} trailing', None, None, False, "invalid_json"),
        ("[1, 2]", None, None, False, "not_object"),
        ('"text"', None, None, False, "not_object"),
        ('{"recipe_id":"3"}', None, "3", False, "no_event"),
        ('{"event":5}', "5", None, False, "no_event"),
        ('{"event":null}', None, None, False, "no_event"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [tuple(r["p"]) + (r["reason"],) for r in df.select(payload_fields("s").alias("p"), unreadable_reason("s").alias("reason")).collect()]
    assert got == [r[1:] for r in rows]


def test_padded_city_names_stay_separate_places(spark):
    cities = spark.createDataFrame(
        [(5, "GARY", "IN", 41.6, -87.3), (2, "GARY ", "IN", 41.7, -87.4), (9, "gary", "IN", 1.0, 1.0), (3, "WINSTON-SALEM", "nc", 36.1, -80.2)],
        "city_id bigint, city_name string, state_abbr string, lat double, lon double",
    )
    got = sorted(tuple(r) for r in dedupe_places(cities).collect())
    assert got == [(2, "Gary", "IN", 41.7, -87.4), (3, "Winston-Salem", "NC", 36.1, -80.2), (5, "Gary", "IN", 41.6, -87.3)]
    suppliers = spark.createDataFrame(
        [(1, "a", "Winston-Salem", "NC"), (2, "b", "winston-salem", "NC"), (3, "c", "Gary", None)],
        "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string",
    )
    assert [r["supplier_id"] for r in geocode_suppliers(suppliers, dedupe_places(cities)).collect()] == [1]


def _north_of_origin(km: float) -> float:
    return math.degrees(km * 1000 / EARTH_RADIUS_M)


def test_rounded_distance_ties_go_to_lowest_supplier(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "pid bigint, lat double, lon double")
    sites = spark.createDataFrame(
        [(1, _north_of_origin(10.004), 0.0), (2, _north_of_origin(10.001), 0.0), (3, -45.0, 170.0)],
        "sid bigint, lat double, lon double",
    )
    got = [tuple(r) for r in nearest_sites(points, sites, 2, "pid", "sid").orderBy("rank").collect()]
    assert got == [(1, 1, 1, 10.0), (1, 2, 2, 10.0)]


def _brute(points, sites, k):
    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))

    out = {}
    for pid, lat, lon in points:
        best = {}
        for sid, slat, slon in sites:
            km = math.floor(hav((lat, lon), (slat, slon)) / 1000.0 * 100.0 + 0.5) / 100.0
            best[sid] = min(km, best.get(sid, km))
        out[pid] = sorted(best.items(), key=lambda t: (t[1], t[0]))[:k]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_grid_search_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Clustered and scattered points, with sites repeating an id at two locations.
    points = [(i, rnd.uniform(25, 49), rnd.uniform(-124, -67)) for i in range(300)]
    points += [(300 + i, rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(40)]
    sites = [(i % 45, rnd.uniform(25, 49), rnd.uniform(-124, -67)) for i in range(60)]
    pdf = spark.createDataFrame(points, "pid bigint, lat double, lon double")
    sdf = spark.createDataFrame(sites, "sid bigint, lat double, lon double")
    got = {}
    for r in nearest_sites(pdf, sdf, 3, "pid", "sid").collect():
        got.setdefault(r["pid"], []).append((r["rank"], r["sid"], r["distance_km"]))
    want = _brute(points, sites, 3)
    for pid, best in want.items():
        ranked = sorted(got[pid])
        assert [(s, d) for _, s, d in ranked] == [(s, pytest.approx(d, abs=1e-9)) for s, d in best]


def test_radius_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    points = [(i, rnd.uniform(40, 42), rnd.uniform(-89, -86)) for i in range(200)]
    sites = [(i, rnd.uniform(40, 42), rnd.uniform(-89, -86)) for i in range(30)]
    pdf = spark.createDataFrame(points, "pid bigint, lat double, lon double")
    sdf = spark.createDataFrame(sites, "sid bigint, lat double, lon double")
    got = {(r["pid"], r["sid"]) for r in pairs_within(pdf, sdf, 50_000.0, "pid", "sid").collect()}
    want = set()
    for pid, lat, lon in points:
        for sid, slat, slon in sites:
            p1, p2 = math.radians(lat), math.radians(slat)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(slon - lon) / 2) ** 2
            if 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h))) <= 50_000.0:
                want.add((pid, sid))
    assert got == want and want


def test_visits_split_at_gaps_across_hours(spark):
    t0 = dt.datetime(2026, 3, 1, 23, 50)
    minutes = [0, 10, 41, 41, 71, 101.5, 102, 300, 300, 331]
    rows = [(i, "s1", t0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [(100, "s2", t0), (101, None, t0)]
    ev = spark.createDataFrame(rows, "event_id bigint, session_id string, event_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in split_visits(ev).collect())
    def at(m):
        return t0 + dt.timedelta(minutes=m)

    assert got == [
        ("s1", 1, at(0), at(10), 2),
        ("s1", 2, at(41), at(71), 3),
        ("s1", 3, at(101.5), at(102), 2),
        ("s1", 4, at(300), at(300), 2),
        ("s1", 5, at(331), at(331), 1),
        ("s2", 1, at(0), at(0), 1),
    ]


def test_top_lines_ties_and_repeated_orders(spark):
    orders = spark.createDataFrame(
        [(10, 1, dt.datetime(1998, 1, 1)), (11, 1, dt.datetime(1998, 2, 1))],
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(11, 1, 7, 1.0, 50.0), (10, 2, 8, 1.0, 50.0), (10, 1, 9, 2.0, 50.0), (10, 3, 6, 1.0, None)],
        "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_quantity double, l_extendedprice double",
    )
    out = summarise_top_lines(ranked_lines(orders, lines)).first()
    assert out["order_numbers"] == "10, 10, 11"
    assert (out["part_1_key"], out["part_2_key"], out["part_3_key"]) == (9, 8, 7)
    assert out["total_spent"] == 150.0 and out["last_order_date"] == dt.date(1998, 2, 1)


def test_plans_have_no_cartesian_product_and_push_filters(spark, sf001):
    from larder.catalog import QUERIES

    for name in ("nearest_supplier", "supplier_k_nearest", "customer_anchor_distances", "tag_cooccurrence"):
        plan = QUERIES[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    plan = QUERIES["urgent_order_top_parts"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(c_mktsegment), EqualTo(c_mktsegment,AUTOMOBILE)" in plan
    assert "TakeOrderedAndProject" in plan
