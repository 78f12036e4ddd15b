"""Delivery rounds visit every place once and stay within twice the shortest links; farthest points are found."""

import math
from collections import defaultdict

import numpy as np
import pytest

from larder.plans.places.duplicates import farthest_apart
from larder.plans.places.geocode import geocoded_customers, geocoded_suppliers
from larder.plans.places.rounds import delivery_rounds, visiting_order


def km(p, q):
    (a, b), (c, d) = (map(math.radians, x) for x in (p, q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def shortest_links(points):
    """Total length of the shortest links connecting the points, taken from the shortest up."""
    group = list(range(len(points)))
    total = 0.0
    for length, i, j in sorted((km(points[i], points[j]), i, j) for i in range(len(points)) for j in range(i)):
        if group[i] != group[j]:
            total += length
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    return total


def test_order_of_points_on_a_line_and_repeated_points():
    assert visiting_order(np.array([[0.0], [3.0], [1.0], [1.0], [2.0]])).tolist() == [0, 2, 3, 4, 1]
    assert visiting_order(np.array([[5.0]])).tolist() == [0]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_rounds(spark, request, tables):
    tables = request.getfixturevalue(tables)
    customers, places = defaultdict(set), {}
    for r in geocoded_customers(spark, tables).where("lat is not null and lon is not null").collect():
        customers[r.city_id].add(r.customer_id)
        places[r.city_id] = (r.lat, r.lon)
    suppliers = defaultdict(dict)
    for r in geocoded_suppliers(spark, tables).where("lat is not null and lon is not null").collect():
        suppliers[r.supplier_id][r.city_id] = (r.lat, r.lon)
    rounds = defaultdict(list)
    for r in delivery_rounds(spark, tables).collect():
        rounds[r.supplier_id].append(r)
    assert sorted(r.city_id for stops in rounds.values() for r in stops) == sorted(places)
    for supplier, stops in rounds.items():
        stops.sort(key=lambda r: r.stop_no)
        assert [r.stop_no for r in stops] == list(range(1, len(stops) + 1))
        depot = suppliers[supplier][min(suppliers[supplier])]
        way = [depot, *(places[r.city_id] for r in stops)]
        assert [r.leg_km for r in stops] == pytest.approx([km(p, q) for p, q in zip(way, way[1:])], abs=1e-6)
        assert sum(r.leg_km for r in stops) + km(way[-1], depot) <= 2 * shortest_links(way) + 0.01
        for r in stops:
            assert r.customers == len(customers[r.city_id])
            reach = {s: round(min(km(places[r.city_id], p) for p in at.values()), 2) for s, at in suppliers.items()}
            assert supplier == min(reach, key=lambda s: (reach[s], s))


def test_farthest_points():
    pick = np.random.default_rng(2)
    for size, spread in ((2, 1), (50, 0.001), (200, 5), (200, 80)):
        lat, lon = pick.uniform(-spread, spread, size), pick.uniform(-2 * spread, 2 * spread, size)
        points = list(zip(lat, lon))
        expected = max(km(p, q) for p in points for q in points)
        assert farthest_apart(lat, lon) / 1000 == pytest.approx(expected, abs=1e-6)
    assert farthest_apart(np.array([3.0]), np.array([4.0])) == 0
    assert farthest_apart(*pick.normal(40, 1, (2, 100_000))) > 0
