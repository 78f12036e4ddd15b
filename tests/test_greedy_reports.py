"""Expansion sites and the weekly menu equal a greedy choice over all pairs."""

import pytest

from larder.catalog import QUERIES, reference_sql
from tests import oracle

NEAR = """
    2 * 6371008.8 * asin(sqrt(least(1, power(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100000
"""


def greedy(members, covers, rounds=10):
    """(candidate, newly served, left) per round; ``covers`` maps candidates to their members."""
    left, out = set(members), []
    for _ in range(rounds):
        best = min(covers, key=lambda c: (-len(covers[c] & left), c))
        if not covers[best] & left:
            break
        new = len(covers[best] & left)
        left -= covers[best]
        out.append((best, new, len(left)))
    return out


def by_first(rows):
    found = {}
    for a, b in rows:
        found.setdefault(a, set()).add(b)
    return found


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_supplier_expansion_sites(spark, tables, request):
    folder = request.getfixturevalue(tables)
    con = oracle.duck(folder)
    for name in ("dedupe_places", "geocoded_customers", "geocoded_suppliers"):
        con.execute(f"CREATE TABLE {name} AS {reference_sql(name)}")
    con.execute("CREATE TABLE spots AS SELECT DISTINCT city_id, lat, lon FROM geocoded_customers WHERE lat + lon IS NOT NULL")
    con.execute("CREATE TABLE homes AS SELECT DISTINCT customer_id, city_id FROM geocoded_customers JOIN spots USING (city_id)")
    served = f"SELECT customer_id FROM homes JOIN spots a USING (city_id) JOIN geocoded_suppliers b ON {NEAR}"
    members = {r[0] for r in con.execute(f"SELECT customer_id FROM homes EXCEPT {served}").fetchall()}
    near = by_first(con.execute(f"SELECT b.city_id, a.city_id FROM spots a JOIN dedupe_places b ON {NEAR}").fetchall())
    living = by_first(con.execute("SELECT city_id, customer_id FROM homes").fetchall())
    covers = {site: set().union(*(living[c] for c in cities)) for site, cities in near.items()}
    found = sorted(QUERIES["supplier_expansion_sites"](spark, folder).collect())
    assert [(r.city_id, r.new_customers, r.unserved_after) for r in found] == greedy(members, covers)
    assert [r.site_no for r in found] == list(range(1, len(found) + 1))
    names = {r[0]: r[1:] for r in con.execute("SELECT city_id, city, state FROM dedupe_places").fetchall()}
    assert all((r.city, r.state) == names[r.city_id] for r in found)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_weekly_menu(spark, tables, request):
    folder = request.getfixturevalue(tables)
    con = oracle.duck(folder)
    profiles = con.execute(f"SELECT customer_id, unnest(tags) FROM ({reference_sql('customer_tag_profile')})").fetchall()
    fans = by_first((tag, customer) for customer, tag in profiles)
    carried = by_first(con.execute(f"SELECT recipe_id, tag FROM ({reference_sql('recipe_tag_index')})").fetchall())
    covers = {recipe: set().union(*(fans.get(t, set()) for t in tags)) for recipe, tags in carried.items()}
    found = sorted(QUERIES["weekly_menu"](spark, folder).collect())
    assert [(r.recipe_id, r.new_customers, r.unserved_after) for r in found] == greedy({c for c, _ in profiles}, covers)
