"""Campaign, golden records, city repair, journeys and forecast on small tables made up for the tests."""

import datetime as dt

from larder.operators.quantiles import rows_below
from larder.plans.clicklog.events import load_events
from larder.plans.clicklog.forecast import HORIZON_DAYS, forecast_views, recipe_demand_forecast
from larder.plans.clicklog.journeys import with_next
from larder.plans.clicklog.recipes import daily_view_counts
from larder.plans.places.campaign import mailing_list
from larder.plans.places.golden import merge_records
from larder.plans.places.repair import closest_cities


def test_one_message_per_mailbox(spark):
    candidates = spark.createDataFrame(
        [
            (3, " Bo ", " ANN@example.com", "thai", None, 7, "North"),
            (2, None, "ann@example.com ", "vegan", "Soup", 8, "South"),
            (4, "Cy", None, "thai", "Soup", 7, "North"),
            (5, "Di", "  ", "thai", "Soup", 7, "North"),
            (6, "Ed", "ed@example", "thai", "Soup", 7, "North"),
            (7, "Flo", "flo@@example.com", "thai", "Soup", 7, "North"),
            (8, "Gus", "gus@example.com", None, None, None, None),
        ],
        "customer_id bigint, first_name string, email string, preference1 string, suggested_recipe string, "
        "supplier_id bigint, supplier_name string",
    )
    messages, left_out = mailing_list(candidates)
    assert sorted(map(tuple, messages.collect())) == [
        ("ann@example.com", 2, None, "vegan", "Soup", 8, "South"),
        ("gus@example.com", 8, "Gus", None, None, None, None),
    ]
    assert sorted(map(tuple, left_out.collect())) == [(3, "shared"), (4, "missing"), (5, "missing"), (6, "invalid"), (7, "invalid")]


def test_golden_record_takes_each_field_from_the_first_record_that_has_it(spark):
    clusters = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, 1, 3), (9, 9, 1)], "customer_id long, cluster_id long, cluster_size long")
    customers = spark.createDataFrame(
        [(1, " ", "Lee", None), (2, " Zoë ", "Li", " Zoe@Example.com"), (3, "Ann", None, "a@example.com"), (9, None, None, None)],
        "customer_id long, first_name string, last_name string, email string",
    )
    addresses = spark.createDataFrame(
        [(1, "Gary", None), (2, "oakland ", " ca"), (2, "Ashland", "KY"), (3, "Aberdeen", "WA"), (50, "Gary", "IN")],
        "customer_id long, customer_city string, customer_state string",
    )
    profiles = spark.createDataFrame([(1, ["thai", "vegan"]), (3, ["asian", "thai"])], "customer_id long, tags array<string>")
    assert sorted(map(tuple, merge_records(clusters, customers, addresses, profiles).collect())) == [
        (1, 3, "Zoë", "Lee", "zoe@example.com", "Ashland", "KY", ["asian", "thai", "vegan"]),
        (9, 1, None, None, None, None, None, []),
    ]


def test_closest_cities_within_two_edits(spark):
    cities = spark.createDataFrame(
        [("Gary", "IN"), ("Cary", "IN"), ("Oakland", "CA"), ("Ada", "OK"), ("Springfield", "IL")], "city string, state string"
    )
    typed = [("gary", "IN"), ("ary", "IN"), ("oklnd", "CA"), ("aokland", "CA"), ("xyz", "OK"), ("a", "OK"), ("", "OK"), ("springfield" * 50, "IL"), ("gary", "CA")]
    found = closest_cities(spark.createDataFrame(typed, "typed string, state string"), cities)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        ("a", "OK", 2, 1, "Ada"),
        ("aokland", "CA", 2, 1, "Oakland"),
        ("ary", "IN", 1, 2, None),
        ("gary", "IN", 0, 1, "Gary"),
        ("oklnd", "CA", 2, 1, "Oakland"),
    ]


def test_next_row_is_found_across_hours(spark):
    times = [("s", 8, 10), ("s", 8, 50), ("s", 11, 0), ("s", 11, 0), ("t", 9, 0)]
    rows = spark.createDataFrame(
        [(s, dt.datetime(2026, 3, 1, h, m), i, f"r{i}") for i, (s, h, m) in enumerate(times)],
        "session_id string, event_timestamp timestamp_ntz, event_id long, recipe_id string",
    )
    found = with_next(rows, ["event_timestamp", "event_id"], "recipe_id")
    assert {r["recipe_id"]: r["next"] for r in found.collect()} == {"r0": "r1", "r1": "r2", "r2": "r3", "r3": None, "r4": None}


def test_rows_below_counts_ties_once(spark):
    values = [5, 1, 5, 3, 5, None, 9]
    found = rows_below(spark.createDataFrame([(v,) for v in values], "v int").where("v is not null"), "v")
    assert {r["v"]: r["below"] for r in found.collect()} == {1: 0, 3: 1, 5: 2, 9: 5}


def test_forecast_uses_only_earlier_days(spark):
    start = dt.date(2026, 3, 9)
    days = [(start - dt.timedelta(days=i), "a", 10) for i in range(1, 8)] + [(start - dt.timedelta(days=1), "b", 7)]
    later = [(start, "a", 1000), (start, "c", 5)]
    schema = "event_day date, recipe_id string, views long"
    found = {tuple(r) for r in forecast_views(spark.createDataFrame(days, schema), start).collect()}
    assert found == {tuple(r) for r in forecast_views(spark.createDataFrame(days + later, schema), start).collect()}
    assert len(found) == 2 * HORIZON_DAYS and {r[2] for r in found} == {10.0, 1.0}
    assert forecast_views(spark.createDataFrame([], schema), start).count() == 0


def test_forecast_beats_repeating_the_week_before(spark, sf001):
    true = {(r["recipe_id"], r["event_day"]): r["views"] for r in daily_view_counts(load_events(spark, sf001)).collect()}
    rows = recipe_demand_forecast(spark, sf001).collect()
    assert rows and all(r["views_forecast"] >= 0 for r in rows)
    week = dt.timedelta(days=7)
    ours = sum((r["views_forecast"] - true.get((r["recipe_id"], r["forecast_day"]), 0)) ** 2 for r in rows)
    repeated = sum((true.get((r["recipe_id"], r["forecast_day"] - week), 0) - true.get((r["recipe_id"], r["forecast_day"]), 0)) ** 2 for r in rows)
    assert ours < repeated
