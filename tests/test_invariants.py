"""Properties that must hold whatever the data: repeats, alternative formulations, symmetry."""

from pyspark.sql import functions as F

from larder.functions.geo import great_circle_m, make_point, point_distance_m
from larder.plans.clicklog.events import all_events, clean_events
from larder.plans.clicklog.sessions import daily_report
from larder.plans.orders.urgent import AUTOMOBILE, URGENT, ranked_lines, segment_priority_orders, summarise_top_lines
from larder.sources.tables import read_table
from tests.oracle import normalise


def test_repeated_log_rows_change_nothing(spark, sf0001):
    raw = read_table(spark, sf0001, "website_activity")
    twice = raw.unionByName(raw).repartition(5)
    recipe = read_table(spark, sf0001, "recipe")
    assert normalise(daily_report(all_events(twice), recipe).collect()) == normalise(daily_report(all_events(raw), recipe).collect())
    assert normalise(clean_events(twice).collect()) == normalise(clean_events(raw).collect())


def test_summary_equals_self_join_form(spark, sf001):
    customer, orders, lineitem = (read_table(spark, sf001, t) for t in ("customer", "orders", "lineitem"))
    ranked = ranked_lines(segment_priority_orders(customer, orders, AUTOMOBILE, URGENT), lineitem)
    summary = summarise_top_lines(ranked)
    r1, r2, r3 = (ranked.where(F.col("price_rank") == i).alias(f"r{i}") for i in (1, 2, 3))
    joined = r1.join(r2, "o_custkey").join(r3, "o_custkey").select(
        "o_custkey",
        F.to_date(F.greatest("r1.o_orderdate", "r2.o_orderdate", "r3.o_orderdate")).alias("last_order_date"),
        F.concat_ws(", ", *[F.col(f"r{i}.l_orderkey").cast("string") for i in (1, 2, 3)]).alias("order_numbers"),
        sum(F.col(f"r{i}.l_extendedprice").cast("decimal(18,2)") for i in (1, 2, 3)).cast("double").alias("total_spent"),
        *[
            F.col(f"r{i}.{c}").alias(f"part_{i}_{n}")
            for i in (1, 2, 3)
            for c, n in (("l_partkey", "key"), ("l_quantity", "quantity"), ("l_extendedprice", "total_spent"))
        ],
    )
    assert normalise(summary.collect()) == normalise(joined.collect())


def test_distance_is_symmetric_and_zero_to_itself(spark, sf0001):
    cities = read_table(spark, sf0001, "us_cities").where(F.col("lat").isNotNull()).limit(200)
    a = cities.select("state_abbr", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.col("geo_location").alias("a_geo"))
    b = cities.select("state_abbr", F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    pairs = a.join(b, "state_abbr")
    rows = pairs.select(
        great_circle_m("a_lat", "a_lon", "b_lat", "b_lon").alias("ab"),
        great_circle_m("b_lat", "b_lon", "a_lat", "a_lon").alias("ba"),
        great_circle_m("a_lat", "a_lon", "a_lat", "a_lon").alias("aa"),
        point_distance_m("a_geo", make_point("b_lon", "b_lat")).alias("pt"),
    ).collect()
    assert rows
    for r in rows:
        assert abs(r["ab"] - r["ba"]) < 1e-6 and r["aa"] == 0.0 and abs(r["pt"] - r["ab"]) < 1e-6
