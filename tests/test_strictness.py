"""Only valid JSON counts, times don't depend on the session's zone, and no input is too large to report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.numeric import hour_start, whole_seconds_between
from larder.functions.payload import payload_fields, unreadable_reason
from larder.plans.clicklog.recipes import late_event_report
from larder.plans.clicklog.sessions import daily_session_report, split_visits
from larder.plans.orders.urgent import urgent_order_top_parts
from larder.plans.places.anchors import customer_anchor_distances
from larder.plans.places.suppliers import nearest_supplier
from larder.plans.recipes.catalog import tag_list_valid
from larder.plans.survey.preferences import recipe_recommendation, tag_cooccurrence


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize(
    "text, reason",
    [
        ('{"event":"search"}', None),
        (' {"recipe_id": 5, "event": "a", "x": {"y": [1]}} ', None),
        ("{'event':'search'}", "invalid_json"),
        ('{"event":"a","x":NaN}', "invalid_json"),
        ('{"event":"a"}{"event":"b"}', "invalid_json"),
        ('{"event":"a"},{"event":"b"}', "invalid_json"),
        ('{"event":"a"}] }', "invalid_json"),
        ('{"event":"a"} junk', "invalid_json"),
        ('{"event":"a"', "invalid_json"),
        ('["event"]', "not_object"),
        ('{"event":5}', "no_event"),
        ("  ", "empty"),
        (None, "null"),
    ],
)
def test_payloads(spark, text, reason):
    row = spark.createDataFrame([(text,)], "t string").select(payload_fields("t").alias("p"), unreadable_reason("t")).first()
    assert (row[0].readable, row[1]) == (reason is None, reason)


def test_tag_lists(spark):
    lists = ['["a"]', "[]", ' ["a", "b"]\n', '["a"] junk', '["a"]["b"]', "[null]", '["a", null]', "[1]", '"a"', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "i int, tag_list string")
    assert [r[0] for r in rows.orderBy("i").select(tag_list_valid()).collect()] == [True] * 3 + [False] * 7


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_in_a_skipped_hour(new_york):
    # On 8 March 2026 the clocks of this zone skip the hour from two to three.
    start, end = dt.datetime(2026, 3, 8, 1, 50), dt.datetime(2026, 3, 8, 2, 8)
    rows = new_york.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert rows.select(whole_seconds_between("a", "b"), hour_start("b")).first() == (1080, dt.datetime(2026, 3, 8, 2))
    later = end + dt.timedelta(minutes=29)
    events = new_york.createDataFrame([("s", start), ("s", end), ("s", later)], "session_id string, event_timestamp timestamp_ntz")
    assert split_visits(events).collect() == [("s", 1, start, later, 3)]


def test_many_tags(spark, tmp_path):
    spark.range(5000).select(F.col("id").cast("int").alias("tag_id"), F.lit("t").alias("tag_property")).write.parquet(
        f"{tmp_path}/recipe_tags.parquet"
    )
    answers = [(1, 4999), (1, 0), (1, 7), (2, 0), (2, 4999), (2, 4999), (3, 7), (4, 6000), (4, 7)]
    survey = spark.createDataFrame(answers, "customer_id long, tag_id long").withColumn("is_active", F.lit(True))
    survey.write.parquet(f"{tmp_path}/customer_survey.parquet")
    found = sorted(map(tuple, tag_cooccurrence(spark, str(tmp_path)).collect()))
    assert found == [(0, 7, 1), (0, 4999, 2), (7, 4999, 1)]


def test_many_depot_rows(spark, tmp_path):
    city = "struct(cast(id as double) as lon, 40D as lat)"
    cities = spark.range(1001).selectExpr(
        "id as city_id", "'CHICAGO' as city_name", "'IL' as state_abbr", "'' as county_name", "40D as lat",
        "cast(id % 90 as double) as lon", f"{city} as geo_location",
    )
    gary = spark.sql(f"select 2000L, 'GARY', 'IN', '', 41D, 87D, {city} from (select 1 id)")
    cities.union(gary).write.parquet(f"{tmp_path}/us_cities.parquet")
    spark.sql("select 1L customer_id, 'A' first_name, 'B' last_name, 'e' email").write.parquet(f"{tmp_path}/customer_data.parquet")
    spark.sql("select 1L customer_id, 'Oakland' customer_city, 'CA' customer_state").write.parquet(
        f"{tmp_path}/customer_address.parquet"
    )
    spark.sql("select 1L customer_id, 1L tag_id, true is_active").write.parquet(f"{tmp_path}/customer_survey.parquet")
    assert customer_anchor_distances(spark, str(tmp_path)).count() == 1001


def test_one_outlying_event_id(spark, tmp_path):
    start = dt.datetime(2026, 3, 1)
    rows = [(i, start + dt.timedelta(hours=i)) for i in range(100)] + [(2**62, start)]
    log = spark.createDataFrame(rows, "event_id long, event_timestamp timestamp_ntz")
    log.withColumns({"session_id": F.lit("s"), "event_details": F.lit("{}")}).write.parquet(f"{tmp_path}/website_activity.parquet")
    late = {r.event_day: tuple(r)[1:] for r in late_event_report(spark, str(tmp_path)).collect()}
    assert late[start.date()] == (25, 1, 1, 99 * 3600)


def _is_sorted(values, descending=False):
    known = [v for v in values if v is not None]
    return values == sorted(known, reverse=descending) + [None] * (len(values) - len(known))


def test_reports_come_in_their_promised_order(spark, sf0001):
    names = [(r.last_name is None, r.last_name or "", r.first_name is None, r.first_name or "") for r in nearest_supplier(spark, sf0001).collect()]
    assert names and names == sorted(names)
    assert _is_sorted([r.email for r in recipe_recommendation(spark, sf0001).collect()])
    assert _is_sorted([r.event_day for r in daily_session_report(spark, sf0001).collect()], descending=True)
    assert _is_sorted([r.last_order_date for r in urgent_order_top_parts(spark, sf0001).collect()], descending=True)


def test_the_daily_report_scans_the_log_once(spark, sf0001):
    plan = daily_session_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "event_details" not in plan
