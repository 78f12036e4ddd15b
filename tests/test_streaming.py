"""The streaming and incremental click-log jobs end with the same tables as the batch jobs."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.plans.clicklog.events import all_events, clean_events, invalid_payloads
from larder.plans.clicklog.sessions import daily_report
from larder.sources.tables import read_table
from larder.streaming import clicklog
from larder.streaming.clicklog import ClickLogState, start_click_log_stream, upsert_daily_report, upsert_open_carts
from tests.oracle import normalise


def _split_log(tables_dir: str, parts: int) -> tuple[str, list[str]]:
    """Cut the stored log into ``parts`` consecutive files, in stored (arrival) order."""
    table = pq.read_table(os.path.join(tables_dir, "website_activity.parquet"))
    folder = tempfile.mkdtemp(prefix="larder-log-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_stream_with_restart_matches_batch(spark, sf0001):
    folder, paths = _split_log(sf0001, 6)
    arrivals = tempfile.mkdtemp(prefix="larder-arrivals-")
    work = tempfile.mkdtemp(prefix="larder-stream-")
    # The first three files arrive, the job runs and stops, then the rest arrive and it resumes.
    for p in paths[:3]:
        os.link(p, os.path.join(arrivals, os.path.basename(p)))
    q = start_click_log_stream(spark, arrivals, f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    for p in paths[3:]:
        os.link(p, os.path.join(arrivals, os.path.basename(p)))
    q = start_click_log_stream(spark, arrivals, f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()

    raw = read_table(spark, sf0001, "website_activity")
    state = ClickLogState(spark, f"{work}/state")
    assert state.read("events").select("batch_id").distinct().count() == 6
    _same(state.events(), clean_events(raw))
    expected_hourly = clean_events(raw).groupBy(
        F.date_trunc("hour", "event_timestamp").alias("window_start"), "event_type"
    ).agg(F.count("*").alias("events"))
    _same(state.hourly_counts(), expected_hourly)
    recipe = read_table(spark, sf0001, "recipe")
    _same(state.daily_report(recipe), daily_report(all_events(raw), recipe))


def test_replayed_batch_changes_nothing(spark, sf0001):
    raw = read_table(spark, sf0001, "website_activity")
    work = tempfile.mkdtemp(prefix="larder-replay-")
    state = ClickLogState(spark, work)
    state.apply(raw, 0)
    before = normalise(state.hourly_counts().collect())
    # The same batch re-run after a failure, then the same rows delivered again in a later batch.
    state.apply(raw, 0)
    assert state.quarantine().count() == invalid_payloads(raw).count()
    state.apply(raw, 1)
    assert normalise(state.hourly_counts().collect()) == before
    assert state.events().count() == clean_events(raw).count()


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_upsert_over_slices_matches_full_report(spark, sf0001, slices):
    raw = read_table(spark, sf0001, "website_activity").withColumn("__pos", F.monotonically_increasing_id())
    rows = sorted(r["__pos"] for r in raw.select("__pos").collect())
    step = -(-len(rows) // slices)
    cuts = [rows[min(i * step, len(rows) - 1)] for i in range(slices)] + [rows[-1] + 1]
    recipe = read_table(spark, sf0001, "recipe")
    work = tempfile.mkdtemp(prefix="larder-upsert-")
    path = None
    for i in range(slices):
        part = raw.where((F.col("__pos") >= cuts[i]) & (F.col("__pos") < cuts[i + 1])).drop("__pos")
        path = upsert_daily_report(spark, part, i, f"{work}/state", recipe, f"{work}/report")
    # Re-running the last slice leaves the report unchanged.
    last = raw.where(F.col("__pos") >= cuts[slices - 1]).drop("__pos")
    again = upsert_daily_report(spark, last, slices, f"{work}/state", recipe, f"{work}/report")
    expected = daily_report(all_events(raw.drop("__pos")), recipe)
    _same(spark.read.parquet(path), expected)
    _same(spark.read.parquet(again), expected)


def _log(spark, rows):
    schema = "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string"
    return spark.createDataFrame(rows, schema)


def _view(event, session, day, hour=0):
    when = datetime(2024, 3, day, hour) if day else None
    return event, session, when, '{"event": "view_recipe", "recipe_id": "r"}'


def test_late_rows_restate_only_the_days_they_change(spark):
    work = tempfile.mkdtemp(prefix="larder-late-")

    def report(slice_id, rows, name):
        recipe = spark.createDataFrame([("r", name)], "recipe_id string, recipe_name string")
        path = upsert_daily_report(spark, _log(spark, rows), slice_id, f"{work}/state", recipe, f"{work}/report")
        return {r.event_day.day: (r.total_sessions, r.days_top_recipe) for r in spark.read.parquet(path).collect()}

    first = [_view(1, "a", 1), _view(2, "b", 2), _view(3, "c", 4), _view(4, "d", 4)]
    assert report(0, first, "old") == {1: (1, "old"), 2: (1, "old"), 4: (2, "old")}
    # A late event moves the start of session c from the fourth to the third; the other days stay as stored.
    late = {1: (1, "old"), 2: (1, "old"), 3: (1, "new"), 4: (1, "new")}
    assert report(1, [_view(5, "c", 3), _view(1, "a", 1)], "new") == late
    assert report(2, first, "newer") == late


def test_repeated_event_without_a_time_is_stored_once(spark):
    state = ClickLogState(spark, tempfile.mkdtemp(prefix="larder-untimed-"))
    for batch in range(2):
        state.apply(_log(spark, [_view(1, "a", None), _view(2, None, 1)]), batch)
    assert state.events().count() == 2


def test_a_day_with_more_events_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(clicklog, "SLOT_ROWS", 5, raising=False)
    monkeypatch.setattr(clicklog, "TASK_ROWS", 10, raising=False)
    state = ClickLogState(spark, tempfile.mkdtemp(prefix="larder-busy-"))
    # A day with one session that never rests and many short ones, made up for the test.
    rows = [_view(n, "busy" if n % 2 else f"s{n}", 1, n % 24) for n in range(400)]
    for batch in range(2):
        state.apply(_log(spark, rows[: 200 * (batch + 1)]), batch)
        # A task writes one file for the day.
        sizes = [r["count"] for r in state.read("events").groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 200 * (batch + 1)
        assert max(sizes) <= 50


def test_log_files_are_taken_by_number(spark, monkeypatch):
    tables = tempfile.mkdtemp(prefix="larder-numbered-")
    for day in (9, 10, 11, 1):
        _log(spark, [_view(day, "s", day)]).coalesce(1).write.parquet(f"{tables}/written-{day}")
        os.makedirs(f"{tables}/website_activity.parquet", exist_ok=True)
        [part] = [name for name in os.listdir(f"{tables}/written-{day}") if name.endswith(".parquet")]
        os.link(f"{tables}/written-{day}/{part}", f"{tables}/website_activity.parquet/part-{day}.parquet")
    spark.createDataFrame([("r", "Soup")], "recipe_id string, recipe_name string").write.parquet(f"{tables}/recipe.parquet")
    taken, merge = [], clicklog.upsert_daily_report

    def noted(spark, arrived, *more):
        taken.extend(r["event_id"] for r in arrived.collect())
        return merge(spark, arrived, *more)

    monkeypatch.setattr(clicklog, "upsert_daily_report", noted)
    [row] = clicklog.daily_report_upsert(spark, tables, files_per_run=1).collect()
    assert taken == [1, 9, 10, 11]
    assert (row["event_day"].day, row["total_sessions"]) == (1, 1)


@pytest.fixture(scope="module")
def many_files(spark):
    """Tables with a log in eighty files, one event each."""
    tables = tempfile.mkdtemp(prefix="larder-many-")
    added = 79, "s79", datetime(2024, 3, 1), '{"event": "add_to_cart", "recipe_id": "r"}'
    rows = _log(spark, [*(_view(n, f"s{n}", 1 + n % 4) for n in range(79)), added]).toArrow()
    os.makedirs(f"{tables}/website_activity.parquet")
    for n in range(rows.num_rows):
        pq.write_table(rows.slice(n, 1), f"{tables}/website_activity.parquet/part-{n}.parquet")
    spark.createDataFrame([("r", "Soup")], "recipe_id string, recipe_name string").write.parquet(f"{tables}/recipe.parquet")
    return tables


@pytest.mark.parametrize("name", ["daily_session_report_stream", "daily_report_upsert", "abandoned_carts", "hourly_event_counts"])
def test_no_task_reads_much_of_a_stored_log(spark, many_files, monkeypatch, name):
    tasks, apply = [], ClickLogState.apply

    def noted(state, raw, batch_id):
        tasks.append(raw.rdd.getNumPartitions())
        apply(state, raw, batch_id)

    monkeypatch.setattr(ClickLogState, "apply", noted)
    assert getattr(clicklog, name)(spark, many_files).count() > 0
    # Spark counts a file as 4 MB at least, so these are 320 MB.
    assert len(tasks) == 1 and tasks[0] >= 20


def test_event_is_stored_once_and_counted_once_however_it_is_spelt(spark):
    state = ClickLogState(spark, tempfile.mkdtemp(prefix="larder-spelt-"))
    when = datetime(2024, 3, 1)
    # Payloads made up for the test: the first can't be read, as its event is a number.
    number, text = [(1, "a", when, '{"event": 5}')], [(1, "a", when, '{"event": "5"}')]
    for batch, rows in enumerate([number, text, number, text]):
        state.apply(_log(spark, rows), batch)
    state.apply(_log(spark, [(2, "b", when, None)]), 4)
    stored = sorted((r["event_id"], r["readable"], r["counted"]) for r in state.read("events").collect())
    assert stored == [(1, False, True), (1, True, False), (2, False, True)]
    assert state.events().count() == 1
    assert [r["events"] for r in state.hourly_counts().collect()] == [1]


def test_late_checkout_withdraws_stored_carts(spark):
    def step(event, session, kind, hour, recipe=None):
        payload = f'{{"event": "{kind}", "recipe_id": "{recipe}"}}' if recipe else f'{{"event": "{kind}"}}'
        return event, session, datetime(2026, 3, 1, hour), payload

    root = tempfile.mkdtemp(prefix="larder-carts-")
    state = ClickLogState(spark, f"{root}/state")
    # A session and its purchases made up for the test.
    first = [step(1, "s", "add_to_cart", 9, "a"), step(2, "s", "add_to_cart", 12, "b"), step(3, "t", "add_to_cart", 9, "a")]
    late = [step(4, "s", "checkout", 10), step(2, "s", "add_to_cart", 12, "b"), step(5, "s", "add_to_cart", 13, "b"), step(6, "u", "checkout", 9)]
    state.apply(_log(spark, first), 0)
    stored = spark.read.parquet(upsert_open_carts(state, 0, f"{root}/carts"))
    assert sorted((r["session_id"], r["recipe_id"]) for r in stored.collect()) == [("s", "a"), ("s", "b"), ("t", "a")]
    for _ in range(2):  # a repeated batch changes nothing
        state.apply(_log(spark, late), 1)
        stored = spark.read.parquet(upsert_open_carts(state, 1, f"{root}/carts"))
        assert sorted(map(tuple, stored.collect())) == [
            ("s", "b", 2, datetime(2026, 3, 1, 12), datetime(2026, 3, 1, 13)),
            ("t", "a", 1, datetime(2026, 3, 1, 9), datetime(2026, 3, 1, 9)),
        ]
