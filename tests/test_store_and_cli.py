"""Snapshot publishing, partition spreading and the command line."""

import os
import tempfile

from larder.__main__ import main
from larder.operators.partitions import spread_if_narrow
from larder.plans.clicklog.events import parse_events
from larder.session import session_like
from larder.sources.store import (
    current_snapshot_path,
    intermediate_tables_removed,
    materialize,
    read_current,
    write_once,
    write_snapshot,
)


def test_session_keeps_the_settings_that_are_not_changed(spark):
    name, share = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.shuffle.partitions")
    before = spark.conf.get(name)
    other = session_like(spark, **{name: "5m"})
    assert (other.conf.get(name), other.conf.get("spark.sql.shuffle.partitions")) == ("5m", share)
    assert spark.conf.get(name) == before


def test_snapshots_never_overwrite_and_latest_wins(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="larder-store-"), "table")
    assert current_snapshot_path(spark, root) is None
    first = write_snapshot(spark.range(3).withColumnRenamed("id", "x"), root)
    second = write_snapshot(spark.range(5).withColumnRenamed("id", "x"), root)
    assert first != second
    assert read_current(spark, root).count() == 5
    # The earlier snapshot is still there, untouched.
    assert spark.read.parquet(first).count() == 3


def test_only_tables_of_the_block_are_removed(spark):
    kept = materialize(spark.range(3))
    with intermediate_tables_removed(spark):
        gone = materialize(spark.range(5)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(gone)
    assert not os.path.exists(os.path.dirname(gone))
    assert kept.count() == 3


def test_second_write_of_a_folder_changes_nothing(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="larder-once-"), "table", "batch_id=1")
    write_once(spark.range(3), folder)
    write_once(spark.range(5), folder)
    assert spark.read.parquet(folder).count() == 3
    assert spark.read.parquet(os.path.dirname(folder)).count() == 3


def test_spread_only_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread_if_narrow(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread_if_narrow(wide) is wide


def test_log_in_a_few_splits_less_than_cores_is_not_shuffled_whole(spark):
    cores = spark.sparkContext.defaultParallelism
    raw = spark.range(0, 1000, numPartitions=cores - 1).selectExpr(
        "id event_id", "'s' session_id", "timestamp_ntz '2026-03-01' event_timestamp", "'{}' event_details"
    )
    assert parse_events(raw).rdd.getNumPartitions() == cores - 1


def test_cli_lists_and_prints_sql(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "nearest_supplier" in listed and "daily_session_report" in listed
    assert main(["sql", "urgent_order_top_parts"]) == 0
    assert "LIMIT 100" in capsys.readouterr().out


def test_ingest_job_partitions_by_day_and_reruns_cleanly(spark, sf0001):
    from larder.plans.clicklog.events import clean_events, invalid_payloads, write_event_table
    from larder.sources.tables import read_table
    from tests.oracle import normalise

    run = tempfile.mkdtemp(prefix="larder-ingest-")
    first = write_event_table(spark, sf0001, f"{run}/events", f"{run}/quarantine")
    days = [name for name in os.listdir(first) if name.startswith("event_day=")]
    files = [f for day in days for f in os.listdir(os.path.join(first, day)) if f.endswith(".parquet")]
    assert days and len(files) == len(days)
    again = write_event_table(spark, sf0001, f"{run}/events", f"{run}/quarantine")
    raw = read_table(spark, sf0001, "website_activity")
    current = read_current(spark, f"{run}/events").select("event_id", "session_id", "event_timestamp", "event_day", "event_type", "recipe_id")
    assert normalise(current.collect()) == normalise(clean_events(raw).collect())
    assert read_current(spark, f"{run}/quarantine").count() == invalid_payloads(raw).count()
    assert spark.read.parquet(first).count() == spark.read.parquet(again).count()


def test_cli_runs_a_query_into_a_new_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="larder-cli-"), "payloads")
    assert main(["run", "payload_kind_counts", "--tables", sf0001, "--out", out]) == 0
    from larder.catalog import QUERIES

    assert spark.read.parquet(out).count() == QUERIES["payload_kind_counts"](spark, sf0001).count()
