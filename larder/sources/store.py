"""Publishing result tables as immutable snapshots.

A job never deletes or rewrites files in place. Each run writes a new snapshot folder below the
table root and then records it in a small pointer dataset; readers take the latest recorded
snapshot. Re-running a job on the same input therefore leaves the same current table, without
appending duplicates and without removing anything a caller pointed it at.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shared_dir

_made: list[str] = []  # intermediate tables of this process


def _run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def _located(spark: SparkSession, path: str):
    """A Hadoop path and the file system it lies in."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` unless that exists.

    The rows are written beside it and renamed, so a run that fails half-way leaves no folder, and
    repeating it adds nothing twice.
    """
    spark = df.sparkSession
    if path_exists(spark, folder):
        return
    staged = f"{folder.rsplit('/', 1)[0]}/_staged/{_run_id()}"
    df.write.mode("errorifexists").parquet(staged)
    source, files = _located(spark, staged)
    if not files.rename(source, _located(spark, folder)[0]):
        raise OSError(f"could not publish {folder}")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/larder-runs/{name}-{_run_id()}"


def write_snapshot(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``table_root``; return the snapshot path."""
    spark = df.sparkSession
    run = _run_id()
    path = f"{table_root.rstrip('/')}/snapshots/{run}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    pointer = spark.createDataFrame([(run, path)], "run string, path string")
    pointer.coalesce(1).write.mode("errorifexists").json(f"{table_root.rstrip('/')}/current/{run}")
    return path


def current_snapshot_path(spark: SparkSession, table_root: str) -> str | None:
    """Path of the latest published snapshot, or None if the table was never written."""
    root = table_root.rstrip("/")
    try:
        pointers = spark.read.schema("run string, path string").json(f"{root}/current/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = pointers.orderBy(F.col("run").desc()).select("path").limit(1).collect()
    return latest[0]["path"] if latest else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    path = current_snapshot_path(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no snapshot published under {table_root}")
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to a new table under the shared checkpoint folder and read it back.

    Iterative jobs use this instead of ``checkpoint()``: besides cutting the lineage, the table
    read back carries statistics taken from its files, whereas a checkpoint keeps the size
    estimate of the plan that produced it, and join estimates multiply from round to round.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/larder-tables/{name}-{_run_id()}"
    _made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def intermediate_tables_removed(spark: SparkSession):
    """Delete, at the end of the block, the tables that :func:`materialize` wrote within it.

    Results built from them have to be written inside the block.
    """
    before = len(_made)
    try:
        yield
    finally:
        while len(_made) > before:
            path, files = _located(spark, _made.pop())
            files.delete(path, True)
