"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "larder", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    All timestamps in the click log are zone-less, so the session time zone is pinned to UTC to
    make date extraction independent of the machine the job runs on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_like(spark: SparkSession, **conf: str) -> SparkSession:
    """Another session of the same application, with the settings of ``spark`` except for those in ``conf``."""
    other = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if other.conf.get(key, None) != value:
            other.conf.set(key, value)
    return other


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Jobs that
    need to cut lineage or keep streaming state write below it, never to a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")
