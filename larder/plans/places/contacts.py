"""Customer contact data for e-mail campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.store import new_run_dir, write_snapshot
from larder.sources.tables import read_table


def address_problem(email: str) -> Column:
    """``missing`` or ``invalid`` for a trimmed address that can't be written to, else NULL."""
    parts = F.split(email, "@", -1)
    well_formed = (
        (F.size(parts) == 2)
        & (F.length(F.get(parts, 0)) > 0)
        & (F.length(F.get(parts, 1)) > 0)
        & F.contains(F.get(parts, 1), F.lit("."))
    )
    return F.when(F.col(email).isNull() | (F.col(email) == ""), F.lit("missing")).when(~well_formed, F.lit("invalid"))


def clean_contacts(customers: DataFrame) -> DataFrame:
    """Trimmed names, normalised e-mail and a status: missing, invalid, shared or ok.

    Sharing is found by counting customers per e-mail and joining the count back, an aggregate
    that is combined on the map side even when one address is shared by very many customers.
    """
    c = customers.select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        F.lower(F.trim("email")).alias("email"),
    )
    counts = c.where(F.col("email").isNotNull()).groupBy("email").agg(F.count("*").alias("__holders"))
    c = c.join(counts, "email", "left")
    shared = F.when(F.col("__holders") > 1, F.lit("shared"))
    status = F.coalesce(address_problem("email"), shared, F.lit("ok"))
    return c.select("customer_id", "first_name", "last_name", "email", status.alias("email_status"))


def write_contacts(spark: SparkSession, tables_dir: str, run_root: str) -> str:
    """Publish the clean contact table and, beside it, every customer whose status is not ok."""
    clean = clean_contacts(read_table(spark, tables_dir, "customer_data"))
    path = write_snapshot(clean, f"{run_root}/contacts")
    write_snapshot(spark.read.parquet(path).where(F.col("email_status") != "ok"), f"{run_root}/quarantine")
    return path


def customer_contact_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate customer contact data into a fresh folder and return the stored table."""
    path = write_contacts(spark, tables_dir, new_run_dir(spark, "customer_contact_clean"))
    return spark.read.parquet(path)
