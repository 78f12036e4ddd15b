"""Whether customers come back after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.store import materialize
from larder.sources.tables import read_table


def order_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later month, and for how much.

    Every cohort has a row for each month up to that of the latest order, months without orders included.
    """
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    # Months since year 0. One row per customer and month is all that later steps see of a customer.
    month = F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1
    spent = F.coalesce(F.sum(F.col("o_totalprice").cast("decimal(18,2)")), F.lit(0))
    active = orders.groupBy("o_custkey", month.alias("month")).agg(spent.alias("spent"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("o_custkey")))
    found = materialize(
        active.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("spent").alias("spent")), "cohort-months"
    )
    latest = F.lit(found.agg(F.max("month")).first()[0]).cast("int")
    cohorts = found.where("month = cohort").select("cohort", F.col("customers").alias("cohort_customers"))
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort", latest)))
    customers = F.coalesce("customers", F.lit(0))
    return grid.join(found, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "cohort_customers",
        customers.alias("active_customers"),
        (customers / F.col("cohort_customers")).alias("active_share"),
        F.coalesce(F.col("spent").cast("double"), F.lit(0.0)).alias("order_value"),
    )
