"""How valuable each buying customer is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import join_small
from larder.operators.quantiles import rows_below
from larder.sources.store import materialize
from larder.sources.tables import read_table


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score buying customers from 1 to 5 by how recently, how often and for how much they ordered.

    A score tells which fifth of all customers a figure falls in; equal figures have equal scores.
    """
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    spent = F.sum(F.col("o_totalprice").cast("decimal(18,2)"))
    scored = materialize(
        orders.groupBy("o_custkey").agg(
            F.to_date(F.max("o_orderdate")).alias("last_order_date"),
            F.count("*").alias("orders"),
            F.coalesce(spent, F.lit(0)).alias("total_value"),
        ),
        "customer-figures",
    )
    figures, customers = scored, max(1, scored.count())
    scores = {"last_order_date": "recency_score", "orders": "frequency_score", "total_value": "value_score"}
    for figure, score in scores.items():
        grade = F.expr(f"cast(1 + (5 * below) div {customers} as int)")
        scored = join_small(scored, rows_below(figures, figure).select(figure, grade.alias(score)), figure)
    return scored.select(
        "o_custkey", "last_order_date", "orders", F.col("total_value").cast("double").alias("total_value"), *scores.values()
    )
