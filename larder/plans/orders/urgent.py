"""Top urgent order lines per customer, and related order reports.

The filters on market segment and order priority are plain comparisons on scan columns, so
Spark pushes them into the Parquet reader and only the few columns used are read. Ranking uses
``row_number`` with a literal bound, which Spark plans as a group limit on both sides of the
shuffle: no task ever holds more than three lines per customer from the shuffle on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import rank_columns, top_k_per_group
from larder.sources.tables import read_table

URGENT = "1-URGENT"
AUTOMOBILE = "AUTOMOBILE"
TOP_LINES = 3

# Price descending with NULL last, then the line's identifying columns as tie-breaks.
LINE_ORDER = [
    ("l_extendedprice", False),
    ("l_orderkey", True),
    ("l_linenumber", True),
    ("l_partkey", True),
    ("l_quantity", True),
]


def segment_priority_orders(customer: DataFrame, orders: DataFrame, segment: str | None, priority: str) -> DataFrame:
    """Orders at one priority placed by customers of one market segment (any non-NULL segment if None)."""
    cust = customer.select("c_custkey", "c_mktsegment")
    cust = cust.where(F.col("c_mktsegment").isNotNull()) if segment is None else cust.where(F.col("c_mktsegment") == segment)
    urgent = orders.where(F.col("o_orderpriority") == priority).select("o_orderkey", "o_custkey", "o_orderdate")
    return urgent.join(cust, urgent.o_custkey == cust.c_custkey).drop("c_custkey")


def ranked_lines(orders_sel: DataFrame, lineitem: DataFrame, k: int = TOP_LINES) -> DataFrame:
    """Each customer's ``k`` priciest lines among the selected orders, with ``price_rank``."""
    lines = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
    joined = lines.join(orders_sel, lines.l_orderkey == orders_sel.o_orderkey).drop("o_orderkey")
    return top_k_per_group(joined, ["o_custkey"], LINE_ORDER, k, "price_rank")


def summarise_top_lines(ranked: DataFrame, k: int = TOP_LINES, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer with exactly ``k`` ranked lines: dates, order list, total, and k column groups.

    A single aggregation produces every column, replacing a self-join per rank.
    """
    keys = ["o_custkey", *extra_keys]
    spread = {"part_{n}_key": "l_partkey", "part_{n}_quantity": "l_quantity", "part_{n}_total_spent": "l_extendedprice"}
    summary = ranked.groupBy(*keys).agg(
        F.count("*").alias("__lines"),
        F.max(F.to_date("o_orderdate")).alias("last_order_date"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("price_rank", "l_orderkey"))),
                lambda s: s["l_orderkey"].cast("string"),
            ),
            ", ",
        ).alias("order_numbers"),
        F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).cast("double").alias("total_spent"),
        *rank_columns("price_rank", spread, k),
    )
    parts = [f"part_{n}_{c}" for n in range(1, k + 1) for c in ("key", "quantity", "total_spent")]
    return summary.where(F.col("__lines") == k).select(*keys, "last_order_date", "order_numbers", "total_spent", *parts)


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "customer"),
        read_table(spark, tables_dir, "orders"),
        read_table(spark, tables_dir, "lineitem"),
    )


def urgent_order_top_parts(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Automobile customers' three priciest urgent lines side by side; the 100 latest customers."""
    customer, orders, lineitem = _tables(spark, tables_dir)
    ranked = ranked_lines(segment_priority_orders(customer, orders, AUTOMOBILE, URGENT), lineitem)
    summary = summarise_top_lines(ranked)
    return summary.orderBy(F.col("last_order_date").desc_nulls_last(), F.col("o_custkey").asc()).limit(limit)


def urgent_top_parts_all_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary for every customer of every market segment, without a row limit."""
    customer, orders, lineitem = _tables(spark, tables_dir)
    ranked = ranked_lines(segment_priority_orders(customer, orders, None, URGENT), lineitem)
    return summarise_top_lines(ranked, extra_keys=("c_mktsegment",))


def customer_urgent_line_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form: one row per automobile customer and rank (1-3) of their priciest urgent lines."""
    customer, orders, lineitem = _tables(spark, tables_dir)
    ranked = ranked_lines(segment_priority_orders(customer, orders, AUTOMOBILE, URGENT), lineitem)
    return ranked.select(
        "o_custkey",
        F.col("price_rank").cast("int").alias("price_rank"),
        "l_orderkey",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        F.to_date("o_orderdate").alias("o_orderdate"),
    )


def segment_priority_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, distinct customers and order value by market segment and order priority."""
    customer, orders, _ = _tables(spark, tables_dir)
    joined = orders.select("o_custkey", "o_orderpriority", "o_totalprice").join(
        customer.select("c_custkey", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey")
    )
    return joined.groupBy("c_mktsegment", "o_orderpriority").agg(
        F.count("*").alias("orders"),
        F.count_distinct("o_custkey").alias("customers"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("double").alias("total_price"),
    )


def part_urgent_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, customers, quantity and revenue per part from automobile customers' urgent orders."""
    customer, orders, lineitem = _tables(spark, tables_dir)
    sel = segment_priority_orders(customer, orders, AUTOMOBILE, URGENT)
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice")
    joined = lines.join(sel, lines.l_orderkey == sel.o_orderkey)
    return joined.groupBy("l_partkey").agg(
        F.count("*").alias("lines"),
        F.count_distinct("o_custkey").alias("customers"),
        F.sum("l_quantity").alias("quantity"),
        F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).cast("double").alias("revenue"),
    )
