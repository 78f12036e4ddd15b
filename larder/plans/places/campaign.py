"""Who gets the recipe campaign's e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import first_per_group
from larder.plans.places.contacts import address_problem
from larder.plans.places.marketing import customer_marketing_sheet
from larder.sources.store import materialize, new_run_dir, write_snapshot


def mailing_list(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One message per mailbox, addressed to its lowest ``customer_id``, and the candidates left out.

    Those left out have a ``reason``: their address is ``missing`` or ``invalid``, or the mailbox is
    ``shared`` with the customer who gets the message.
    """
    boxes = candidates.withColumn("mailbox", F.lower(F.trim("email"))).withColumn("reason", address_problem("mailbox"))
    usable = boxes.where(F.col("reason").isNull()).select(
        "mailbox", "customer_id", F.trim("first_name").alias("first_name"), "preference1", "suggested_recipe", "supplier_id", "supplier_name"
    )
    messages = first_per_group(usable, ["mailbox"], [("customer_id", True)])
    shared = usable.join(messages.select("customer_id"), "customer_id", "left_anti")
    left_out = boxes.where(F.col("reason").isNotNull()).select("customer_id", "reason")
    return messages, left_out.unionByName(shared.select("customer_id", F.lit("shared").alias("reason")))


def campaign_mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the campaign's send list and, beside it, the candidates left out; return the send list."""
    run = new_run_dir(spark, "campaign_mailing_list")
    messages, left_out = mailing_list(materialize(customer_marketing_sheet(spark, tables_dir), "marketing-sheet"))
    write_snapshot(left_out, f"{run}/left_out")
    return spark.read.parquet(write_snapshot(messages, f"{run}/messages"))
