"""One marketing sheet per eligible customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.places.suppliers import _inputs, nearest_supplier_frame
from larder.plans.survey.preferences import recommendation_frame


def customer_marketing_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest supplier, top three preferences and suggested recipe, one row per eligible customer."""
    recs = recommendation_frame(spark, tables_dir)
    customers, cpoints, suppliers, spoints = _inputs(spark, tables_dir)
    nearest = nearest_supplier_frame(customers, cpoints, suppliers, spoints).select(
        "customer_id", "supplier_id", "supplier_name", "distance_km"
    )
    return recs.join(nearest, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "supplier_id",
        "supplier_name",
        "distance_km",
        "preference1",
        "preference2",
        "preference3",
        "suggested_recipe",
    )
