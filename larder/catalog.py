"""Every report and job by name, with the reference SQL that states its result where there is one.

Reference SQL files live beside the code of their query, named ``<query>.sql``; they are written
for DuckDB over the raw tables registered as views under their own names, and the test suite
compares each query with its SQL.
"""

from __future__ import annotations

import importlib.resources
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.plans.clicklog import bundles, events, forecast, journeys, load, recipes as views, sessions
from larder.plans.orders import retention, urgent, value
from larder.plans.places import anchors, campaign, contacts, demand, depots, duplicates, expansion, geocode, golden, identity, marketing, repair, rounds, suppliers
from larder.plans.recipes import catalog as recipes, matching, search
from larder.plans.survey import preferences, similar
from larder.streaming import clicklog as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # places and suppliers
    "nearest_supplier": suppliers.nearest_supplier,
    "approx_nearest_supplier": suppliers.approx_nearest_supplier,
    "supplier_k_nearest": suppliers.supplier_k_nearest,
    "supplier_service_load": suppliers.supplier_service_load,
    "customers_within_radius": suppliers.customers_within_radius,
    "state_coverage_report": suppliers.state_coverage_report,
    "supplier_reach_bands": suppliers.supplier_reach_bands,
    "dedupe_places": geocode.places_query,
    "geocoded_customers": geocode.geocoded_customers,
    "unmatched_customer_addresses": geocode.unmatched_customer_addresses,
    "geocoded_suppliers": geocode.geocoded_suppliers,
    "supplier_geocode_failures": geocode.supplier_geocode_failures,
    "listed_place_customers": anchors.listed_place_customers,
    "customer_anchor_distances": anchors.customer_anchor_distances,
    "customer_contact_clean": contacts.customer_contact_clean,
    "customer_marketing_sheet": marketing.customer_marketing_sheet,
    "customer_identity_clusters": identity.customer_identity_clusters,
    "depot_site_kmeans": depots.depot_site_kmeans,
    "campaign_mailing_list": campaign.campaign_mailing_list,
    "customer_golden_records": golden.customer_golden_records,
    "address_city_repair": repair.address_city_repair,
    "place_demand_map": demand.place_demand_map,
    "supplier_expansion_sites": expansion.supplier_expansion_sites,
    "delivery_rounds": rounds.delivery_rounds,
    "city_duplicate_pairs": duplicates.city_duplicate_pairs,
    # survey
    "recipe_recommendation": preferences.recipe_recommendation,
    "active_preference_counts": preferences.active_preference_counts,
    "customer_top_tags": preferences.customer_top_tags,
    "customer_tag_profile": preferences.customer_tag_profile,
    "tag_popularity": preferences.tag_popularity,
    "tag_cooccurrence": preferences.tag_cooccurrence,
    "survey_quality_report": preferences.survey_quality_report,
    "approx_distinct_customers_per_tag": preferences.approx_distinct_customers_per_tag,
    "similar_customers": similar.similar_customers,
    # recipes
    "recipe_tag_index": recipes.recipe_tag_index,
    "tag_first_recipe": recipes.tag_first_recipe,
    "recipe_catalog_clean": recipes.recipe_catalog_clean,
    "recipe_search_index": search.recipe_search_index,
    "best_recipe_by_overlap": matching.best_recipe_by_overlap,
    "weekly_menu": matching.weekly_menu,
    # click log
    "click_log_ingest": events.click_log_ingest,
    "invalid_event_payloads": events.invalid_event_payloads,
    "distinct_event_payloads": events.distinct_event_payloads,
    "payload_kind_counts": events.payload_kind_counts,
    "duplicate_event_audit": events.duplicate_event_audit,
    "session_metrics": sessions.session_metrics,
    "sessions_crossing_midnight": sessions.sessions_crossing_midnight,
    "weekly_session_report": sessions.weekly_session_report,
    "approx_session_length_quantiles": sessions.approx_session_length_quantiles,
    "recipe_view_funnel_daily": sessions.recipe_view_funnel_daily,
    "session_recipe_paths": sessions.session_recipe_paths,
    "gap_visits": sessions.gap_visits,
    "visit_daily_summary": sessions.visit_daily_summary,
    "daily_session_report": sessions.daily_session_report,
    "daily_top_recipe": views.daily_top_recipe,
    "daily_recipe_views": views.daily_recipe_views,
    "top_recipes_per_day": views.top_recipes_per_day,
    "event_type_daily_counts": views.event_type_daily_counts,
    "recipe_popularity_by_tag": views.recipe_popularity_by_tag,
    "rolling_7day_recipe_views": views.rolling_7day_recipe_views,
    "unknown_recipe_views": views.unknown_recipe_views,
    "approx_daily_distinct_sessions": views.approx_daily_distinct_sessions,
    "approx_top_recipes": views.approx_top_recipes,
    "late_event_report": views.late_event_report,
    "recipe_coview_pagerank": views.recipe_coview_pagerank,
    "next_recipe_moves": journeys.next_recipe_moves,
    "search_term_outcomes": journeys.search_term_outcomes,
    "recipe_demand_forecast": forecast.recipe_demand_forecast,
    "peak_open_visits": load.peak_open_visits,
    "recipe_bundles": bundles.recipe_bundles,
    # streaming and incremental
    "click_log_stream_ingest": streams.click_log_stream_ingest,
    "hourly_event_counts": streams.hourly_event_counts,
    "daily_session_report_stream": streams.daily_session_report_stream,
    "daily_report_upsert": streams.daily_report_upsert,
    "abandoned_carts": streams.abandoned_carts,
    # orders
    "urgent_order_top_parts": urgent.urgent_order_top_parts,
    "urgent_top_parts_all_segments": urgent.urgent_top_parts_all_segments,
    "customer_urgent_line_ranks": urgent.customer_urgent_line_ranks,
    "segment_priority_order_counts": urgent.segment_priority_order_counts,
    "part_urgent_revenue": urgent.part_urgent_revenue,
    "customer_value_scores": value.customer_value_scores,
    "order_retention_cohorts": retention.order_retention_cohorts,
}


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating the result of query ``name``, or None if it has none."""
    func = QUERIES[name]
    package = inspect.getmodule(func).__name__.rsplit(".", 1)[0]
    resource = importlib.resources.files(package) / f"{name}.sql"
    return resource.read_text() if resource.is_file() else None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for name in QUERIES:
        sql = reference_sql(name)
        if sql is not None:
            out[name] = sql
    return out
