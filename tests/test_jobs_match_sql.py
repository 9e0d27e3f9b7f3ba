"""Every job with an exactly stated result matches its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from lotline.plans import duckdb_sql as S
from lotline.plans import jobs
from tests.compare import assert_same

CASES = {
    "staged_listings": S.STAGED_LISTINGS_SQL,
    "load_make_dictionary": S.DICTIONARY_SQL,
    "make_prefix_matches": S.PREFIX_MATCHES_SQL,
    "repaired_listings": S.REPAIRED_LISTINGS_SQL,
    "price_quality_listings": S.PRICE_QUALITY_SQL,
    "classified_listings": S.CLASSIFIED_LISTINGS_SQL,
    "latest_review_per_listing": S.CURRENT_REVIEWS_SQL,
    "audit_queue": S.AUDIT_QUEUE_SQL,
    "quarantine_listings": S.QUARANTINE_SQL,
    "resolved_listings": S.RESOLVED_LISTINGS_SQL,
    "listing_fact": S.LISTING_FACT_SQL,
    "consumer_inventory": S.CONSUMER_INVENTORY_SQL,
    "build_listing_warehouse": S.CONSUMER_INVENTORY_SQL,
    "listing_rank_by_vin": S.LISTING_RANK_BY_VIN_SQL,
    "run_listing_checks": S.RUN_LISTING_CHECKS_SQL,
    "check_unique_listing_ids": S.CHECK_UNIQUE_LISTING_IDS_SQL,
    "check_not_null_columns": S.CHECK_NOT_NULL_COLUMNS_SQL,
    "check_resolution_values": S.CHECK_RESOLUTION_VALUES_SQL,
    "check_inventory_positive_price": S.CHECK_INVENTORY_POSITIVE_PRICE_SQL,
    "check_inventory_coordinates": S.CHECK_INVENTORY_COORDINATES_SQL,
    "check_staged_titles": S.CHECK_STAGED_TITLES_SQL,
    "check_inventory_vin_unique": S.CHECK_INVENTORY_VIN_UNIQUE_SQL,
    "check_review_status_values": S.CHECK_REVIEW_STATUS_VALUES_SQL,
    "raw_column_profile": S.RAW_COLUMN_PROFILE_SQL,
    "title_filter_report": S.TITLE_FILTER_REPORT_SQL,
    "raw_duplicate_records": S.RAW_DUPLICATE_RECORDS_SQL,
    "vin_variant_groups": S.VIN_VARIANT_GROUPS_SQL,
    "make_repair_coverage": S.MAKE_REPAIR_COVERAGE_SQL,
    "unknown_make_report": S.UNKNOWN_MAKE_REPORT_SQL,
    "audit_issue_summary": S.AUDIT_ISSUE_SUMMARY_SQL,
    "review_backlog": S.REVIEW_BACKLOG_SQL,
    "held_after_review": S.HELD_AFTER_REVIEW_SQL,
    "correction_changes": S.CORRECTION_CHANGES_SQL,
    "review_turnaround": S.REVIEW_TURNAROUND_SQL,
    "daily_quality_report": S.DAILY_QUALITY_REPORT_SQL,
    "resolution_counts": S.RESOLUTION_COUNTS_SQL,
    "flow_reconciliation": S.FLOW_RECONCILIATION_SQL,
    "weekly_listing_trend": S.WEEKLY_LISTING_TREND_SQL,
    "vin_attribute_conflicts": S.VIN_ATTRIBUTE_CONFLICTS_SQL,
    "vin_price_history": S.VIN_PRICE_HISTORY_SQL,
    "vin_price_timeline": S.VIN_PRICE_TIMELINE_SQL,
    "price_change_events": S.PRICE_CHANGE_EVENTS_SQL,
    "price_direction_changes": S.PRICE_DIRECTION_CHANGES_SQL,
    "repost_activity": S.REPOST_ACTIVITY_SQL,
    "regional_inventory_summary": S.REGIONAL_INVENTORY_SUMMARY_SQL,
    "make_model_catalog": S.MAKE_MODEL_CATALOG_SQL,
    "price_band_histogram": S.PRICE_BAND_HISTOGRAM_SQL,
    "market_price_by_model_year": S.MARKET_PRICE_BY_MODEL_YEAR_SQL,
    "make_share_by_state": S.MAKE_SHARE_BY_STATE_SQL,
    "inventory_freshness": S.INVENTORY_FRESHNESS_SQL,
    "inventory_geo_grid": S.INVENTORY_GEO_GRID_SQL,
    "search_inventory": S.SEARCH_INVENTORY_SQL,
    "loan_payment_quotes": S.LOAN_PAYMENT_QUOTES_SQL,
    "affordable_inventory": S.AFFORDABLE_INVENTORY_SQL,
    "comparable_vehicles": S.COMPARABLE_VEHICLES_SQL,
    "append_review_decisions": S.APPEND_REVIEW_DECISIONS_SQL,
    "stale_inventory_listings": S.STALE_INVENTORY_LISTINGS_SQL,
    "dealer_placeholder_share": S.DEALER_PLACEHOLDER_SHARE_SQL,
    "reviewer_scorecard": S.REVIEWER_SCORECARD_SQL,
    "suggest_missing_vins": S.SUGGEST_MISSING_VINS_SQL,
    "repost_waiting_times": S.REPOST_WAITING_TIMES_SQL,
}

# The flow's core datasets are also checked on the table copy with NULLs,
# repeated rows and repeated keys.
ODD_CASES = ["staged_listings", "repaired_listings", "classified_listings", "latest_review_per_listing",
             "build_listing_warehouse", "audit_queue", "listing_fact", "run_listing_checks",
             "raw_column_profile", "search_inventory", "affordable_inventory", "vin_price_history",
             "reviewer_scorecard", "suggest_missing_vins", "repost_waiting_times"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the sample folders")
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])
