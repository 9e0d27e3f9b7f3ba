"""One job per published dataset or report, each a function of
``(spark, source_dir)`` where ``source_dir`` holds the input tables as
``<name>.parquet`` (car_listings, listing_reviews, make_dictionary,
shopper_searches).

Jobs that publish tables (the audit queue, quarantine,
resolved listings, listing fact and consumer inventory) build the warehouse
into a fresh store under the session's ``spark.checkpoint.dir`` and return the
requested table read back from the committed run. Reports store the classified
listings there and evaluate the rest of the flow lazily from them, so each
report reads the raw listings once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import checks, linkage, nearby, outcome_model, repair, reports, review, search, sketches, suggestions, timeline, trends
from lotline.plans import flow
from lotline.plans.warehouse import PUBLISHED, REVIEW_TABLES, build_warehouse
from lotline.sources import csv_files, tables
from lotline.sources.decisions import DecisionStore
from lotline.sources.store import TableStore, fresh_folder


def _inputs(spark: SparkSession, source_dir: str) -> flow.FlowInputs:
    return flow.FlowInputs.from_dir(spark, source_dir)


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """df written to a fresh folder and read back, for jobs that read it more than once."""
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _evaluated(spark: SparkSession, source_dir: str) -> flow.FlowOutputs:
    """Every dataset of the flow, from classified listings stored once."""
    i = _inputs(spark, source_dir)
    return flow.evaluate(i, stored=_stored(spark, flow.classified(i), "classified"))


def published(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Build and commit the warehouse, then read ``table`` from that run.

    Review-side tables only need the review half of the build.
    """
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    wanted = REVIEW_TABLES if table in REVIEW_TABLES else PUBLISHED
    run = build_warehouse(_inputs(spark, source_dir), store, tables=wanted)
    return run.read(table)


# ---------------------------------------------------------------- the flow


def staged_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.staged(_inputs(spark, source_dir))


def load_make_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.dictionary(_inputs(spark, source_dir))


def make_prefix_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return repair.prefix_matches(flow.staged(i), flow.dictionary(i))


def repaired_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.repaired(_inputs(spark, source_dir))


def price_quality_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.priced(_inputs(spark, source_dir))


def classified_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.classified(_inputs(spark, source_dir))


def latest_review_per_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.current_reviews(_inputs(spark, source_dir))


def audit_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "audit_queue")


def quarantine_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "quarantine_listings")


def resolved_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "resolved_listings")


def listing_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "listing_fact")


def consumer_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir, "consumer_inventory")


def build_listing_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild everything; returns the consumer inventory of the committed run."""
    return published(spark, source_dir, "consumer_inventory")


def listing_rank_by_vin(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.listing_rank_by_vin(_evaluated(spark, source_dir).fact)


# ---------------------------------------------------------------- checks


def run_listing_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen assertions over a fresh build.

    The staged-dataset checks read the stored classified listings: one row per
    staged row with listing_id and title_status unchanged, so the results are
    the staged ones without staging the raw table a second time.
    """
    i = _inputs(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    run = build_warehouse(i, store)
    return checks.run_checks(
        run.read("classified_listings"), run.read("listing_fact"), run.read("consumer_inventory")
    )


def check_unique_listing_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return checks.unique_listing_id_report(out.classified, out.fact, out.inventory)


def check_not_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return checks.not_null_report(out.classified, out.fact, out.inventory)


def check_resolution_values(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = _evaluated(spark, source_dir).fact
    return checks.check_accepted_values(fact, "record_resolution", review.RESOLUTIONS)


def check_inventory_positive_price(spark: SparkSession, source_dir: str) -> DataFrame:
    inv = _evaluated(spark, source_dir).inventory
    return checks.check_positive(inv, "listing_price").select("listing_id", "vin", "listing_price")


def check_inventory_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    inv = _evaluated(spark, source_dir).inventory
    return checks.check_coordinates(inv).select("listing_id", "vin", "latitude", "longitude")


def check_staged_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    from lotline.operators.standardize import EXCLUDED_TITLES

    staged = flow.staged(_inputs(spark, source_dir))
    return checks.check_excluded_values(staged, "title_status", EXCLUDED_TITLES).select(
        "listing_id", "title_status"
    )


def check_inventory_vin_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    inv = _evaluated(spark, source_dir).inventory
    return checks.count_by(inv, "vin").where("occurrences > 1").withColumnRenamed("occurrences", "rows")


def check_review_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.review_status_report(tables.scan_reviews(spark, source_dir))


# ---------------------------------------------------------------- raw and staging reports


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.raw_column_profile(tables.scan_listings(spark, source_dir))


def title_filter_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.title_filter_report(tables.scan_listings(spark, source_dir))


def raw_duplicate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.raw_duplicate_records(tables.scan_listings(spark, source_dir))


def vin_variant_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vin_variant_groups(flow.staged(_inputs(spark, source_dir)))


def make_repair_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    staged, dictionary = _stored(spark, flow.staged(i), "staged"), flow.dictionary(i)
    return reports.make_repair_coverage(staged, dictionary, repair.prefix_matches(staged, dictionary))


def unknown_make_report(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return reports.unknown_make_report(flow.staged(i), flow.dictionary(i))


def approx_distinct_vins_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_vins_by_state(flow.staged(_inputs(spark, source_dir)))


# ---------------------------------------------------------------- review reports


def audit_issue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.audit_issue_summary(_evaluated(spark, source_dir).audit)


def review_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.review_backlog(_evaluated(spark, source_dir).audit)


def held_after_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.held_after_review(_evaluated(spark, source_dir).resolved)


def review_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted decisions for pending audit rows, learned from decided ones."""
    return outcome_model.review_outcome_predictions(_stored(spark, _evaluated(spark, source_dir).audit, "audit-queue"))


def correction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.correction_changes(_evaluated(spark, source_dir).audit)


def review_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.review_turnaround(_evaluated(spark, source_dir).audit)


def daily_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return reports.daily_quality_report(out.classified, out.audit, out.quarantine, out.fact)


def resolution_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return reports.resolution_counts(out.fact, out.inventory)


def flow_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    run = build_warehouse(i, store)
    return reports.flow_reconciliation(
        i.listings,
        run.read("classified_listings"),
        run.read("audit_queue"),
        run.read("quarantine_listings"),
        run.read("resolved_listings"),
        run.read("listing_fact"),
        run.read("consumer_inventory"),
    )


def reviewer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reviewer_scorecard(tables.scan_votes(spark, source_dir))


def suggest_missing_vins(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return suggestions.missing_vins(out.audit, out.fact)


def suggest_make_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    i = _inputs(spark, source_dir)
    return suggestions.make_spellings(flow.repaired(i), flow.dictionary(i))


# ---------------------------------------------------------------- fact and history reports


def weekly_listing_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_listing_trend(_evaluated(spark, source_dir).fact)


def dealer_placeholder_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dealer_placeholder_share(_evaluated(spark, source_dir).fact)


def vin_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vin_attribute_conflicts(_evaluated(spark, source_dir).fact)


def vin_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vin_price_history(_evaluated(spark, source_dir).fact)


def vin_price_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return reports.vin_price_timeline(out.inventory, out.fact)


def price_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_change_events(_evaluated(spark, source_dir).fact)


def price_direction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_direction_changes(_evaluated(spark, source_dir).fact)


def repost_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repost_activity(_evaluated(spark, source_dir).fact)


def approx_top_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.top_models(_evaluated(spark, source_dir).fact)


def inventory_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which listing the inventory showed for each vehicle on every past day."""
    i = _inputs(spark, source_dir)
    versions = timeline.fact_versions(flow.classified(i), i.reviews, timeline.arrivals(i.listings))
    return timeline.inventory_history(_stored(spark, versions, "fact-versions"))


def repost_waiting_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long vehicles of each make go without being listed again."""
    return trends.repost_waiting_times(_stored(spark, _evaluated(spark, source_dir).fact, "listing-fact"))


def link_placeholder_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely vehicle behind each admitted listing with the placeholder VIN."""
    return linkage.link_placeholder_listings(_stored(spark, _evaluated(spark, source_dir).fact, "fact"))


def quality_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting changes in each state's share of problem listings."""
    return trends.quality_shifts(flow.classified(_inputs(spark, source_dir)))


# ---------------------------------------------------------------- inventory reports


def regional_inventory_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.regional_inventory_summary(_evaluated(spark, source_dir).inventory)


def make_model_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.make_model_catalog(_evaluated(spark, source_dir).inventory)


def price_band_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_band_histogram(_evaluated(spark, source_dir).inventory)


def market_price_by_model_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.market_price_by_model_year(_evaluated(spark, source_dir).inventory)


def make_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.make_share_by_state(_evaluated(spark, source_dir).inventory)


def inventory_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _evaluated(spark, source_dir)
    return reports.inventory_freshness(out.inventory, out.fact)


def stale_inventory_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles shown with an older listing while a newer one waits in review."""
    out = _evaluated(spark, source_dir)
    return reports.stale_inventory_listings(out.inventory, out.audit, out.fact)


def inventory_geo_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_geo_grid(_evaluated(spark, source_dir).inventory)


def approx_price_quantiles_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles_by_make(_evaluated(spark, source_dir).inventory)


# ---------------------------------------------------------------- shopper searches


def search_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    inv = _evaluated(spark, source_dir).inventory
    return search.search_inventory(tables.scan_searches(spark, source_dir), inv)


def loan_payment_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    inv = _evaluated(spark, source_dir).inventory
    searches = tables.scan_searches(spark, source_dir)
    return search.loan_payment_quotes(search.search_inventory(searches, inv), searches)


def affordable_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    inv = _evaluated(spark, source_dir).inventory
    return search.affordable_inventory(tables.scan_searches(spark, source_dir), inv)


def comparable_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inventory vehicle's five nearest vehicles of the same make and model."""
    return nearby.comparable_vehicles(_evaluated(spark, source_dir).inventory)


# ---------------------------------------------------------------- sinks


def export_fact_csv_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the listing fact as header-led CSV parts of at most ~240 MiB."""
    fact = _evaluated(spark, source_dir).fact
    return csv_files.export_csv_parts(fact, fresh_folder(spark, "fact-csv"), "listing_id")


def append_review_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the review log as one batch to a new decision store; return the store."""
    store = DecisionStore(spark, fresh_folder(spark, "decisions"))
    store.append(tables.scan_reviews(spark, source_dir), "first")
    return store.read()
