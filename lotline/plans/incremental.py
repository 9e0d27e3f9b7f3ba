"""Merge a batch of new raw listings into a committed warehouse.

Staging, repair, classification, review routing and release are decided per
listing, so only the new listings are processed: those whose id the warehouse
already holds are skipped (re-delivered copies), the rest are classified, and
their audit, quarantine, resolved and fact rows are added as new parts of the
existing tables. The inventory is re-ranked from the old inventory plus the
new fact rows, which is exact because the latest row of a vin among old and
new rows is the latest of (old latest, new rows); only the vin hash buckets
the new rows fall into are re-ranked and rewritten, unless the inventory has
outgrown its buckets and gets more of them. The merge commits as one
new run, so a stopped merge leaves the previous run current, and merging the
same batch again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotline.operators import history, review
from lotline.plans.flow import FlowInputs, classified, decisions
from lotline.plans.policy import DEFAULT, Policy
from lotline.sources.store import ROWS_PER_BUCKET, Run, TableStore


def merge_listings(
    store: TableStore,
    new_listings: DataFrame,
    reviews: DataFrame,
    dictionary: DataFrame,
    policy: Policy = DEFAULT,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> Run:
    """Classify and route ``new_listings`` and commit them into ``store``'s tables."""
    base = store.current_run()
    if base is None:
        raise LookupError("merge_listings needs a committed warehouse to merge into")
    known = base.read("classified_listings").select("listing_id")
    fresh = classified(FlowInputs(new_listings, reviews, dictionary), policy).join(known, "listing_id", "left_anti")

    run = store.begin()
    new_classified = run.extend("classified_listings", base, fresh)
    new_audit = run.extend(
        "audit_queue", base, review.audit_queue(new_classified, decisions(reviews, policy))
    )
    run.extend("quarantine_listings", base, review.quarantine(new_audit))
    new_resolved = run.extend("resolved_listings", base, review.resolved_listings(new_audit))
    new_fact = run.extend("listing_fact", base, review.listing_fact(new_classified, new_resolved, policy.blank_make_blocks))

    def rerank(current: DataFrame | None, fact_rows: DataFrame) -> DataFrame:
        rows = fact_rows if current is None else current.unionByName(fact_rows)
        return history.latest_per_vin(rows, policy.null_dates_first)

    # The bucket count recorded with the base run is the start; 1 only for a base without one.
    run.merge_bucketed("consumer_inventory", base, new_fact, "vin", 1, rerank, rows_per_bucket)
    store.commit(run)
    return run
