"""Replaces some listings in all tables of a warehouse, withdrawals included."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotline.operators import history, review
from lotline.plans.policy import DEFAULT, Policy
from lotline.sources.store import Run, ensure_checkpoint_dir


def replace_listings(
    run: Run, base: Run, keys: DataFrame, rows: DataFrame, current_reviews: DataFrame, policy: Policy = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Writes every table of ``run``: ``base``'s tables with the listings of ``keys`` routed anew.

    ``keys`` holds each touched listing_id once, ``rows`` their classified rows
    and ``current_reviews`` their current decisions. Only the buckets in which
    touched listings and vehicles fall are rewritten. A vehicle that loses its
    listing shows its next one, or leaves the inventory. Returns the touched
    listings' fact rows before and after.
    """
    ensure_checkpoint_dir(run.store.spark)
    audit = review.audit_queue(rows, current_reviews).checkpoint()
    resolved = review.resolved_listings(audit)
    fact = review.listing_fact(rows, resolved, policy.blank_make_blocks).checkpoint()
    new = {
        "classified_listings": rows,
        "audit_queue": audit,
        "quarantine_listings": review.quarantine(audit),
        "resolved_listings": resolved,
        "listing_fact": fact,
    }
    for name, replacement in new.items():
        run.replace_rows(name, base, keys, replacement, "listing_id")

    before = base.rows_of("listing_fact", keys, "listing_id").checkpoint()
    # only vehicles that lost a fact row need a look at all of their listings
    losing = before.select("vin").distinct()
    vins = losing.union(fact.select("vin")).distinct().checkpoint()
    candidates = fact.unionByName(base.rows_of("consumer_inventory", vins, "vin").join(losing, "vin", "left_anti").select(*fact.columns))
    if not before.isEmpty():
        candidates = candidates.unionByName(run.read("listing_fact").join(losing, "vin", "left_semi").select(*fact.columns))
    run.replace_rows("consumer_inventory", base, vins, history.latest_per_vin(candidates, policy.null_dates_first), "vin")
    return before, fact
