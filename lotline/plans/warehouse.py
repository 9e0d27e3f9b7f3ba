"""Build and publish every dataset of the flow as one atomic run.

The classified listings are written once and read twice (audit side and
automated side of the fact), so the raw table is scanned and de-duplicated a
single time; each later table reads its stored inputs, which also cuts the
lineage between stages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from lotline.operators import history, review
from lotline.plans.flow import FlowInputs, FlowOutputs, classified, decisions
from lotline.plans.policy import DEFAULT, Policy
from lotline.sources.store import ROWS_PER_BUCKET, Run, TableStore

PUBLISHED = (
    "classified_listings",
    "audit_queue",
    "quarantine_listings",
    "resolved_listings",
    "listing_fact",
    "consumer_inventory",
)


REVIEW_TABLES = ("audit_queue", "quarantine_listings", "resolved_listings")

def inventory_buckets(fact_rows: int) -> int:
    """Hash buckets of vin that the inventory is stored in, so that a merge rewrites only those its listings fall into."""
    return max(1, -(-fact_rows // ROWS_PER_BUCKET))


def build_warehouse(
    inputs: FlowInputs,
    store: TableStore,
    policy: Policy = DEFAULT,
    reviews: DataFrame | None = None,
    tables: tuple = PUBLISHED,
    buckets: int | None = None,
    listing_buckets: int | None = None,
) -> Run:
    """Rebuild the outputs from the inputs and commit them together.

    ``reviews`` replaces ``inputs.reviews`` (e.g. the durable decision store).
    ``tables`` limits the build to the review side (audit queue, quarantine,
    resolved listings) when the fact and inventory are not wanted. ``buckets``
    fixes the inventory's bucket count (by default it follows the fact's size).
    ``listing_buckets`` splits the other tables by listing_id too, at the price
    of a shuffle for each, so that updates rewrite only a part of them.
    Review decisions are only read, never written.
    """
    run = store.begin()

    def write(name: str, df: DataFrame) -> DataFrame:
        return run.write_bucketed(name, df, "listing_id", listing_buckets) if listing_buckets else run.write(name, df)

    current = decisions(reviews if reviews is not None else inputs.reviews, policy)
    full = any(t in tables for t in ("classified_listings", "listing_fact", "consumer_inventory"))
    if full:
        c = write("classified_listings", classified(inputs, policy))
        audit = write("audit_queue", review.audit_queue(c, current))
    else:
        audit = write("audit_queue", review.audit_queue(classified(inputs, policy), current))
    # Quarantine and resolved listings both only read the audit queue: write them concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        quarantined = pool.submit(write, "quarantine_listings", review.quarantine(audit))
        resolving = pool.submit(write, "resolved_listings", review.resolved_listings(audit))
        quarantined.result()
        resolved = resolving.result()
    if full:
        fact = write("listing_fact", review.listing_fact(c, resolved, policy.blank_make_blocks))
        # Counting a stored Parquet table reads only its footers.
        n = buckets or inventory_buckets(fact.count())
        run.write_bucketed("consumer_inventory", history.latest_per_vin(fact, policy.null_dates_first), "vin", n)
    base = None if full else store.current_run()
    if base is not None:
        # the tables that weren't rebuilt stay published
        for name in base.parts.keys() - run.parts.keys():
            run.parts[name], run.schemas[name] = base.parts[name], base.schemas[name]
            run.buckets |= {name: base.buckets[name]} if name in base.buckets else {}
    store.commit(run)
    return run


def outputs_of(run: Run) -> FlowOutputs:
    """The stored datasets of a committed run."""
    return FlowOutputs(
        classified=run.read("classified_listings"),
        audit=run.read("audit_queue"),
        quarantine=run.read("quarantine_listings"),
        resolved=run.read("resolved_listings"),
        fact=run.read("listing_fact"),
        inventory=run.read("consumer_inventory"),
    )
