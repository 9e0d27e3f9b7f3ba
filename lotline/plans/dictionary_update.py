"""Bring a committed warehouse up to date after the make dictionary changed.

The dictionary only matters for listings delivered without a make. These are
repaired anew and compared with the stored result. Every table then gives up
the rows of the listings that changed and takes their new ones. A vehicle that
loses its shown listing that way shows its next best one again.

Tables split into buckets are rewritten only where changed listings or vehicles
fall; build the warehouse with ``listing_buckets`` for that. The update commits
as one new run. If nothing changes, there is no new run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.plans.flow import FlowInputs, classified, decisions
from lotline.plans.policy import DEFAULT, Policy
from lotline.plans.replacement import replace_listings
from lotline.schemas import CLASSIFIED_COLUMNS
from lotline.sources.store import Run, TableStore

CHANGES = "dictionary_changes"


def _changed_listings(base: Run, inputs: FlowInputs, policy: Policy) -> DataFrame:
    """Classified rows of the listings whose make or model differs from the stored one, with both old values."""
    without_make = inputs.listings.where(F.col("manufacturer").isNull())
    repaired = classified(FlowInputs(without_make, inputs.reviews, inputs.dictionary), policy)
    stored = base.read("classified_listings").select("listing_id", F.col("make").alias("old_make"), F.col("model").alias("old_model"))
    same = F.col("make").eqNullSafe(F.col("old_make")) & F.col("model").eqNullSafe(F.col("old_model"))
    return repaired.join(stored, "listing_id").where(~same)


def _report(changed: DataFrame, old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    admitted = lambda fact, name: fact.select("listing_id", F.lit(True).alias(name))
    rows = changed.join(admitted(old_fact, "_before"), "listing_id", "left").join(admitted(new_fact, "_after"), "listing_id", "left")
    return rows.select(
        "listing_id",
        "old_make",
        F.col("make").alias("new_make"),
        "old_model",
        F.col("model").alias("new_model"),
        F.coalesce("_before", F.lit(False)).alias("old_admitted"),
        F.coalesce("_after", F.lit(False)).alias("new_admitted"),
    )


def update_dictionary(store: TableStore, inputs: FlowInputs, policy: Policy = DEFAULT) -> DataFrame:
    """Applies ``inputs.dictionary`` to ``store`` and returns each listing whose make or model changed.

    ``inputs`` holds the listings and decisions that the warehouse was built from.
    """
    base = store.current_run()
    if base is None:
        raise LookupError("update_dictionary needs a committed warehouse")
    run = store.begin()
    changed = run.write(CHANGES, _changed_listings(base, inputs, policy))
    if changed.isEmpty():
        return _report(changed, base.read("listing_fact"), base.read("listing_fact"))

    rows = changed.select(*CLASSIFIED_COLUMNS)
    old_fact, fact = replace_listings(run, base, changed.select("listing_id"), rows, decisions(inputs.reviews, policy), policy)
    store.commit(run)
    return _report(changed, old_fact, fact)
