"""The review loop: current decisions, audit queue, quarantine, corrections,
rechecks, release gates and the listing fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.rules import (
    ACCEPTED,
    RECHECK_MILEAGE_LIMIT,
    classify_mileage,
    classify_model,
    classify_price,
    flag_blank,
    flag_not_accepted,
)
from lotline.functions.text import is_blank
from lotline.schemas import (
    AUDIT_COLUMNS,
    CLASSIFIED_COLUMNS,
    FACT_COLUMNS,
    LISTING_COLUMNS,
    RESOLVED_COLUMNS,
    REVIEW_COLUMNS,
)

PENDING, APPROVED, UPDATED, REJECTED = "pending", "approved", "updated", "rejected"
AUTOMATED = "automated"
REVIEW_STATUSES = (PENDING, APPROVED, UPDATED, REJECTED)
RESOLUTIONS = (AUTOMATED, APPROVED, UPDATED)

# (corrected column, listing column it replaces); the corrected title status is
# kept for the record but never applied.
CORRECTIONS = [
    ("corrected_listing_price", "listing_price"),
    ("corrected_vin", "vin"),
    ("corrected_make", "make"),
    ("corrected_model", "model"),
    ("corrected_mileage", "mileage"),
]

FLAGS = {
    "has_vin_issue": lambda: flag_blank(F.col("vin")),
    "has_make_issue": lambda: flag_blank(F.col("make")),
    "has_model_issue": lambda: flag_not_accepted(F.col("model_quality_status")),
    "has_price_issue": lambda: flag_not_accepted(F.col("price_quality_status")),
    "has_mileage_issue": lambda: flag_not_accepted(F.col("mileage_quality_status")),
}


def decision_order() -> Column:
    """Sort key of a decision; the larger one is the current decision.

    Latest ``reviewed_at`` first (NULL counts as earliest), then the remaining
    columns in table order, each descending with NULL last. Spark orders struct
    fields ascending with NULL first, so ``max`` of this struct implements
    exactly that, and exact repeats compare equal.
    """
    return F.struct("reviewed_at", *[c for c in REVIEW_COLUMNS if c != "reviewed_at"])


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One current decision per non-NULL listing_id, all ten columns unchanged."""
    current = (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.max(decision_order()).alias("_d"))
    )
    return current.select("listing_id", *[F.col(f"_d.{c}").alias(c) for c in REVIEW_COLUMNS])


def with_flags(classified: DataFrame) -> DataFrame:
    return classified.withColumns({name: make() for name, make in FLAGS.items()})


def any_flag() -> Column:
    total = None
    for name in FLAGS:
        total = F.col(name) if total is None else total + F.col(name)
    return total > 0


def _present(col: str, blank_blocks: bool) -> Column:
    return ~is_blank(F.col(col)) if blank_blocks else F.col(col).isNotNull()


def is_clean(blank_blocks: bool = True) -> Column:
    """A classified row admitted without review: all statuses accepted, vin and make present.

    With ``blank_blocks`` off a blank make only needs to be non-NULL.
    """
    return (
        (F.col("model_quality_status") == ACCEPTED)
        & (F.col("price_quality_status") == ACCEPTED)
        & (F.col("mileage_quality_status") == ACCEPTED)
        & ~is_blank(F.col("vin"))
        & _present("make", blank_blocks)
    )


def audit_queue(classified: DataFrame, current_reviews: DataFrame) -> DataFrame:
    """Flagged listings with their current decision ('pending' when none)."""
    flagged = with_flags(classified.select(*CLASSIFIED_COLUMNS)).where(any_flag())
    joined = flagged.join(current_reviews, "listing_id", "left")
    return joined.withColumn(
        "approval_status", F.coalesce(F.col("approval_status"), F.lit(PENDING))
    ).select(*AUDIT_COLUMNS)


def quarantine(audit: DataFrame) -> DataFrame:
    """Audit rows whose decision is exactly 'rejected'."""
    return audit.where(F.col("approval_status") == REJECTED).select(*AUDIT_COLUMNS)


def resolved_listings(audit: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Approved or updated audit rows, corrections applied (updated only), rechecked.

    ``carry`` names further columns that the rows keep.
    """
    reviewed = audit.where(F.col("approval_status").isin(APPROVED, UPDATED))
    updated = F.col("approval_status") == UPDATED
    corrected = reviewed.withColumns(
        {
            target: F.when(updated, F.coalesce(F.col(fix), F.col(target))).otherwise(F.col(target))
            for fix, target in CORRECTIONS
        }
    )
    rechecked = corrected.withColumns(
        {
            "resolved_model_quality_status": classify_model(F.col("model")),
            "resolved_price_quality_status": classify_price(F.col("listing_price")),
            "resolved_mileage_quality_status": classify_mileage(
                F.col("mileage"), RECHECK_MILEAGE_LIMIT
            ),
        }
    )
    return rechecked.select(*RESOLVED_COLUMNS, *carry)


def release_gate(blank_blocks: bool = True) -> Column:
    """Which resolved rows are admitted to the fact.

    'updated' rows must pass every recheck; 'approved' rows override the price
    and mileage thresholds but not a missing or impossible value.
    """
    structural = ~is_blank(F.col("vin")) & _present("make", blank_blocks)
    updated_ok = (
        (F.col("approval_status") == UPDATED)
        & (F.col("resolved_model_quality_status") == ACCEPTED)
        & (F.col("resolved_price_quality_status") == ACCEPTED)
        & (F.col("resolved_mileage_quality_status") == ACCEPTED)
    )
    approved_ok = (
        (F.col("approval_status") == APPROVED)
        & (F.col("listing_price") > 0)
        & ~is_blank(F.col("model"))
        & F.col("mileage").isNotNull()
        & (F.col("mileage") >= 0)
    )
    return structural & (updated_ok | approved_ok)


def held_reason() -> Column:
    """First failing release condition of a resolved row (NULL if released)."""
    updated = F.col("approval_status") == UPDATED
    model_bad = F.when(updated, F.col("resolved_model_quality_status") != ACCEPTED).otherwise(
        is_blank(F.col("model"))
    )
    price_bad = F.when(updated, F.col("resolved_price_quality_status") != ACCEPTED).otherwise(
        F.col("listing_price").isNull() | (F.col("listing_price") <= 0)
    )
    mileage_bad = F.when(updated, F.col("resolved_mileage_quality_status") != ACCEPTED).otherwise(
        F.col("mileage").isNull() | (F.col("mileage") < 0)
    )
    return (
        F.when(is_blank(F.col("vin")), F.lit("vin"))
        .when(is_blank(F.col("make")), F.lit("make"))
        .when(model_bad, F.lit("model"))
        .when(price_bad, F.lit("price"))
        .when(mileage_bad, F.lit("mileage"))
    )


def automated_listings(classified: DataFrame, blank_blocks: bool = True) -> DataFrame:
    return classified.where(is_clean(blank_blocks)).select(
        *LISTING_COLUMNS, F.lit(AUTOMATED).alias("record_resolution")
    )


def released_listings(resolved: DataFrame, blank_blocks: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    return resolved.where(release_gate(blank_blocks)).select(
        *LISTING_COLUMNS, F.col("approval_status").alias("record_resolution"), *carry
    )


def listing_fact(classified: DataFrame, resolved: DataFrame, blank_blocks: bool = True) -> DataFrame:
    """Admitted listings: clean ones automatically plus reviewed ones released."""
    return automated_listings(classified, blank_blocks).unionByName(
        released_listings(resolved, blank_blocks)
    ).select(*FACT_COLUMNS)


def all_reviews(reviews: DataFrame) -> DataFrame:
    """Every logged decision with a listing id, for joining without reduction."""
    return reviews.where(F.col("listing_id").isNotNull()).select("listing_id", *REVIEW_COLUMNS)
