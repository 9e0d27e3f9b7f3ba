"""The listing flow as lazy DataFrames, from raw inputs to the inventory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotline.operators import classify, history, repair, review, standardize
from lotline.plans.policy import DEFAULT, Policy
from lotline.schemas import CLASSIFIED_COLUMNS
from lotline.sources import tables


@dataclass
class FlowInputs:
    """The three inputs of the flow, already conformed to their schemas."""

    listings: DataFrame
    reviews: DataFrame
    dictionary: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "FlowInputs":
        return cls(
            tables.scan_listings(spark, source_dir),
            tables.scan_reviews(spark, source_dir),
            tables.scan_dictionary(spark, source_dir),
        )


def staged(inputs: FlowInputs) -> DataFrame:
    return standardize.stage_listings(inputs.listings)


def dictionary(inputs: FlowInputs, policy: Policy = DEFAULT) -> DataFrame:
    if policy.clean_dictionary:
        return repair.clean_dictionary(inputs.dictionary)
    return repair.raw_dictionary_entries(inputs.dictionary)


def repaired(inputs: FlowInputs, policy: Policy = DEFAULT) -> DataFrame:
    return repair.repair_listings(staged(inputs), dictionary(inputs, policy), policy.clean_dictionary)


def priced(inputs: FlowInputs, policy: Policy = DEFAULT) -> DataFrame:
    return classify.classify_prices(repaired(inputs, policy))


def classified(inputs: FlowInputs, policy: Policy = DEFAULT) -> DataFrame:
    return classify.classify_mileages(priced(inputs, policy)).select(*CLASSIFIED_COLUMNS)


def decisions(reviews: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """The decisions joined to the audit queue: the current one per listing, or all."""
    return review.latest_reviews(reviews) if policy.latest_review_only else review.all_reviews(reviews)


def current_reviews(inputs: FlowInputs, policy: Policy = DEFAULT) -> DataFrame:
    return decisions(inputs.reviews, policy)


@dataclass
class FlowOutputs:
    """Every dataset of one evaluation of the flow (lazy unless read from a run)."""

    classified: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    resolved: DataFrame
    fact: DataFrame
    inventory: DataFrame


def evaluate(inputs: FlowInputs, policy: Policy = DEFAULT, stored: DataFrame | None = None) -> FlowOutputs:
    """The whole flow as lazy frames, for reports.

    Several outputs read the classified listings. Where the caller has them
    stored, pass them as ``stored``, and the raw listings aren't read again.
    """
    c = classified(inputs, policy) if stored is None else stored
    audit = review.audit_queue(c, current_reviews(inputs, policy))
    resolved = review.resolved_listings(audit)
    fact = review.listing_fact(c, resolved, policy.blank_make_blocks)
    return FlowOutputs(
        classified=c,
        audit=audit,
        quarantine=review.quarantine(audit),
        resolved=resolved,
        fact=fact,
        inventory=history.latest_per_vin(fact, policy.null_dates_first),
    )
