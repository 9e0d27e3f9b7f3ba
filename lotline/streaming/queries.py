"""Streaming queries of the flow.

Each ``start_*`` function takes a streaming DataFrame and output/checkpoint
locations and returns the started ``StreamingQuery``; ``run_to_end`` drives a
query over everything available and stops it (for scheduled catch-up runs).

Keyed stores (current decisions, the inventory, per-day counts) are tables
bucketed by a hash of their key; each micro-batch rewrites only the buckets
its rows touch and commits a new run that reuses all other buckets.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.text import is_blank
from lotline.operators import history, repair, review, standardize
from lotline.operators.classify import classify_mileages, classify_prices
from lotline.schemas import CLASSIFIED_COLUMNS, FACT_COLUMNS, RAW_LISTINGS
from lotline.sources.store import TableStore, bucket_of


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input, then check for errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _append(df: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


# ---------------------------------------------------------------- landing and classification


def unique_raw(feed: DataFrame) -> DataFrame:
    """The raw feed with each id kept once, however late its copy arrives.

    The state store remembers every delivered id (no watermark: a copy may come
    days later), so its size grows with the number of distinct ids.
    """
    return feed.dropDuplicates(["id"]).select(*[f.name for f in RAW_LISTINGS.fields])


def start_raw_landing(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _append(unique_raw(feed), table_path, checkpoint, available_now)


def classify_feed(feed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Stage, de-duplicate, repair and classify a raw feed (dictionary is static)."""
    kept = standardize.kept_rows(feed).dropDuplicates(["listing_id"])
    staged = standardize.recase(kept)
    repaired = repair.repair_listings(staged, dictionary)
    return classify_mileages(classify_prices(repaired)).select(*CLASSIFIED_COLUMNS)


def start_classified_listings(
    feed: DataFrame, dictionary: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return _append(classify_feed(feed, dictionary), table_path, checkpoint, available_now)


def start_flagged_listings(
    feed: DataFrame, dictionary: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each newly classified listing with at least one issue (flags included)."""
    flagged = review.with_flags(classify_feed(feed, dictionary)).where(review.any_flag())
    return _append(flagged, table_path, checkpoint, available_now)


def attach_decisions(flagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """The audit queue: flagged listings with their current decisions as of now."""
    return review.audit_queue(flagged, review.latest_reviews(reviews))


# ---------------------------------------------------------------- keyed stores via foreachBatch


@dataclass(frozen=True)
class KeyedTable:
    """A table of ``store`` holding one row per ``key``, stored in ``buckets`` hash buckets.

    Each bucket is its own folder, so a micro-batch rewrites only the buckets
    its keys fall into and the new run reuses every other bucket's files.
    """

    store: TableStore
    name: str
    key: str
    buckets: int = 64

    def bucket(self) -> Column:
        return bucket_of(self.key, self.buckets)


def _epoch_tag(target: KeyedTable, checkpoint: str, epoch_id: int) -> str:
    """Names a micro-batch: its number counts only within one checkpoint and table."""
    stream = hashlib.sha256(f"{checkpoint}\n{target.name}".encode()).hexdigest()[:16]
    return f"epoch-{stream}-{epoch_id:012d}-"


def _epoch_committed(store: TableStore, tag: str) -> bool:
    return store.committed_runs().where(F.col("run_id").startswith(tag)).limit(1).count() > 0


def _begin_epoch(store: TableStore, tag: str):
    run = store.begin()
    run.run_id = f"{tag}{run.run_id}"
    return run


def keyed_merge(target: KeyedTable, prepare, combine, checkpoint: str) -> callable:
    """A foreachBatch function merging each micro-batch into ``target``.

    ``prepare(batch)`` gives the rows the batch contributes, keyed by the
    table's key; ``combine(current, delta)`` merges them with the stored rows
    of the touched buckets (``current`` is None when there are none). The
    result is committed as a new run tagged with the checkpoint, the table and
    the micro-batch id, so a replayed micro-batch is skipped and several streams
    can share a store.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        store = target.store
        tag = _epoch_tag(target, checkpoint, epoch_id)
        if _epoch_committed(store, tag):
            return
        delta = prepare(batch).persist()
        try:
            if delta.isEmpty():
                return
            base = store.current_run()
            run = _begin_epoch(store, tag)
            if base is not None:
                run.parts.update({k: list(v) for k, v in base.parts.items()})
                run.schemas.update(base.schemas)
                run.buckets.update(base.buckets)
            run.merge_bucketed(target.name, base, delta, target.key, target.buckets, combine)
            store.commit(run)
        finally:
            delta.unpersist()

    return apply


def start_keyed_merge(stream: DataFrame, target: KeyedTable, prepare, combine, checkpoint: str,
                      available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(keyed_merge(target, prepare, combine, checkpoint))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def as_is(batch: DataFrame) -> DataFrame:
    return batch


def merge_decisions(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Keep, per listing, the later of the stored and the arriving decisions."""
    rows = delta if current is None else current.unionByName(delta)
    return review.latest_reviews(rows)


def admitted_rows(reviews: DataFrame):
    """Prepare function for the inventory: the fact rows a batch of classified listings yields."""
    decisions = review.latest_reviews(reviews)

    def prepare(classified_batch: DataFrame) -> DataFrame:
        audit = review.audit_queue(classified_batch, decisions)
        return review.listing_fact(classified_batch, review.resolved_listings(audit))

    return prepare


def merge_inventory(null_dates_first: bool = True):
    """Combine function for the inventory: keep each vin's latest fact row."""

    def combine(current: DataFrame | None, fact: DataFrame) -> DataFrame:
        rows = fact if current is None else current.select(*FACT_COLUMNS).unionByName(fact)
        return history.latest_per_vin(rows, null_dates_first)

    return combine


# ---------------------------------------------------------------- per-day counts


def daily_quality_counts(classified: DataFrame) -> DataFrame:
    """Per posting day: listings and their issue counts (a stateful aggregation)."""
    return classified.groupBy(F.to_date("posting_date").alias("posting_day")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("price_quality_status") != "accepted", F.lit(1))).alias("price_issues"),
        F.count(F.when(F.col("mileage_quality_status") != "accepted", F.lit(1))).alias("mileage_issues"),
        F.count(F.when(F.col("model_quality_status") != "accepted", F.lit(1))).alias("model_issues"),
        F.count(F.when(is_blank(F.col("vin")), F.lit(1))).alias("vin_issues"),
    )


def merge_day_counts(current: DataFrame | None, updated_days: DataFrame) -> DataFrame:
    """Replace the rows of the days a micro-batch updated (NULL day included)."""
    if current is None:
        return updated_days
    kept = current.join(updated_days.select(F.col("posting_day").alias("_day")),
                        current["posting_day"].eqNullSafe(F.col("_day")), "left_anti")
    return kept.unionByName(updated_days)
