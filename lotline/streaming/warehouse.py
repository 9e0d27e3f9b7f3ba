"""The whole warehouse kept current from two live feeds: raw listings and review decisions.

Both feeds are one stream, so that one writer commits each micro-batch as one
run. A batch touches the listings that arrived or were decided on. Only these
are routed anew, with their current decisions, and only the parts of the tables
that hold them are rewritten. Every listing's current decision is a table of its
own, in which a decision waits for a listing that hasn't arrived, however long.

Arrival order, batching, re-delivered rows and restarts don't change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline import schemas
from lotline.operators import review
from lotline.plans.flow import FlowInputs, classified
from lotline.plans.replacement import replace_listings
from lotline.plans.warehouse import build_warehouse
from lotline.sources.store import TableStore
from lotline.streaming.queries import KeyedTable, _begin_epoch, _epoch_committed, _epoch_tag

DECISIONS = "current_decisions"


def both_feeds(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """One stream of rows that hold either a listing or a decision."""
    listing = listings.select(F.struct(*listings.columns).alias("listing"))
    decision = reviews.select(F.struct(*reviews.columns).alias("decision"))
    return listing.unionByName(decision, allowMissingColumns=True)


def start_warehouse(
    listings: DataFrame, reviews: DataFrame, dictionary: DataFrame, store: TableStore, checkpoint: str, buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Keeps ``store``'s tables up to date; ``dictionary`` is the static make dictionary, uncleaned."""
    spark = store.spark
    target = KeyedTable(store, DECISIONS, "listing_id", buckets)
    if store.current_run() is None:
        empty = lambda schema: spark.createDataFrame([], schema)
        build_warehouse(FlowInputs(empty(schemas.RAW_LISTINGS), empty(schemas.REVIEWS), dictionary), store, buckets=buckets, listing_buckets=buckets)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(target, checkpoint, epoch_id)
        if _epoch_committed(store, tag):
            return
        base, run = store.current_run(), _begin_epoch(store, tag)
        decided = review.latest_reviews(batch.where("decision is not null").select("decision.*")).checkpoint()
        merged = lambda current, new: review.latest_reviews(new if current is None else current.unionByName(new))
        run.merge_bucketed(DECISIONS, base if DECISIONS in base.schemas else None, decided, "listing_id", buckets, merged)
        run.schemas.setdefault(DECISIONS, decided.schema.json())

        arrived = classified(FlowInputs(batch.where("listing is not null").select("listing.*"), decided, dictionary)).checkpoint()
        keys = arrived.select("listing_id").union(decided.select("listing_id")).distinct().checkpoint()
        # a stored listing stays as it is; what arrives again is a copy
        stored = base.rows_of("classified_listings", keys, "listing_id").select(*arrived.columns)
        rows = stored.unionByName(arrived.join(stored.select("listing_id"), "listing_id", "left_anti").select(*arrived.columns)).checkpoint()
        replace_listings(run, base, keys, rows, run.rows_of(DECISIONS, keys, "listing_id"))
        store.commit(run)

    writer = both_feeds(listings, reviews).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
