"""Laws of the review round trip and the incremental merge: both give what a
single full build gives, and repeating them changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotline.plans.flow import FlowInputs
from lotline.plans.incremental import merge_listings
from lotline.plans.round_trip import apply_review_batch
from lotline.plans.warehouse import PUBLISHED, REVIEW_TABLES, build_warehouse
from lotline.sources.decisions import DecisionStore
from lotline.sources.store import TableStore


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_merge_equals_full_build(spark, sf001, scratch):
    inputs = FlowInputs.from_dir(spark, sf001)
    cutoff = F.lit("2026-05-01 00:00:00").cast("timestamp_ntz")
    history = inputs.listings.where(F.col("scraped_at") < cutoff)
    batch = inputs.listings.where(F.col("scraped_at") >= cutoff)
    full = build_warehouse(inputs, TableStore(spark, f"{scratch}/full"))

    store = TableStore(spark, f"{scratch}/incremental")
    build_warehouse(FlowInputs(history, inputs.reviews, inputs.dictionary), store)
    merged = merge_listings(store, batch, inputs.reviews, inputs.dictionary)
    for table in ("audit_queue", "quarantine_listings", "listing_fact", "consumer_inventory"):
        assert same(merged.read(table), full.read(table)), table

    again = merge_listings(store, batch, inputs.reviews, inputs.dictionary)
    for table in PUBLISHED:
        assert same(again.read(table), merged.read(table)), table
    assert again.read("listing_fact").groupBy("listing_id").count().where("count > 1").count() == 0


def test_small_merge_rewrites_only_touched_inventory_buckets(spark, sf001, scratch):
    inputs = FlowInputs.from_dir(spark, sf001)
    cutoff = F.lit("2026-05-31 12:00:00").cast("timestamp_ntz")
    history = inputs.listings.where(F.col("scraped_at") < cutoff)
    batch = inputs.listings.where(F.col("scraped_at") >= cutoff)
    store = TableStore(spark, f"{scratch}/small")
    first = build_warehouse(FlowInputs(history, inputs.reviews, inputs.dictionary), store, buckets=256)
    merged = merge_listings(store, batch, inputs.reviews, inputs.dictionary)
    full = build_warehouse(inputs, TableStore(spark, f"{scratch}/full"))
    assert same(merged.read("consumer_inventory"), full.read("consumer_inventory"))
    before, after = set(first.parts["consumer_inventory"]), set(merged.parts["consumer_inventory"])
    assert before & after and after - before


def test_inventory_outgrows_its_first_bucket(spark, sf0001, scratch):
    inputs = FlowInputs.from_dir(spark, sf0001)
    early = F.col("id") % 10 == 0
    store = TableStore(spark, f"{scratch}/growing")
    first = build_warehouse(FlowInputs(inputs.listings.where(early), inputs.reviews, inputs.dictionary), store)
    assert first.buckets["consumer_inventory"] == 1
    merged = merge_listings(store, inputs.listings.where(~early), inputs.reviews, inputs.dictionary, rows_per_bucket=20)
    full = build_warehouse(inputs, TableStore(spark, f"{scratch}/full"))
    assert merged.buckets["consumer_inventory"] > 2 and len(merged.parts["consumer_inventory"]) > 2
    assert same(merged.read("consumer_inventory"), full.read("consumer_inventory"))


def test_review_round_trip_equals_one_build(spark, sf001, scratch):
    inputs = FlowInputs.from_dir(spark, sf001)
    cutoff = F.lit("2026-04-15 00:00:00").cast("timestamp_ntz")
    early = F.col("reviewed_at").isNull() | (F.col("reviewed_at") < cutoff)
    decisions = DecisionStore(spark, f"{scratch}/decisions")
    warehouse = TableStore(spark, f"{scratch}/warehouse")
    apply_review_batch(inputs, decisions, warehouse, inputs.reviews.where(early), "first")
    after = apply_review_batch(inputs, decisions, warehouse, inputs.reviews.where(~early), "second")

    everything = DecisionStore(spark, f"{scratch}/all")
    everything.append(inputs.reviews, "all")
    once = build_warehouse(inputs, TableStore(spark, f"{scratch}/once"), reviews=everything.read())
    for table in ("audit_queue", "quarantine_listings", "listing_fact", "consumer_inventory"):
        assert same(after.read(table), once.read(table)), table

    fact_ids = after.read("listing_fact").select("listing_id")
    assert after.read("quarantine_listings").join(fact_ids, "listing_id", "left_semi").count() == 0


def test_a_review_only_build_keeps_the_inventory_published(spark, sf001, scratch):
    inputs, store = FlowInputs.from_dir(spark, sf001), TableStore(spark, f"{scratch}/kept")
    before = build_warehouse(inputs, store).read("consumer_inventory")
    build_warehouse(inputs, store, tables=REVIEW_TABLES)
    assert same(store.read("consumer_inventory"), before)


def test_build_does_not_depend_on_partitioning(spark, sf001, scratch):
    inputs = FlowInputs.from_dir(spark, sf001)
    first = build_warehouse(inputs, TableStore(spark, f"{scratch}/a")).read("consumer_inventory")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = build_warehouse(
            FlowInputs(inputs.listings.repartition(5), inputs.reviews, inputs.dictionary),
            TableStore(spark, f"{scratch}/b"),
        ).read("consumer_inventory")
        assert same(first, second)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
