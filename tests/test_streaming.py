"""Streaming queries over a feed the test writes itself, stopped and restarted."""

from __future__ import annotations

import datetime as dt

from lotline import schemas
from lotline.operators.repair import clean_dictionary
from lotline.plans import flow
from lotline.sources.store import TableStore
from lotline.streaming import feeds
from lotline.streaming import queries as sq
from tests.listings import DICTIONARY, frames, raw_row, review_row


def _batches():
    return [
        [raw_row(1), raw_row(2, price=0), raw_row(3, manufacturer=None, model="bmw x5", VIN="car")],
        [raw_row(4, VIN="car", posting_date=dt.datetime(2021, 6, 1)), raw_row(5, odometer=None)],
        [raw_row(1), raw_row(2, price=0), raw_row(6, VIN="car", posting_date=dt.datetime(2020, 1, 1))],
    ]


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.RAW_LISTINGS).coalesce(1).write.mode("append").parquet(folder)


def test_landing_survives_restart_and_drops_late_copies(spark, scratch):
    feed, table, checkpoint = f"{scratch}/feed", f"{scratch}/raw", f"{scratch}/cp"
    batches = _batches()
    for rows in batches[:2]:
        _write(spark, feed, rows)
    sq.run_to_end(sq.start_raw_landing(feeds.listing_feed(spark, feed), table, checkpoint))
    _write(spark, feed, batches[2])
    sq.run_to_end(sq.start_raw_landing(feeds.listing_feed(spark, feed), table, checkpoint))
    ids = sorted(r.id for r in spark.read.parquet(table).collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_streamed_inventory_equals_batch_inventory(spark, scratch):
    feed, checkpoint = f"{scratch}/feed", f"{scratch}/cp"
    reviews = [review_row(2, "updated", corrected_listing_price=9000)]
    all_rows = [r for rows in _batches() for r in rows]
    inputs = frames(spark, all_rows, reviews)
    expected = {r.vin: r.listing_id for r in flow.evaluate(inputs).inventory.collect()}

    store = TableStore(spark, f"{scratch}/inventory")
    target = sq.KeyedTable(store, "consumer_inventory", "vin", buckets=4)
    dictionary = clean_dictionary(spark.createDataFrame([(m,) for m in DICTIONARY], schemas.DICTIONARY))
    for rows in _batches():
        _write(spark, feed, rows)
        classified = sq.classify_feed(feeds.listing_feed(spark, feed), dictionary)
        sq.run_to_end(sq.start_keyed_merge(classified, target, sq.admitted_rows(inputs.reviews),
                                           sq.merge_inventory(), checkpoint))
    got = {r.vin: r.listing_id for r in store.read("consumer_inventory").collect()}
    assert got == expected
    assert got["CAR"] == 4


def test_daily_counts_include_late_days(spark, scratch):
    feed, checkpoint = f"{scratch}/feed", f"{scratch}/cp"
    store = TableStore(spark, f"{scratch}/daily")
    target = sq.KeyedTable(store, "daily", "posting_day", buckets=4)
    dictionary = clean_dictionary(spark.createDataFrame([(m,) for m in DICTIONARY], schemas.DICTIONARY))
    for rows in _batches():
        _write(spark, feed, rows)
        counts = sq.daily_quality_counts(sq.classify_feed(feeds.listing_feed(spark, feed), dictionary))
        sq.run_to_end(sq.start_keyed_merge(counts, target, sq.as_is, sq.merge_day_counts, checkpoint,
                                           output_mode="update"))
    got = {str(r.posting_day): (r.listings, r.price_issues, r.mileage_issues) for r in store.read("daily").collect()}
    assert got == {"2021-04-01": (4, 1, 1), "2021-06-01": (1, 0, 0), "2020-01-01": (1, 0, 0)}


def test_decision_merge_is_order_independent(spark, scratch):
    rows = [review_row(1, "approved", dt.datetime(2021, 5, 1)), review_row(1, "rejected", dt.datetime(2021, 5, 3)),
            review_row(1, "updated", None), review_row(2, None), review_row(None, "approved")]
    expected = {1: "rejected", 2: None}
    for order in (rows, list(reversed(rows))):
        folder = f"{scratch}/feed-{id(order)}"
        for r in order:
            spark.createDataFrame([r], schemas.REVIEWS).write.mode("append").parquet(folder)
        store = TableStore(spark, f"{scratch}/store-{id(order)}")
        target = sq.KeyedTable(store, "current", "listing_id", buckets=3)
        stream = feeds.review_feed(spark, folder).where("listing_id IS NOT NULL")
        sq.run_to_end(sq.start_keyed_merge(stream, target, sq.as_is, sq.merge_decisions, f"{scratch}/cp-{id(order)}"))
        got = {r.listing_id: r.approval_status for r in store.read("current").collect()}
        assert got == expected


def test_micro_batches_rewrite_only_touched_buckets(spark, scratch):
    folder = f"{scratch}/feed"
    for i in range(6):
        spark.createDataFrame([review_row(i, "approved")], schemas.REVIEWS).write.mode("append").parquet(folder)
    store = TableStore(spark, f"{scratch}/store")
    target = sq.KeyedTable(store, "current", "listing_id", buckets=16)
    stream = feeds.review_feed(spark, folder)
    sq.run_to_end(sq.start_keyed_merge(stream, target, sq.as_is, sq.merge_decisions, f"{scratch}/cp"))
    runs = sorted(store.committed_runs().collect(), key=lambda r: r.committed_at)
    assert len(runs) == 6
    last, previous = set(runs[-1].tables["current"]), set(runs[-2].tables["current"])
    # One bucket rewritten (its old folder, if any, replaced); every other bucket reused as is.
    assert len(last - previous) == 1 and len(previous - last) <= 1
    assert store.read("current").count() == 6


def test_two_streams_and_a_new_checkpoint_share_a_store(spark, scratch):
    folder, store = f"{scratch}/feed", TableStore(spark, f"{scratch}/store")
    spark.createDataFrame([review_row(1, "approved")], schemas.REVIEWS).write.parquet(folder)
    for name, checkpoint in (("first", "a"), ("second", "b")):
        target = sq.KeyedTable(store, name, "listing_id", buckets=2)
        sq.run_to_end(sq.start_keyed_merge(feeds.review_feed(spark, folder), target, sq.as_is, sq.merge_decisions, f"{scratch}/{checkpoint}"))
    assert store.read("first").count() == store.read("second").count() == 1
    more = f"{scratch}/more"
    spark.createDataFrame([review_row(2, "rejected")], schemas.REVIEWS).write.parquet(more)
    target = sq.KeyedTable(store, "first", "listing_id", buckets=2)
    sq.run_to_end(sq.start_keyed_merge(feeds.review_feed(spark, more), target, sq.as_is, sq.merge_decisions, f"{scratch}/c"))
    assert store.read("first").count() == 2
