"""A dictionary update gives what a full build with the new dictionary gives, and rewrites only what it must."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotline.plans.dictionary_update import update_dictionary
from lotline.plans.flow import FlowInputs
from lotline.plans.incremental import merge_listings
from lotline.plans.warehouse import PUBLISHED, build_warehouse
from lotline.sources.store import TableStore
from tests.compare import rows_of
from tests.listings import frames, raw_row, review_row


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_update_equals_a_build_with_the_new_dictionary(spark, sf001, scratch):
    new = FlowInputs.from_dir(spark, sf001)
    old = FlowInputs(new.listings, new.reviews, new.dictionary.where("manufacturer not like '% %'"))
    full = build_warehouse(new, TableStore(spark, f"{scratch}/full"))
    store = TableStore(spark, f"{scratch}/updated")
    before = build_warehouse(old, store, buckets=16, listing_buckets=32)
    assert update_dictionary(store, new).count() > 0
    updated = store.current_run()
    for table in PUBLISHED:
        assert same(updated.read(table), full.read(table)), table
    for table in ("listing_fact", "classified_listings"):
        # untouched buckets keep their files
        assert set(before.parts[table]) & set(updated.parts[table]) and set(before.parts[table]) - set(updated.parts[table]), table

    assert update_dictionary(store, new).count() == 0
    assert store.current_run().run_id == updated.run_id


def test_update_of_plain_and_merged_tables(spark, sf0001, scratch):
    """Tables that aren't split into buckets, with a later load merged in."""
    new = FlowInputs.from_dir(spark, sf0001)
    few = new.dictionary.where("manufacturer < 'L'")
    store, early = TableStore(spark, f"{scratch}/plain"), F.col("id") % 3 > 0
    build_warehouse(FlowInputs(new.listings.where(early), new.reviews, few), store)
    merge_listings(store, new.listings.where(~early), new.reviews, few)
    update_dictionary(store, new)
    full = build_warehouse(new, TableStore(spark, f"{scratch}/full"))
    for table in PUBLISHED:
        assert same(store.read(table), full.read(table)), table


def test_a_vehicle_falls_back_to_its_next_listing(spark, scratch):
    at = lambda day: dt.datetime(2021, 4, day)
    rows = [
        raw_row(1, VIN="A", posting_date=at(1)),
        raw_row(2, VIN="A", posting_date=at(2), manufacturer=None, model="genesis g70 sport"),
        raw_row(3, VIN="B", posting_date=at(1), manufacturer=None, model="genesis -"),
        raw_row(4, VIN="C", manufacturer=None, model="genesis g70", price=0),
    ]
    reviews = [review_row(4, "updated", corrected_listing_price=800)]
    store = TableStore(spark, scratch)
    build_warehouse(frames(spark, rows, reviews, ["Genesis"]), store)
    shown = lambda: sorted(rows_of(store.read("consumer_inventory").select("vin", "listing_id", "make", "model")))
    assert shown() == [("A", 2, "Genesis", "G70 Sport"), ("C", 4, "Genesis", "G70")]
    changes = update_dictionary(store, frames(spark, rows, reviews, ["Ford"]))
    assert sorted(rows_of(changes)) == [
        (2, "Genesis", None, "G70 Sport", "Genesis G70 Sport", True, False),
        (3, "Genesis", None, "-", "Genesis -", False, False),
        (4, "Genesis", None, "G70", "Genesis G70", True, False),
    ]
    assert shown() == [("A", 1, "Ford", "Focus")]
    update_dictionary(store, frames(spark, rows, reviews, ["Genesis G70", "Genesis"]))
    assert shown() == [("A", 2, "Genesis G70", "Sport"), ("C", 4, "Genesis", "G70")]
