"""Two feeds in shuffled order, stopped and restarted, give what one build gives."""

from __future__ import annotations

import datetime as dt
import random

from lotline import schemas
from lotline.plans.flow import FlowInputs
from lotline.plans.warehouse import PUBLISHED, build_warehouse
from lotline.sources.store import TableStore
from lotline.streaming import feeds
from lotline.streaming.queries import run_to_end
from lotline.streaming.warehouse import start_warehouse
from tests.compare import rows_of
from tests.listings import DICTIONARY, raw_row, review_row


def test_feeds_in_any_order_equal_one_build(spark, scratch):
    at = lambda day: dt.datetime(2021, 5, day)
    rng = random.Random(1)
    listings = [
        raw_row(k, VIN=rng.choice(["A", "B", "C", f"v{k}", None]), price=rng.choice([0, 9000, 8000]), posting_date=rng.choice([None, at(1 + k % 20)]))
        for k in range(60)
    ]
    statuses = ["approved", "updated", "rejected", "pending", None]
    reviews = [
        review_row(rng.randrange(70), rng.choice(statuses), rng.choice([None, at(rng.randrange(1, 28))]), corrected_listing_price=rng.choice([None, 700]), corrected_vin=rng.choice([None, "A", "D"]))
        for _ in range(90)
    ]
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    dictionary = make([(m,) for m in DICTIONARY], schemas.DICTIONARY)
    store, shuffled = TableStore(spark, f"{scratch}/store"), rng.sample(listings, 60) + listings[:9]
    decided = rng.sample(reviews, 90)

    # decisions come first; each run of the stream continues where the last one stopped
    for load in range(3):
        make(decided[load::3], schemas.REVIEWS).coalesce(1).write.mode("append").parquet(f"{scratch}/reviews")
        make(shuffled[load * 20 : load * 20 + 20 + 9 * (load == 2)] if load else [], schemas.RAW_LISTINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/listings")
        if load == 2:
            make(shuffled[:20], schemas.RAW_LISTINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/listings")
        both = feeds.listing_feed(spark, f"{scratch}/listings"), feeds.review_feed(spark, f"{scratch}/reviews")
        run_to_end(start_warehouse(*both, dictionary, store, f"{scratch}/checkpoint", buckets=2))

    once = build_warehouse(FlowInputs(make(listings, schemas.RAW_LISTINGS), make(reviews, schemas.REVIEWS), dictionary), TableStore(spark, f"{scratch}/once"))
    for table in PUBLISHED:
        assert sorted(rows_of(store.read(table)), key=str) == sorted(rows_of(once.read(table)), key=str), table
