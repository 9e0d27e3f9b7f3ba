"""Alerts of saved searches against a plain comparison of every search with every listing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lotline import schemas
from lotline.plans.flow import FlowInputs, evaluate
from lotline.sources.store import TableStore
from lotline.streaming import feeds
from lotline.streaming.alerts import ALERTS, LISTINGS_AT_A_TIME, first_matches, start_alerts
from lotline.streaming.queries import run_to_end
from tests.compare import rows_of
from tests.listings import DICTIONARY, raw_row, review_row


def _search(search_id: int, **values) -> tuple:
    return tuple(dict(values, search_id=search_id).get(f.name) for f in schemas.SEARCHES.fields)


def _told(searches, fact, scraped) -> set:
    """The first match of every search and vehicle, in the order of arrival."""
    names, told, norm = [f.name for f in schemas.SEARCHES.fields], {}, lambda x: x if x is None else x.strip(" ").lower()
    for row in sorted(fact, key=lambda r: (scraped[r.listing_id], r.listing_id)):
        for values in searches:
            s = dict(zip(names, values))
            same = all(s[c] is None or norm(s[c]) == norm(row[c]) for c in ("make", "state"))
            model = s["model"] is None or f"{norm(row.model)} ".startswith(f"{norm(s['model'])} ")
            price = (s["min_price"] is None or row.listing_price >= s["min_price"]) and (s["max_price"] is None or row.listing_price <= s["max_price"])
            if same and model and price and (s["max_mileage"] is None or row.mileage <= s["max_mileage"]) and s["searched_at"] and scraped[row.listing_id] > s["searched_at"]:
                told.setdefault((s["search_id"], row.vin), (row.listing_id, row.listing_price, scraped[row.listing_id]))
    return {(*key, *value) for key, value in told.items()}


def test_alerts_in_three_runs_equal_a_plain_comparison(spark, scratch):
    rng, at = random.Random(3), lambda day: dt.datetime(2021, 5, day)
    listings = [
        raw_row(k, VIN=rng.choice(["A", "B", "0" * 17, f"v{k}", None]), price=rng.choice([0, 600, 8191, 8192, 9000, 1_000_000]), odometer=rng.choice([10, 90_000, None]),
                manufacturer=rng.choice(["ford", "BMW "]), model=rng.choice(["focus", "focus st", "focused"]), state=rng.choice(["ny", "ca"]), scraped_at=at(1 + k // 5))
        for k in range(90)
    ]
    searches = [
        _search(n, searched_at=rng.choice([at(1), at(4), at(9), None]), make=rng.choice(["FORD", " bmw", "opel"]), state=rng.choice([None, "NY "]), model=rng.choice([None, "Focus", "focus st"]),
                min_price=rng.choice([None, 600, 8192]), max_price=rng.choice([None, 8191, 9000, -5]), max_mileage=rng.choice([None, 50_000]))
        for n in range(160)
    ]
    reviews = [review_row(k, "updated", corrected_listing_price=700, corrected_mileage=5) for k in range(0, 90, 4)]
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    static = make(reviews, schemas.REVIEWS), make([(m,) for m in DICTIONARY], schemas.DICTIONARY)
    store = TableStore(spark, f"{scratch}/alerts")
    for rows in (listings[:30], listings[30:60] + listings[:4], listings[60:] + listings[20:50]):
        make(rows, schemas.RAW_LISTINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        feed = feeds.listing_feed(spark, f"{scratch}/feed")
        run_to_end(start_alerts(feed, *static, make(searches, schemas.SEARCHES), store, f"{scratch}/checkpoint"))
    fact = evaluate(FlowInputs(make(listings, schemas.RAW_LISTINGS), *static)).fact.collect()
    names = [f.name for f in schemas.RAW_LISTINGS.fields]
    scraped = {r[names.index("id")]: r[names.index("scraped_at")] for r in listings}
    found = rows_of(store.read(ALERTS))
    assert len(found) == len(set(found)) > 100 and set(found) == _told(searches, fact, scraped)


FACT = "vin string, listing_id long, listing_price long, mileage long, make string, state string, model string, scraped_at timestamp_ntz"


def test_alerts_of_few_vehicles_are_made_by_several_tasks(spark, scratch):
    at = dt.datetime(2021, 5, 1)
    fact = spark.createDataFrame([(f"v{k}", k, 900, 5, "ford", "ny", "focus", at) for k in range(60)], FACT).checkpoint()
    searches = spark.createDataFrame([_search(n, searched_at=at - dt.timedelta(1), make="ford") for n in range(40)], schemas.SEARCHES)
    tasks = first_matches(fact, searches).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 60 * 40 and len(tasks) > 1


def test_a_vehicle_with_very_many_listings_is_told_once_by_its_first_match(spark, scratch):
    rng, at = random.Random(5), lambda hour: dt.datetime(2021, 5, 1) + dt.timedelta(hours=hour)
    rows = [("0" * 17, k, rng.randrange(1, 5000), rng.choice([5, 500]), "ford", "ny", "focus", at(rng.randrange(200))) for k in range(5 * LISTINGS_AT_A_TIME)]
    fact = spark.createDataFrame(rows, FACT).checkpoint()
    searches = [
        _search(n, searched_at=at(5 * n), make=rng.choice(["ford", None]), min_price=rng.choice([None, 3000]), max_price=rng.choice([None, 3200]), max_mileage=rng.choice([None, 50]))
        for n in range(30)
    ]
    told = _told(searches, fact.collect(), {r[1]: r[7] for r in rows})
    found = rows_of(first_matches(fact, spark.createDataFrame(searches, schemas.SEARCHES)))
    assert len(found) == len(set(found)) > 20 and set(found) == told
