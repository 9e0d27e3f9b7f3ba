"""The inventory's history against a separate build for every day."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from lotline.operators import timeline
from lotline.plans import duckdb_sql, flow, jobs
from tests.compare import TABLES, _norm, rows_of
from tests.listings import frames, raw_row, review_row

DAY = dt.timedelta(days=1)


def shown_by_day(con, first: dt.date, last: dt.date) -> dict:
    """vin -> day -> the inventory row of a build from what was there on that day."""
    con.execute("ALTER VIEW car_listings RENAME TO all_listings")
    con.execute("ALTER VIEW listing_reviews RENAME TO all_reviews")
    found: dict = {}
    day = first
    while day <= last:
        con.execute(f"CREATE OR REPLACE VIEW car_listings AS SELECT * FROM all_listings WHERE scraped_at::date <= '{day}'")
        con.execute(f"CREATE OR REPLACE VIEW listing_reviews AS SELECT * FROM all_reviews WHERE reviewed_at IS NULL OR reviewed_at::date <= '{day}'")
        for row in con.execute(duckdb_sql.CONSUMER_INVENTORY_SQL).fetchall():
            found.setdefault(row[2], {})[day] = tuple(_norm(v, 9) for v in row)
        day += DAY
    return found


def history(found: dict, last: dt.date) -> list:
    runs = []
    for vin, days in found.items():
        ordered = sorted(days)
        place = {day: k for k, day in enumerate(ordered)}
        for row, run in groupby(ordered, key=lambda d: (days[d], d - place[d] * DAY)):
            run = list(run)
            runs.append((vin, run[0], None if run[-1] == last else run[-1], row[0][0], row[0][1], row[0][18]))
    return sorted(runs, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_build_per_day(spark, data_dir, folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{name}.parquet')")
    first, last = con.execute("SELECT min(scraped_at)::date, greatest(max(scraped_at), (SELECT max(reviewed_at) FROM listing_reviews))::date FROM car_listings").fetchone()
    if folder == "odd":
        # the last month has arrivals and decisions alike, and keeps the test short
        first = last - 30 * DAY
    expected = history(shown_by_day(con, first, last), last)
    got = [tuple(r) for r in jobs.inventory_history(spark, f"{data_dir}/{folder}").collect()]
    got = [(v, max(a, first), b, *rest) for v, a, b, *rest in got if b is None or b >= first]
    assert sorted(got, key=str) == expected and expected


def test_open_rows_are_the_inventory(spark, sf001):
    found = jobs.inventory_history(spark, sf001).where("valid_to is null").select("vin", "listing_id", "listing_price", "record_resolution")
    inventory = jobs.consumer_inventory(spark, sf001).select(*found.columns)
    assert sorted(rows_of(found)) == sorted(rows_of(inventory))


def test_decisions_change_and_withdraw_a_vehicle(spark):
    at = lambda day: dt.datetime(2021, 5, day, 12)
    rows = [
        raw_row(1, VIN="A", scraped_at=at(1), posting_date=at(1)),
        raw_row(2, VIN="A", scraped_at=at(3), posting_date=at(3), price=0),
        raw_row(2, VIN="A", scraped_at=at(3), posting_date=at(3), price=0),
        raw_row(3, VIN="B", scraped_at=at(9), posting_date=None, price=0),
    ]
    reviews = [
        review_row(2, "updated", at(5), corrected_listing_price=900),
        review_row(2, "updated", at(6), corrected_listing_price=900, review_notes="again"),
        review_row(2, "rejected", at(8)),
        review_row(3, "updated", None, corrected_listing_price=700),
        review_row(3, "rejected", at(11)),
        review_row(3, "updated", at(12), corrected_listing_price=700),
    ]
    i = frames(spark, rows, reviews)
    versions = timeline.fact_versions(flow.classified(i), i.reviews, timeline.arrivals(i.listings))
    day = lambda d: dt.date(2021, 5, d)
    assert sorted(rows_of(timeline.inventory_history(versions))) == [
        ("A", day(1), day(4), 1, 10000, "automated"),
        ("A", day(5), day(7), 2, 900, "updated"),
        ("A", day(8), None, 1, 10000, "automated"),
        ("B", day(9), day(10), 3, 700, "updated"),
        ("B", day(12), None, 3, 700, "updated"),
    ]
    assert timeline.inventory_history(versions.where(F.lit(False))).count() == 0
