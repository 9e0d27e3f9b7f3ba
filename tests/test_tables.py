"""Inputs are conformed to their declared schemas: names ignore case, extra
columns are dropped, missing ones are NULL, and unparsable values become NULL."""

from __future__ import annotations

import datetime as dt

from lotline import schemas
from lotline.sources.tables import conform


def test_conform_types_names_and_bad_values(spark):
    # Raw rows made up for the test, stored with the wrong types on purpose.
    raw = spark.createDataFrame(
        [("7", "2015.0", "12x", "40.5", "2026-03-01 10:00:00", "extra", "V1"),
         ("8", "", "900", "nan", "not a date", "extra", None)],
        "ID string, Year string, PRICE string, lat string, posting_date string, unused string, vin string",
    )
    rows = {r.id: r for r in conform(raw, schemas.RAW_LISTINGS).collect()}
    assert conform(raw, schemas.RAW_LISTINGS).schema == schemas.RAW_LISTINGS
    assert rows[7].year == 2015 and rows[7].price is None and rows[7].lat == 40.5
    assert rows[7].posting_date == dt.datetime(2026, 3, 1, 10, 0) and rows[7].VIN == "V1"
    assert rows[8].year is None and rows[8].price == 900 and rows[8].posting_date is None
    assert rows[7].model is None and rows[7].scraped_at is None


def test_a_fraction_is_no_whole_number(spark):
    raw = spark.createDataFrame([("1", "12.7", 2015.9), ("2", "12.0", 2015.0)], "id string, price string, year double")
    rows = {r.id: (r.price, r.year) for r in conform(raw, schemas.RAW_LISTINGS).collect()}
    assert rows == {1: (None, None), 2: (12, 2015)}


def test_conform_keeps_matching_columns_untouched(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/car_listings.parquet")
    conformed = conform(raw, schemas.RAW_LISTINGS)
    plan = conformed._jdf.queryExecution().optimizedPlan().toString()
    assert "try_cast" not in plan.lower() and "cast(" not in plan.lower()
    assert conformed.count() == raw.count()
