"""Each of the sixteen assertions fails on rows built to violate it, and passes on clean rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from lotline.operators import checks
from lotline.schemas import FACT_COLUMNS, LISTING_COLUMNS

_TYPES = {"listing_id": T.LongType(), "listing_price": T.LongType(), "year": T.IntegerType(),
          "mileage": T.LongType(), "latitude": T.DoubleType(), "longitude": T.DoubleType(),
          "posting_date": T.TimestampNTZType()}


def _frame(spark, columns, rows):
    schema = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in columns])
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def _row(listing_id, **changes):
    base = {"listing_id": listing_id, "listing_price": 1000, "vin": f"V{listing_id}", "make": "Ford",
            "model": "Focus", "year": 2015, "mileage": 1000, "title_status": "Clean",
            "posting_date": dt.datetime(2026, 1, 1), "latitude": 40.0, "longitude": -100.0,
            "record_resolution": "automated"}
    base.update(changes)
    return base


def _report(spark, staged, fact, inventory):
    result = checks.run_checks(
        _frame(spark, LISTING_COLUMNS, staged), _frame(spark, FACT_COLUMNS, fact), _frame(spark, FACT_COLUMNS, inventory)
    )
    return {(r.dataset, r.check, r.column_name): (r.failing, r.passed) for r in result.collect()}


def test_every_check_passes_on_clean_rows(spark):
    rows = [_row(1), _row(2, latitude=90.0, longitude=-180.0), _row(3, latitude=None, longitude=None)]
    report = _report(spark, rows, rows, rows)
    assert len(report) == 16
    assert all(passed for _, passed in report.values())


def test_every_check_fails_on_violating_rows(spark):
    # Invented violations: repeated and NULL ids, excluded titles, NULL required
    # values, unknown resolutions, non-positive prices, impossible coordinates.
    staged = [_row(1), _row(1), _row(None), _row(2, title_status="Salvage"), _row(3, title_status=" Salvage")]
    fact = [_row(1), _row(1), _row(None, listing_price=None, vin=None, make=None, mileage=None, record_resolution=None),
            _row(4, record_resolution="Approved"), _row(5, record_resolution="updated ")]
    inventory = [_row(1), _row(1), _row(None, listing_price=None), _row(6, listing_price=0),
                 _row(7, latitude=float("nan")), _row(8, longitude=-181.0), _row(9, latitude=91.0)]
    report = _report(spark, staged, fact, inventory)
    expected = {
        ("staged", "unique", "listing_id"): 1,
        ("staged", "not_null", "listing_id"): 1,
        ("staged", "excluded_title", "title_status"): 1,
        ("fact", "unique", "listing_id"): 1,
        ("fact", "not_null", "listing_id"): 1,
        ("fact", "not_null", "listing_price"): 1,
        ("fact", "not_null", "vin"): 1,
        ("fact", "not_null", "make"): 1,
        ("fact", "not_null", "mileage"): 1,
        ("fact", "not_null", "record_resolution"): 1,
        ("fact", "accepted_values", "record_resolution"): 2,
        ("inventory", "unique", "listing_id"): 1,
        ("inventory", "not_null", "listing_id"): 1,
        ("inventory", "not_null", "listing_price"): 1,
        ("inventory", "positive", "listing_price"): 1,
        ("inventory", "coordinates", "latitude,longitude"): 3,
    }
    assert {k: v[0] for k, v in report.items()} == expected
    assert not any(passed for _, passed in report.values())
