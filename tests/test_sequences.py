"""The range-partitioned ordered scan equals a window, with one very hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline.operators.sequences import with_previous


def test_with_previous_matches_window_under_skew(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        vin = "HOT" if rng.random() < 0.4 else f"V{rng.randint(0, 500)}"
        posted = None if rng.random() < 0.05 else dt.datetime(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        rows.append((vin, i, posted, rng.randint(0, 50000)))
    df = spark.createDataFrame(rows, "vin string, listing_id long, posting_date timestamp_ntz, listing_price long")
    order = [F.asc_nulls_last("posting_date"), F.asc("listing_id")]
    got = with_previous(df, "vin", order, ["listing_id", "listing_price", "posting_date"], partitions=12)
    w = Window.partitionBy("vin").orderBy(*order)
    expected = df.select(
        "*",
        F.row_number().over(w).cast("long").alias("_seq"),
        F.lag("listing_id").over(w).alias("prev_listing_id"),
        F.lag("listing_price").over(w).alias("prev_listing_price"),
        F.lag("posting_date").over(w).alias("prev_posting_date"),
    )
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_last_non_null_fill_matches_window(spark):
    rng = random.Random(11)
    rows = []
    for i in range(5000):
        key = "HOT" if rng.random() < 0.5 else f"K{rng.randint(0, 200)}"
        value = None if rng.random() < 0.7 else rng.randint(0, 1000)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    got = with_previous(df, "k", [F.asc("pos")], [], partitions=9, fill=["v"])
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("*", F.row_number().over(Window.partitionBy("k").orderBy("pos")).cast("long").alias("_seq"),
                         F.last("v", ignorenulls=True).over(w).alias("last_v"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_extreme_values_keep_their_type_across_ranges(spark):
    """A number above 2^53 beside a NULL, and a date far in the future."""
    big, late = 9007199254740993, dt.datetime(2500, 1, 1)
    rows = [(None if i % 4 == 0 else "K", i, None if i % 3 else big + i, late) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, pos long, v long, day timestamp_ntz")
    got = with_previous(df, "k", [F.asc("pos")], ["v", "day"], partitions=7, fill=["v"])
    w = Window.partitionBy("k").orderBy("pos")
    expected = df.select("*", F.row_number().over(w).cast("long").alias("_seq"), F.lag("v").over(w).alias("prev_v"), F.lag("day").over(w).alias("prev_day"),
                         F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("last_v"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
