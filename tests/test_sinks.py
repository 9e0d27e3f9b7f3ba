"""Round trips of the CSV ingest/export, the decision store and the table store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotline import schemas
from lotline.sources import csv_files
from lotline.sources.decisions import DecisionStore
from lotline.sources.store import TableStore
from tests.listings import raw_row, review_row


def _awkward_rows():
    # Text made up for the test: quotes, commas, tabs, CR/LF, padding, empty and NULL.
    return [
        raw_row(1, model='say "hi", ok', manufacturer="  padded  "),
        raw_row(2, model="line1\nline2\r\nline3\rend", manufacturer=""),
        raw_row(3, model="\ttabbed\t", manufacturer=None, VIN=""),
        raw_row(4, model="élan ünïcode ✓", lat=float("nan"), long=-0.5),
        raw_row(5, posting_date=dt.datetime(2026, 3, 15, 10, 11, 12, 345678), price=None),
        raw_row(5, posting_date=dt.datetime(2026, 3, 15, 10, 11, 12, 345678), price=None),
    ]


def test_csv_round_trip_is_exact(spark, scratch):
    raw = spark.createDataFrame(_awkward_rows(), schemas.RAW_LISTINGS)
    manifest = csv_files.export_csv_parts(raw, f"{scratch}/parts", "id", limit_bytes=400)
    back = csv_files.ingest_csv(spark, f"{scratch}/parts", schemas.RAW_LISTINGS)
    assert back.count() == raw.count()
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0
    rows = manifest.collect()
    assert sum(r.row_count for r in rows) == raw.count()
    assert len({r.part_name for r in rows}) == len(rows)
    assert all(r.row_count > 0 for r in rows)
    header = ",".join(raw.columns)
    for r in rows:
        with open(f"{scratch}/parts/{r.part_name}", encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == header


def test_csv_parts_are_bounded(spark, sf001, scratch):
    from lotline.sources.tables import scan_listings

    raw = scan_listings(spark, sf001)
    limit = 200_000
    manifest = csv_files.export_csv_parts(raw, f"{scratch}/parts", "id", limit_bytes=limit).collect()
    longest = raw.select(F.max(F.octet_length(F.to_csv(F.struct(*raw.columns))))).first()[0] + 64
    assert sum(r.row_count for r in manifest) == raw.count()
    assert all(r.byte_count <= limit + longest for r in manifest)
    assert len(manifest) >= 2


def test_csv_parts_of_unequal_records_are_full_and_bounded(spark, scratch):
    # every 50th record is larger than a part's usual share of a block
    rows = spark.range(0, 20_000, numPartitions=3).selectExpr("id", "repeat('x', if(id % 50 = 0, 3000, 20)) AS text")
    limit = 200_000
    manifest = csv_files.export_csv_parts(rows, f"{scratch}/parts", "id", limit_bytes=limit).collect()
    assert sum(r.row_count for r in manifest) == 20_000
    assert all(r.byte_count < limit + 3010 for r in manifest)
    # only the last part may be far from full
    assert len([r for r in manifest if r.byte_count < 0.7 * limit]) <= 1
    back = csv_files.read_csv_parts(spark, f"{scratch}/parts", rows.schema)
    assert back.exceptAll(rows).isEmpty() and back.count() == 20_000


def test_unparsable_csv_values_become_null(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ID,price,year,lat,posting_date,extra\n")
        fh.write("7,12x,2015.0,abc,not a date,ignored\n")
        fh.write('8,,"",1.5,2026-01-02 03:04:05,\n')
    rows = {r.id: r for r in csv_files.ingest_csv(spark, path, schemas.RAW_LISTINGS).collect()}
    assert rows[7].price is None and rows[7].year == 2015 and rows[7].lat is None and rows[7].posting_date is None
    assert rows[8].price is None and rows[8].lat == 1.5 and rows[8].posting_date == dt.datetime(2026, 1, 2, 3, 4, 5)


def test_decision_store_appends_exactly_once(spark, scratch):
    store = DecisionStore(spark, f"{scratch}/decisions")
    assert store.read().count() == 0
    first = spark.createDataFrame([review_row(1, None), review_row(1, None), review_row(2, "approved ")], schemas.REVIEWS)
    assert store.append(first, "batch-1") is True
    assert store.append(first, "batch-1") is False
    rows = store.read().collect()
    assert sorted(r.approval_status for r in rows) == ["approved ", "pending", "pending"]
    second = spark.createDataFrame([review_row(3, "rejected")], schemas.REVIEWS)
    assert store.append(second, "batch-2") is True
    assert store.append(second, "batch-2") is False
    assert store.read().count() == 4
    # another batch with equal rows is a batch of its own
    assert store.append(second, "batch-3") is True and store.read().count() == 5


def test_a_broken_log_is_an_error_and_not_an_empty_store(spark, scratch):
    store = DecisionStore(spark, f"{scratch}/broken")
    os.makedirs(store.log_path)
    with open(f"{store.log_path}/part-0.parquet", "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.read().count()


def test_table_store_publishes_whole_runs(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(LookupError):
        store.read("t")
    run = store.begin()
    run.write("t", spark.range(3))
    store.commit(run)
    stopped = store.begin()
    stopped.write("t", spark.range(10))  # never committed: a stopped build
    assert store.read("t").count() == 3
    again = store.begin()
    again.write("t", spark.range(5))
    store.commit(again)
    assert store.read("t").count() == 5


def test_runs_and_frames_are_exposed_as_sql_views(spark, scratch):
    from lotline.sources.store import publish_run_views, publish_views

    store = TableStore(spark, f"{scratch}/views")
    run = store.begin()
    run.write("fact_rows", spark.range(4).withColumnRenamed("id", "listing_id"))
    store.commit(run)
    publish_run_views(store.current_run(), prefix="current_")
    publish_views({"numbers": spark.range(3)})
    assert spark.sql("SELECT count(*) AS n FROM current_fact_rows").first().n == 4
    assert spark.sql("SELECT sum(id) AS s FROM numbers").first().s == 3
