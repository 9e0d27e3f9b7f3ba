"""Searches against a small invented inventory, checked by brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators import search
from lotline.schemas import FACT_COLUMNS, SEARCHES


def _inventory(spark):
    rows = []
    makes = ["Ford", "Ford", "Ford", "BMW", "Élan Verde", None]
    models = ["F-150 Xl", "F-150", "F-150  Lariat", "X5", "Cx 5", "Focus"]
    for i in range(300):
        price = None if i % 97 == 0 else (i * 7919) % 40000 + (500 if i % 3 else 0)
        mileage = None if i % 89 == 0 else (i * 104729) % 200000
        rows.append({
            "listing_id": i, "listing_price": price, "vin": f"V{i:04d}", "make": makes[i % 6],
            "model": models[(i // 6) % 6], "year": 2010, "mileage": mileage, "state": ["NY", "CA"][i % 2],
        })
    schema = T.StructType([T.StructField(c, {"listing_id": T.LongType(), "listing_price": T.LongType(),
                                             "year": T.IntegerType(), "mileage": T.LongType(),
                                             "latitude": T.DoubleType(), "longitude": T.DoubleType(),
                                             "posting_date": T.TimestampNTZType()}.get(c, T.StringType()))
                           for c in FACT_COLUMNS])
    return rows, spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], schema)


# Searches invented for the test: odd cases on purpose (padding, case, min > max,
# no key filter at all, zero and NULL financing terms).
SEARCH_ROWS = [
    (1, " ford ", None, None, None, None, None, 500.0, 1000.0, 0.05, 60),
    (2, "FORD", "f-150", 1000, 30000, 150000, "ny", 300.0, None, 0.0, 48),
    (3, None, None, None, None, 50000, " ca", None, None, None, None),
    (4, "bmw", "x5", 20000, 10000, None, None, 100.0, 0.0, 0.03, 36),
    (5, "élan verde", "cx", None, None, None, None, 200.0, 5000.0, -0.1, 12),
    (6, None, "f-150 xl", None, 25000, None, None, 400.0, 0.0, 0.07, 0),
    (7, "nomake", None, None, None, None, None, 100.0, 0.0, 0.05, 60),
    (8, None, None, 30000, None, 20000, None, 900.0, 100.0, 0.04, 72),
]


def _searches(spark):
    import datetime as dt

    rows = [(sid, dt.datetime(2026, 1, 1), mk, md, lo, hi, mm, st, b, d, apr, n)
            for sid, mk, md, lo, hi, mm, st, b, d, apr, n in SEARCH_ROWS]
    return spark.createDataFrame(rows, SEARCHES)


def _norm(s):
    return None if s is None else s.strip(" ").lower()


def _matches(search_row, vehicles):
    sid, mk, md, lo, hi, mm, st = search_row[:7]
    out = []
    for v in vehicles:
        if mk is not None and _norm(v["make"]) != _norm(mk):
            continue
        if md is not None:
            vm, sm = _norm(v["model"]), _norm(md)
            if vm is None or not (vm == sm or vm.startswith(sm + " ")):
                continue
        if lo is not None and (v["listing_price"] is None or v["listing_price"] < lo):
            continue
        if hi is not None and (v["listing_price"] is None or v["listing_price"] > hi):
            continue
        if mm is not None and (v["mileage"] is None or v["mileage"] > mm):
            continue
        if st is not None and _norm(v["state"]) != _norm(st):
            continue
        out.append(v)
    return out


def _key(v):
    big = float("inf")
    return (v["listing_price"] if v["listing_price"] is not None else big,
            v["mileage"] if v["mileage"] is not None else big, v["vin"])


@pytest.fixture(scope="module")
def data(spark):
    vehicles, inventory = _inventory(spark)
    return vehicles, inventory, _searches(spark)


def test_first_pages_match_brute_force(spark, data):
    vehicles, inventory, searches = data
    got = {}
    for r in search.search_inventory(searches, inventory, size=5).collect():
        got.setdefault(r.search_id, []).append((r.position, r.vin))
    for row in SEARCH_ROWS:
        expected = [(i + 1, v["vin"]) for i, v in enumerate(sorted(_matches(row, vehicles), key=_key)[:5])]
        assert sorted(got.get(row[0], [])) == expected, row[0]


def test_match_counts_and_best_payment_match_brute_force(spark, data):
    vehicles, inventory, searches = data
    got = {r.search_id: r for r in search.affordable_inventory(searches, inventory).collect()}
    for row in SEARCH_ROWS:
        sid, budget, down, apr, n = row[0], row[7], row[8], row[9], row[10]
        matches = _matches(row, vehicles)
        assert got[sid].matches == len(matches), sid
        usable = apr is not None and apr >= 0 and n is not None and n > 0
        if budget is None or not usable:
            assert got[sid].affordable is None and got[sid].best_vin is None
            continue
        r = apr / 12

        def pay(v):
            if v["listing_price"] is None:
                return None
            f = max(v["listing_price"] - (down or 0.0), 0.0)
            return f / n if r == 0 else f * r / (1 - (1 + r) ** -n)

        fitting = sorted((pay(v), v["vin"]) for v in matches if pay(v) is not None and pay(v) <= budget)
        assert got[sid].affordable == len(fitting), sid
        if fitting:
            assert got[sid].best_vin == fitting[0][1]
            assert math.isclose(got[sid].best_payment, fitting[0][0], rel_tol=1e-9)


def _payment(price, down, apr, months):
    financed, r = max(price - (down or 0), 0), apr / 12
    return financed / months if r == 0 else financed * r / (1 - (1 + r) ** -months)


def test_affordable_counts_equal_a_look_at_every_vehicle(spark):
    """Many equal prices and mileages, unknown values, odd terms and one make that holds most vehicles."""
    rng = random.Random(5)
    prices = [1000, 1001, 5000, 5000, 9999, 20000, None] + [rng.randrange(500, 30000) for _ in range(30)]
    vehicles = [
        (f"v{rng.randrange(10**6):06d}-{k}", k, rng.choice(prices), rng.choice([None, 0, 10, 50_000, rng.randrange(200_000)]), rng.choice(["Ford", "Ford", "Ford", "Kvl"]), rng.choice(["NY", "CA"]), "Focus")
        for k in range(700)
    ]
    some = lambda *values: rng.choice([None, *values])
    searches = [
        (k, rng.choice([" ford", "KVL", "none"]), some("ny"), some(900, 5000, 25000), some(1001, 5000, 20000), some(-1, 0, 50_000, 120_000),
         some(-5.0, 0.0, 90.0, 250.5, 1e7), some(-10.0, 0.0, 1000.5, 5000.0, 1e6), some(0.0, 0.05, 0.2, -0.1), some(0, 1, 36, 72))
        for k in range(300)
    ]
    expected = []
    for k, make, state, low, high, most, budget, down, apr, months in searches:
        found = [
            v for v in vehicles
            if v[4].lower() == make.strip().lower() and (state is None or v[5].lower() == state)
            and (low is None or (v[2] is not None and v[2] >= low)) and (high is None or (v[2] is not None and v[2] <= high))
            and (most is None or (v[3] is not None and v[3] <= most))
        ]
        usable = budget is not None and apr is not None and apr >= 0 and months is not None and months > 0
        fits = sorted((p, v[0]) for v in found if usable and v[2] is not None and (p := _payment(v[2], down, apr, months)) <= budget)
        best = fits[0] if fits else (None, None)
        expected.append((k, len(found), len(fits) if usable else None, best[1], best[0] and round(best[0], 6)))
    asked = spark.createDataFrame(
        searches, "search_id long, make string, state string, min_price long, max_price long, max_mileage long, monthly_budget double, down_payment double, apr double, term_months int"
    ).withColumn("model", F.lit(None).cast("string"))
    inventory = spark.createDataFrame(vehicles, "vin string, listing_id long, listing_price long, mileage long, make string, state string, model string")
    got = sorted((*r[:4], r[4] and round(r[4], 6)) for r in search.affordable_inventory(asked, inventory).collect())
    assert got == expected
