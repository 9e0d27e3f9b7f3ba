"""Nearest comparable vehicles against a comparison of all pairs, at the poles and the 180th meridian too."""

from __future__ import annotations

import math
import random
import re

from lotline.operators import nearby
from lotline.operators.nearby import comparable_vehicles
from tests.compare import rows_of

SCHEMA = "vin string, make string, model string, latitude double, longitude double, listing_price long"


def _km(a, b) -> float:
    (y, x), (v, u) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def _nearest(rows) -> dict:
    usable = [r for r in rows if r[3] is not None and r[4] is not None and abs(r[3]) <= 90 and abs(r[4]) <= 180]
    found = {}
    for r in usable:
        same = [s for s in usable if s[0] != r[0] and [x.strip(" ").lower() for x in s[1:3]] == [x.strip(" ").lower() for x in r[1:3]]]
        near = sorted((_km(r[3:5], s[3:5]), s[0], s[5]) for s in same)[:5]
        found |= {(r[0], k + 1): (vin, km, price - r[5]) for k, (km, vin, price) in enumerate(near)}
    return found


def _vehicles() -> list:
    rng = random.Random(5)
    spots = [(90.0, 10.0), (90.0, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.999), (0.0, 0.0), (None, 1.0), (91.0, 0.0), (math.nan, 2.0), (1.0, -181.0)]
    city = lambda: (40.7 + rng.gauss(0, 0.02), -74.0 + rng.gauss(0, 0.02))
    where = [rng.choice(spots) for _ in range(90)] + [city() for _ in range(250)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(120)] + [(40.7, -74.0)] * 30
    return [(f"v{rng.random()}", rng.choice(["Ford", "ford "]), "Focus" if k % 40 else f"rare {k % 3}", *spot, rng.randrange(500, 9000)) for k, spot in enumerate(where)]


def test_neighbours_equal_all_pairs(spark):
    rows = _vehicles()
    found = {(r.vin, r.position): (r.comparable_vin, r.distance_km, r.price_difference) for r in comparable_vehicles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _nearest(rows)


def test_no_vehicle_or_one(spark):
    assert rows_of(comparable_vehicles(spark.createDataFrame([], SCHEMA))) == []
    assert rows_of(comparable_vehicles(spark.createDataFrame([("a", "Ford", "Focus", 1.0, 1.0, 500)], SCHEMA))) == []


def test_tasks_stay_small_when_there_are_many_vehicles(spark, monkeypatch):
    monkeypatch.setattr(nearby, "CUBES_PER_TASK", 100)
    rows = _vehicles()
    result = comparable_vehicles(spark.createDataFrame(rows, SCHEMA))
    partitions = [int(n) for n in re.findall(r"hashpartitioning\(make.*?cube.*?, (\d+)\)", result._jdf.queryExecution().toString())]
    assert max(partitions) > 50
    assert {(r.vin, r.position): (r.comparable_vin, r.distance_km, r.price_difference) for r in result.collect()} == _nearest(rows)
