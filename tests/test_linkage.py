"""Vehicles behind the placeholder VIN, measured on listings whose VIN is known and hidden for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lotline.operators.linkage import PLACEHOLDER_VIN, link_placeholder_listings
from lotline.plans.flow import FlowInputs, evaluate
from tests.listings import frames, raw_row

USUAL = r"\A[A-Za-z0-9]{17}\z"


def _pairs(groups: Counter) -> int:
    return sum(n * (n - 1) // 2 for n in groups.values())


def quality(spark, source_dir: str) -> tuple[float, float]:
    """Precision and recall over pairs of known listings of which at least one lost its VIN."""
    inputs = FlowInputs.from_dir(spark, source_dir)
    before = evaluate(inputs).fact.where((F.col("record_resolution") == "automated") & F.col("vin").rlike(USUAL) & (F.col("vin") != PLACEHOLDER_VIN))
    vins = {r.listing_id: r.vin for r in before.select("listing_id", "vin").collect()}
    inputs.listings = inputs.listings.withColumn("VIN", F.when(F.col("id") % 5 == 0, PLACEHOLDER_VIN).otherwise(F.col("VIN")))
    found = {r.listing_id: r.vehicle_id for r in link_placeholder_listings(evaluate(inputs).fact).collect()}
    rows = [(vin, vin if k % 5 else found[k], k % 5 == 0) for k, vin in vins.items()]

    def count(of) -> int:
        return _pairs(Counter(map(of, rows))) - _pairs(Counter(of(r) for r in rows if not r[2]))

    right = count(lambda r: r[:2])
    return right / count(lambda r: r[1]), right / count(lambda r: r[0])


def test_hidden_vins_are_found_again(spark, sf001):
    precision, recall = quality(spark, sf001)
    assert precision >= 0.9 and recall >= 0.7, (precision, recall)


def test_every_placeholder_listing_has_a_vehicle(spark):
    vin = lambda k: f"V{k:016d}"
    known = [raw_row(100 * k + j, VIN=vin(k), odometer=10_000 * k + 100 * j) for k in range(1, 9) for j in range(3)]
    hidden = [raw_row(5, VIN=PLACEHOLDER_VIN, odometer=20_150), raw_row(6, VIN=PLACEHOLDER_VIN, odometer=500_000), raw_row(7, VIN=PLACEHOLDER_VIN, odometer=500_090),
              raw_row(8, VIN=PLACEHOLDER_VIN, odometer=20_150, manufacturer="bmw"), raw_row(9, VIN=PLACEHOLDER_VIN, odometer=30_210, paint_color="red")]
    found = {r.listing_id: r.vehicle_id for r in link_placeholder_listings(evaluate(frames(spark, known + hidden)).fact).collect()}
    assert found[5] == vin(2) and found[6] == found[7]
    assert len({found[k] for k in (5, 6, 8, 9)}) == 4 and not {found[k] for k in (6, 8, 9)} & {vin(k) for k in range(9)}
    assert link_placeholder_listings(evaluate(frames(spark, known)).fact).count() == 0
