"""Approximate summaries against exact brute force, and the outcome model's
held-out accuracy against always guessing the most common decision."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from lotline.functions.text import is_blank
from lotline.operators import outcome_model, sketches
from lotline.plans import flow


def test_distinct_vins_within_five_percent(spark, sf001):
    staged = flow.staged(flow.FlowInputs.from_dir(spark, sf001))
    exact = {r.state: r.n for r in staged.groupBy("state").agg(
        F.count_distinct(F.when(~is_blank("vin"), F.col("vin"))).alias("n")).collect()}
    approx = {r.state: r.approx_vins for r in sketches.approx_distinct_vins_by_state(staged).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def test_merged_load_sketches_equal_one_pass(spark, sf001):
    staged = flow.staged(flow.FlowInputs.from_dir(spark, sf001))
    early = F.col("posting_date") < F.lit("2026-04-01").cast("timestamp_ntz")
    merged = sketches.estimate_vins(sketches.merge_vin_sketches(
        sketches.vin_sketches(staged.where(early)), sketches.vin_sketches(staged.where(~early | F.col("posting_date").isNull()))
    ))
    exact = {r.state: r.n for r in staged.groupBy("state").agg(
        F.count_distinct(F.when(~is_blank("vin"), F.col("vin"))).alias("n")).collect()}
    got = {r.state: r.approx_vins for r in merged.collect()}
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    inventory = flow.evaluate(flow.FlowInputs.from_dir(spark, sf001)).inventory
    prices = {}
    for r in inventory.select("make", "listing_price").collect():
        prices.setdefault(r.make, []).append(r.listing_price)
    for r in sketches.approx_price_quantiles_by_make(inventory).collect():
        values = sorted(prices[r.make])
        n = len(values)
        assert r.vehicles == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_top_models_are_the_heaviest(spark, sf001):
    fact = flow.evaluate(flow.FlowInputs.from_dir(spark, sf001)).fact
    counts = Counter((r.make, r.model) for r in fact.select("make", "model").collect())
    ranked = sorted(counts.values(), reverse=True)
    t = ranked[min(20, len(ranked)) - 1]
    slack = 0.001 * sum(counts.values())
    got = {(r.make, r.model): r.approx_listings for r in sketches.top_models(fact).collect()}
    assert len(got) == min(20, len(counts))
    for pair, c in got.items():
        assert counts[pair] >= t - slack and abs(c - counts[pair]) <= slack
    for pair, c in counts.items():
        if c > t + slack:
            assert pair in got


def test_outcome_model_beats_the_majority_guess(spark, data_dir):
    audit = flow.evaluate(flow.FlowInputs.from_dir(spark, f"{data_dir}/sf0.1")).audit
    accuracy, majority, rows = outcome_model.holdout_accuracy(audit)
    assert rows > 100
    assert accuracy >= majority + 0.05


def test_outcome_model_scores_every_pending_row(spark, sf001):
    audit = flow.evaluate(flow.FlowInputs.from_dir(spark, sf001)).audit
    predicted = outcome_model.review_outcome_predictions(audit)
    pending = audit.where("approval_status = 'pending'").select("listing_id")
    assert predicted.count() == pending.count()
    assert predicted.join(pending, "listing_id", "left_anti").count() == 0
    bad = predicted.where(~F.col("predicted_status").isin(*outcome_model.LABELS)
                          | (F.col("confidence") < 0) | (F.col("confidence") > 1))
    assert bad.count() == 0
