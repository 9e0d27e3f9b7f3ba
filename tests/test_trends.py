"""Quality shifts against every possible way to cut the days."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np

from lotline.operators.trends import cheapest_runs
from lotline.plans import jobs
from tests.compare import rows_of


def _cost(n: int, p: int) -> float:
    return 20 - 2 * sum(x * math.log(x / n) for x in (p, n - p) if x)


def _cheapest_by_trying_all(listings, problems) -> list[int]:
    days, found = range(1, len(listings)), []
    for cuts in (c for k in range(len(listings)) for c in combinations(days, k)):
        edges = [0, *cuts, len(listings)]
        total = sum(_cost(sum(listings[a:b]), sum(problems[a:b])) for a, b in zip(edges, edges[1:]))
        found.append((round(total, 7), len(cuts), edges[:-1]))
    return min(found)[2]


def test_runs_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(60):
        listings = rng.integers(1, 60, 8)
        share = np.repeat(rng.choice([0.0, 0.1, 0.5, 1.0], 4), 2)
        problems = rng.binomial(listings, share)
        assert cheapest_runs(listings, problems) == _cheapest_by_trying_all(listings.tolist(), problems.tolist())


def test_planted_shift_is_dated_and_a_quiet_series_stays_whole():
    rng = np.random.default_rng(4)
    listings = np.full(200, 40)
    assert cheapest_runs(listings, np.full(200, 8)) == [0]
    starts = cheapest_runs(listings, rng.binomial(listings, np.where(np.arange(200) < 120, 0.1, 0.4)))
    assert len(starts) == 2 and abs(starts[1] - 120) <= 3


def test_runs_of_a_state_hold_all_its_dated_listings(spark, sf001):
    found, held = defaultdict(int), defaultdict(int)
    for r in jobs.quality_shifts(spark, sf001).collect():
        assert r.from_day <= r.to_day and r.problem_share == r.problem_listings / r.listings
        found[r.state] += r.listings
    for state, n in rows_of(jobs.classified_listings(spark, sf001).where("posting_date is not null").groupBy("state").count()):
        held[state] = n
    assert found == held
