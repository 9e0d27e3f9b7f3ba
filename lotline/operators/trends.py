"""Waiting times between listings of a vehicle, and lasting shifts in listing quality."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators import review
from lotline.operators.sequences import with_previous

PLACEHOLDER_VIN = "0" * 17
#: What each further run costs; a higher price means that only clearer shifts count.
RUN_COST = 20.0


def repost_waiting_times(fact: DataFrame) -> DataFrame:
    """Per make the share of vehicles that still wait to be listed again after so many days.

    A product-limit estimate: a vehicle that hasn't been listed again counts as
    waiting up to the newest posting, and no longer. Only counts per make and
    length are compared, so a make of any size fits.
    """
    newest = fact.select(F.max("posting_date")).scalar()
    dated = fact.where(F.col("posting_date").isNotNull() & (F.col("vin") != PLACEHOLDER_VIN)).select("vin", "listing_id", "make", "posting_date")
    # in falling order, the row before is the vehicle's next listing
    waits = with_previous(dated, "vin", [F.desc("posting_date"), F.desc("listing_id")], ["posting_date"])
    end = F.coalesce("prev_posting_date", newest)
    lengths = waits.select("make", F.timestamp_diff("DAY", F.col("posting_date"), end).cast("int").alias("days"), F.col("prev_posting_date").isNotNull().cast("bigint").alias("ended"))
    counts = lengths.groupBy("make", "days").agg(F.count("*").alias("waits"), F.sum("ended").alias("reposts"))

    # at most one row per make and day from here on
    longer = Window.partitionBy("make").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("make").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("waits").over(longer)).where("reposts > 0")
    return at_risk.select("make", "days", "at_risk", "reposts", F.product(1 - F.col("reposts") / F.col("at_risk")).over(shorter).alias("share_waiting"))


def cheapest_runs(listings: np.ndarray, problems: np.ndarray, run_cost: float = RUN_COST) -> list[int]:
    """Where to cut successive days into runs of steady problem share: the first day of each run.

    A run costs ``run_cost`` and twice the surprise of its days under one common
    share. Equal totals go to fewer runs, then to the earlier cut.
    """
    days = len(listings)
    n_before, p_before = np.concatenate([[0], np.cumsum(listings)]), np.concatenate([[0], np.cumsum(problems)])
    cost, runs, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for day in range(days - 1, -1, -1):
        n, p = n_before[day + 1 :] - n_before[day], p_before[day + 1 :] - p_before[day]
        surprise = -sum(x * np.log(np.maximum(x, 1) / n) for x in (p, n - p))
        total = run_cost + 2 * surprise + cost[day + 1 :]
        tied = np.flatnonzero(total <= total.min() + 1e-9)
        best = tied[np.argmin(runs[day + 1 + tied])]
        cost[day], runs[day], after[day] = total[best], runs[day + 1 + best] + 1, day + 1 + best
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def quality_shifts(classified: DataFrame) -> DataFrame:
    """Each state's posting days, cut where its share of problem listings changed for good.

    Days are counted first; a state's task sees one row per day.
    """
    problem = F.when(review.any_flag(), 1).otherwise(0)
    days = (
        review.with_flags(classified.where(F.col("posting_date").isNotNull()))
        .groupBy("state", F.to_date("posting_date").alias("day"))
        .agg(F.count("*").alias("listings"), F.sum(problem).alias("problems"))
    )

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        starts = cheapest_runs(rows["listings"].to_numpy(), rows["problems"].to_numpy())
        run = np.searchsorted(starts, np.arange(len(rows)), side="right")
        found = rows.groupby(run).agg(state=("state", "first"), from_day=("day", "first"), to_day=("day", "last"), listings=("listings", "sum"), problem_listings=("problems", "sum"))
        return found.assign(problem_share=found["problem_listings"] / found["listings"])

    return days.groupBy("state").applyInPandas(cut, "state string, from_day date, to_day date, listings long, problem_listings long, problem_share double")
