"""Cheap summaries for dashboards refreshed on every load.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna-style ``percentile_approx``; both are mergeable partial
aggregates, so they cost one map-side combined shuffle of small sketches.
The most frequent make/model pairs are counted exactly: the pair count is a
partial aggregate too, and the twenty largest are taken with a per-partition
top-k, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import is_blank

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketch size (2^12 buckets: about 1.6 % relative standard error,
# exact for small counts).
HLL_LG_K = 12


def _present_vin() -> F.Column:
    return F.when(~is_blank(F.col("vin")), F.col("vin"))


def vin_sketches(staged: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per state, a mergeable HyperLogLog sketch of its non-blank VINs (``state, vin_sketch``).

    Sketches of separate loads can be stored and unioned, so refreshing the
    estimate after a load reads only that load.
    """
    return staged.groupBy("state").agg(F.hll_sketch_agg(_present_vin(), lg_k).alias("vin_sketch"))


def merge_vin_sketches(*sketches: DataFrame) -> DataFrame:
    """Union per-state sketches (e.g. the stored ones and a new load's)."""
    rows = sketches[0]
    for more in sketches[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("state").agg(F.hll_union_agg("vin_sketch", True).alias("vin_sketch"))


def estimate_vins(sketches: DataFrame) -> DataFrame:
    return sketches.select("state", F.hll_sketch_estimate("vin_sketch").cast("double").alias("approx_vins"))


def approx_distinct_vins_by_state(staged: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-blank VINs per state (0 where a state has none)."""
    return estimate_vins(vin_sketches(staged, lg_k))


def approx_price_quantiles_by_make(inventory: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("listing_price", [0.25, 0.5, 0.75], accuracy)
    return inventory.groupBy("make").agg(F.count(F.lit(1)).alias("vehicles"), q.alias("q")).select(
        "make",
        "vehicles",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def top_models(fact: DataFrame, k: int = 20) -> DataFrame:
    counts = fact.groupBy("make", "model").agg(F.count(F.lit(1)).alias("approx_listings"))
    return counts.orderBy(
        F.desc("approx_listings"), F.asc_nulls_last("make"), F.asc_nulls_last("model")
    ).limit(k)
