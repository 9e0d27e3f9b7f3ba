"""Byte-balanced shards by histogram sort.

Documents are ordered by a key derived from text and id, in which equal texts
are neighbours. The shards are ranges of that order. Their limits are found
without sorting: each round counts, over all partitions, the exact bytes
between candidate limits, and puts new candidates only where a limit is still
uncertain. When every limit is within ``tolerance`` of its target (or no
document lies between the remaining candidates), the rows are exchanged once.

Equal texts stay in one shard as long as their group fits the tolerance; a
larger group is cut by id, so one text that makes up a third of all rows still
spreads evenly. NULL texts count as empty. Repeated rows are placed like any
others. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import written

ROW_BYTES = 16
LOW, HIGH = -(1 << 63), (1 << 63) - 1
#: Bits of the key that come from the id; the others come from the text.
ID_BITS = 24


def _key(text: Column, doc_id: Column) -> Column:
    mask = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~mask)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(mask)))


def _counts(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each probe, summed over all partitions."""

    def histogram(frames):
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for frame in frames:
            slot = np.searchsorted(probes, frame["key"].to_numpy(), side="right")
            np.add.at(size, slot, frame["size"].to_numpy())
            rows += np.bincount(slot, minlength=len(rows))
        found = np.flatnonzero(rows)
        yield pd.DataFrame({"slot": found, "size": size[found], "rows": rows[found]})

    summed = keyed.select("key", "size").mapInPandas(histogram, "slot long, size long, rows long")
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for slot, a, b in summed.groupBy("slot").agg(F.sum("size"), F.sum("rows")).collect():
        size[slot], rows[slot] = a, b
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def _candidates(low: int, high: int, n: int) -> list[int]:
    """Keys spread evenly between low and high; between texts while the gap allows it."""
    step = max(1, (high - low) // (n + 1))
    unit = 1 << ID_BITS if step > 1 << ID_BITS else 1
    return [x for k in range(1, n + 1) if low < (x := (low + k * step) // unit * unit) < high]


def shard_limits(keyed: DataFrame, shards: int, tolerance: float = 0.01, probes: int = 64) -> list[int]:
    """First keys of shards 1 to shards - 1, over rows of (key, size)."""
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = [total * k / shards for k in range(1, shards)]
    # key -> (bytes below it, rows below it)
    known = {LOW: (0, 0), HIGH: (total, rows)}
    limits: dict[int, int] = {}
    ask = set(_candidates(LOW, HIGH, shards * probes))
    while ask:
        at = np.array(sorted(ask), np.int64)
        below, before = _counts(keyed, at)
        known |= {int(k): (int(a), int(b)) for k, a, b in zip(at, below, before)}
        keys, ask = sorted(known), set()
        sizes = [known[k][0] for k in keys]
        for shard, target in enumerate(targets):
            place = min(int(np.searchsorted(sizes, target)), len(keys) - 1)
            low, high = keys[max(0, place - 1)], keys[place]
            limits[shard] = min((low, high), key=lambda k: abs(known[k][0] - target))
            off = abs(known[limits[shard]][0] - target)
            if off > tolerance * total / shards and known[high][1] - known[low][1] > 1 and high - low > 1:
                ask.update(_candidates(low, high, probes))
        ask -= set(known)
    return [limits[k] for k in range(shards - 1)] if limits else []


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.01) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``slot`` numbers the rows of a shard from 0 without gaps. A sorted range of
    rows knows its own numbers, and adds the counts of the ranges before it, so
    no task needs to hold a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = written(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            _key(body, F.col(doc_id)).alias("key"),
        ),
        "shard-keys",
    )
    limits = shard_limits(keyed, shards, tolerance)
    shard = reduce(lambda a, b: a + b, ((F.col("key") >= F.lit(x)).cast("int") for x in limits), F.lit(0))
    ranged = (
        keyed.withColumn("shard", shard)
        .repartitionByRange("key", "doc_id")
        .sortWithinPartitions("key", "doc_id")
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_range", F.spark_partition_id())
    )
    ranged = written(ranged, "shard-ranges")
    runs = ranged.groupBy("shard", "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("shard", "_range", "_first", before.alias("_before"))
    return ranged.join(runs, ["shard", "_range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_at") - F.col("_first")).alias("slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Writes the documents into one folder per shard; rows of one id go where that id was assigned."""
    places = assigned.select(F.col("doc_id").alias("_id"), "shard", "slot").dropDuplicates(["_id"])
    placed = docs.drop("shard", "slot").join(places, F.col(doc_id).eqNullSafe(F.col("_id"))).drop("_id")
    placed.repartition("shard", F.pmod("slot", F.lit(64))).write.partitionBy("shard").parquet(path)
