"""Exact Jaccard self-join of documents on word shingles, as a join in metric space.

The Jaccard distance obeys the triangle inequality: two documents within
``radius`` = 1 - threshold of each other have distances to any third document,
a pivot, that differ by at most ``radius``.

1. Every text becomes its set of shingles. Documents with equal sets are one
   class, represented by the lowest id.
2. Regions. Nearly all documents are at distance 1 from any given pivot, where
   the inequality can't tell them apart. So the pivots of the first split are
   shingles: a random order of all shingles sends a document to the first one
   that it holds. ``BAND`` such orders together name a region, and there are so
   many regions per document that two linked documents share none with a
   probability below ``MISS`` (1e-12, less than that of a hash collision).
   Regions that share documents are merged to one.
3. A region with more than ``LEAF`` shingles is split by a pivot document into
   rings one ``radius`` wide. A document of ring k goes to region k and, as
   its links may cross the boundary, to region k - 1. Regions are split again
   until they fit or a split no longer helps.
4. In a region, exact distances to some pivots rule out most pairs. The others
   are compared exactly, except where both are known to be connected already.

NULL and wordless texts have an empty set and are linked with nothing. Repeated
rows are linked copies. A NULL id is kept as a class of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.links import components
from lotline.llm.packed import BLANKS, LOWER, mixed, pieces, shingles, span_hashes, word_limits
from lotline.llm.tables import written

BAND = 5
MISS = 1e-12
LEAF = 4_000_000
MAX_SPLITS = 6
PIVOTS = 12


def bands_needed(threshold: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - threshold**BAND))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, _, data, bounds in pieces(texts):
        starts, ends, first = word_limits(data, bounds, BLANKS)
        found, before = shingles(span_hashes(data, starts, ends, LOWER), first, size)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            own = np.sort(found[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _band_keys(own: np.ndarray, factors: np.ndarray, add: np.ndarray) -> np.ndarray:
    """For each band, a hash of the first shingles of the set in its BAND random orders."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (own >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), 512):
        turned = short[a : a + 512, None] * factors
        turned ^= turned >> np.uint32(15)
        np.minimum(low, (turned * add).min(axis=0), out=low)
    key = np.arange(1, len(low) // BAND + 1, dtype=np.uint64)
    for k in range(BAND):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + low[k :: BAND])
    return key


def sketched(docs: DataFrame, size: int, threshold: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, digest of the set (high, low) and the keys of its regions."""
    count = bands_needed(threshold) * BAND
    random = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64))
    factors, add = ((random >> np.uint64(32)).astype(np.uint32) | np.uint32(1)).reshape(2, -1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for own in shingle_sets(batch.column(1), size):
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                keys.append(_band_keys(own, factors, add).view(np.int64) if len(own) else np.zeros(0, np.int64))
            both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in keys])]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "n_shingles", "high", "low", "keys"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, high long, low long, keys array<long>"
    )


class Region:
    """Documents of one region with exact distances by counting shared shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets])
        self.ends = np.cumsum(self.sizes)
        names, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.places, self.marked = places.astype(np.int32), np.zeros(len(names), bool)

    def shingles_of(self, doc: int) -> np.ndarray:
        return self.places[self.ends[doc] - self.sizes[doc] : self.ends[doc]]

    def shared(self, doc: int, others: np.ndarray | None = None) -> np.ndarray:
        """Shingles that doc shares with each other document."""
        self.marked[self.shingles_of(doc)] = True
        if others is None:
            counts = np.add.reduceat(self.marked[self.places], self.ends - self.sizes, dtype=np.int64)
        else:
            counts = np.array([np.count_nonzero(self.marked[self.shingles_of(x)]) for x in others.tolist()])
        self.marked[self.shingles_of(doc)] = False
        return counts

    def components(self, percent: int) -> np.ndarray:
        """The lowest document that links reach, for each document."""
        n, radius = len(self.sizes), 1 - percent / 100 + 1e-9
        component, seen = np.arange(n), np.empty((0, n))
        for doc in range(n):
            near = component != component[doc]
            near[:doc] = False
            near &= np.minimum(self.sizes, self.sizes[doc]) >= (1 - radius) * np.maximum(self.sizes, self.sizes[doc])
            for distances in seen:
                near &= np.abs(distances - distances[doc]) <= radius
            others = np.flatnonzero(near)
            if not len(others):
                continue
            if 1000 * len(others) > len(self.places):
                shared = self.shared(doc)
                if len(seen) < PIVOTS:
                    seen = np.vstack([seen, 1 - shared / (self.sizes + self.sizes[doc] - shared)])
                shared = shared[others]
            else:
                shared = self.shared(doc, others)
            linked = 100 * shared >= percent * (self.sizes[others] + self.sizes[doc] - shared)
            for root in np.unique(component[others[linked]]).tolist():
                low, high = sorted((root, int(component[doc])))
                component[component == high] = low
        return component


def _joined(percent: int, size: int):
    """Joins one region: (doc_id, root) with root the lowest document connected within the region."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        region = Region(list(shingle_sets(table.column("text").combine_chunks(), size)))
        component = region.components(percent)
        ids = table.column("doc_id").to_numpy()
        moved = component != np.arange(len(component))
        return pa.table({"a": pa.array(ids[moved]), "b": pa.array(ids[component[moved]])})

    return join


def _split(members: DataFrame, size: int, threshold: float, leaf: int) -> DataFrame:
    """Splits regions of more than ``leaf`` shingles into rings round a pivot, again and again."""
    radius = 1 - threshold

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots = list(shingle_sets(batch.column(4), size))
            own = list(shingle_sets(batch.column(3), size))
            ring = []
            for a, b in zip(own, pivots):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                ring.append(int((1 - shared / (len(a) + len(b) - shared)) / (radius + 1e-9)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ring, pa.int32())], names=["region", "doc_id", "n_shingles", "text", "ring"])

    done = []
    for _ in range(MAX_SPLITS):
        large = members.groupBy("region").agg(F.sum("n_shingles").alias("weight")).where(F.col("weight") > leaf).select("region")
        if not large.take(1):
            break
        pivots = members.join(large, "region").groupBy("region").agg(F.min_by("text", F.xxhash64("doc_id", "region")).alias("pivot"))
        done.append(members.join(large, "region", "left_anti"))
        ringed = members.join(pivots, "region").select(*members.columns, "pivot").mapInArrow(rings, members.withColumn("ring", F.lit(0)).schema)
        sides = F.array_distinct(F.array(F.col("ring"), F.greatest(F.col("ring") - 1, F.lit(0))))
        members = written(
            ringed.withColumn("side", F.explode(sides)).select(F.xxhash64("region", "side").alias("region"), "doc_id", "n_shingles", "text"),
            "rings",
        )
    return reduce(DataFrame.union, done, members)


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text", leaf: int = LEAF) -> DataFrame:
    """doc_id, n_shingles and component_id: the lowest id that links of at least ``threshold`` reach."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = written(sketched(texts, size, threshold), "shingle-sketches")
    # stored, so that the join below can split the rows of a set that very many documents share
    classes = written(sets.where("n_shingles > 0 and doc_id is not null").groupBy("high", "low").agg(F.min("doc_id").alias("lowest")), "shingle-lowest")
    named = written(sets.join(classes, ["high", "low"], "left").select("doc_id", "n_shingles", "lowest", "keys"), "shingle-classes")

    keyed = named.where("doc_id = lowest").select("doc_id", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    regions = components(keyed.join(first, "key").select(F.col("doc_id").alias("a"), "b"))
    regions = regions.join(named.where("doc_id = lowest").select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    members = texts.join(regions.dropDuplicates(["node"]), F.col("doc_id") == F.col("node")).select(F.xxhash64("root").alias("region"), "doc_id", "n_shingles", "text")
    members = _split(written(members, "regions"), size, threshold, leaf)
    kind = docs.schema[doc_id].dataType.simpleString()
    found = written(members.groupBy("region").applyInArrow(_joined(round(100 * threshold), size), f"a {kind}, b {kind}"), "region-links")
    roots = components(found).groupBy("node").agg(F.min("root").alias("root"))
    return named.join(roots, F.col("lowest") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "lowest", "doc_id").alias("component_id")
    )
