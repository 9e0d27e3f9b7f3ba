"""The best documents for every query by a term-weighted score, with exact integer results.

Documents are vectors of impacts: what each term would add to the score. They
are ordered by vector length and searched in buckets of similar length:

1. The longest vectors are searched first. They give every query a score that
   its result must reach.
2. In the other buckets, length times the query's length bounds every score
   (Cauchy-Schwarz), so a bucket that can't reach the score is skipped.
3. Inside a bucket the query's heaviest terms are added up. With the length
   that remains, that sum bounds each document's score (coordinate bounds).
4. Documents that pass are scored exactly in 64-bit integers.

Only terms of the queries count for vectors, so they stay short. Queries are
taken in blocks of about ``BLOCK_BYTES``. Every term counts once per query.

NULL texts have no terms. Every query row is a query of its own, whatever its
id. Documents without an id count in the statistics but can't be returned;
repeated rows are ranked like any others. A query without a match has no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import written

BLOCK_BYTES = 8 << 20
#: Share of the documents, the longest vectors, that is searched first.
FIRST_SHARE = 0.02
#: Share of a query's terms that the coordinate bound adds up.
FOCUS = 0.5
#: Covers rounding in the bounds, which are floating-point numbers.
SLACK = 1 + 1e-9

# digits, ASCII letters in lower case and all bytes of other characters; the rest parts terms
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document the number of all terms, and the vocabulary's terms with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, kinds, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                known = np.array([k for k in map(vocabulary.get, words) if k is not None], np.int32)
                kind, n = np.unique(known, return_counts=True)
                totals.append(len(words))
                kinds.append(kind)
                times.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(kinds, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "times"],
            )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the number of values in each row."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _impacts(counted: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """Impact vectors and their lengths; the longest first within each file."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, sizes = _flat(batch.column("terms"))
            times, _ = _flat(batch.column("times"))
            fullness = 50 + 50 * batch.column("n").to_numpy() * documents // total
            row = np.repeat(np.arange(len(sizes)), sizes)
            impact = weights[kinds] * (1_000_000_000 * times // (1000 * times + 20 * fullness[row]))
            length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(sizes)))
            bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(impact, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("terms"), lists, pa.array(length)], ["doc_id", "terms", "impacts", "length"])

    weighed = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(weigh, "doc_id long, terms array<int>, impacts array<long>, length double")
    return weighed.sortWithinPartitions(F.desc("length"))


def _merged(best: tuple, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


def _search(vectors: DataFrame, queries: list[np.ndarray], reached: np.ndarray, k: int) -> DataFrame:
    """Each task's k best documents per query, of those that score at least ``reached``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = reached.copy()
        best = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
            kinds, sizes = _flat(batch.column("terms"))
            impacts, _ = _flat(batch.column("impacts"))
            order = np.argsort(kinds, kind="stable")
            kinds, rows, impacts = kinds[order], np.repeat(np.arange(len(sizes)), sizes)[order], impacts[order]
            present, starts = np.unique(kinds, return_index=True)
            ends = np.append(starts[1:], len(kinds))
            heaviest = np.maximum.reduceat(impacts, starts)
            longest = length.max() * SLACK
            for q, wanted in enumerate(queries):
                if math.sqrt(len(wanted)) * longest < least[q]:
                    continue
                at = np.searchsorted(present, wanted)
                at = at[present[np.minimum(at, len(present) - 1)] == wanted] if len(present) else at[:0]
                at = at[np.argsort(-heaviest[at], kind="stable")]
                focus = math.ceil(FOCUS * len(at))
                score, square = np.zeros(len(ids), np.int64), np.zeros(len(ids))
                for t in at[:focus]:
                    score[rows[starts[t] : ends[t]]] += impacts[starts[t] : ends[t]]
                    square[rows[starts[t] : ends[t]]] += impacts[starts[t] : ends[t]].astype(float) ** 2
                rest = np.sqrt(np.maximum(length**2 * SLACK - square, 0) * (len(at) - focus))
                alive = (score + rest) * SLACK >= least[q]
                for t in at[focus:]:
                    docs = rows[starts[t] : ends[t]]
                    kept = alive[docs]
                    score[docs[kept]] += impacts[starts[t] : ends[t]][kept]
                found = np.flatnonzero(alive & (score >= max(1, least[q])))
                if len(found):
                    best[q] = _merged(best.get(q, (ids[:0], score[:0])), ids[found], score[found], k)
                    if len(best[q][0]) == k:
                        least[q] = max(least[q], best[q][1][-1])
        for q, (found, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), q), pa.int32()), pa.array(found, pa.int64()), pa.array(scores, pa.int64())], ["query", "doc_id", "score"]
            )

    return vectors.mapInArrow(search, "query int, doc_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    spark = docs.sparkSession
    words = [sorted(set(terms(text))) for _, text in items]
    vocabulary = {word: n for n, word in enumerate(sorted({w for found in words for w in found}))}
    queries = [np.array([vocabulary[w] for w in found], np.int32) for found in words]
    counted = written(_term_counts(docs, vocabulary), "term-counts")
    documents, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    vectors = written(_impacts(counted, weights, documents, max(total, 1)), "impact-vectors")

    long_ones = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0]
    first = written(_search(vectors.where(F.col("length") >= F.lit(long_ones)), queries, np.zeros(len(queries), np.int64), k), "best-of-long")
    reached = np.zeros(len(queries), np.int64)
    for query, score in _top(first, k).where(F.col("rank") == k).select("query", "score").collect():
        reached[query] = score
    rest = _search(vectors.where(F.col("length") < F.lit(long_ones)), queries, reached, k)
    names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], "query int, item_id long")
    return _top(first.unionByName(rest), k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents for every row of ``items``; equal scores by id."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.unionByName(_search_block(docs, [tuple(r) for r in rows], k))
    return found
