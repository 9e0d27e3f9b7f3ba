"""Substring de-duplication by content-defined chunks.

A gear rolling hash cuts every text where the content says so, hence a passage
that occurs in two documents is cut alike in both, whatever stands before it.
Chunks are compared by 128-bit digest over the whole corpus. The first
occurrence (lowest id, then lowest position) stays; later ones are removed when
they form runs of at least ``min_run`` bytes, so short common phrases stay, or
when they make up a whole text, so copies of short documents go.

Only digests and positions are shuffled. Counting is combined per task first,
and the join splits hot digests, so a passage in a third of all documents is
handled like any other. NULL and short texts have one chunk. Rows that repeat
an id with the same text are the same document: neither copy is removed because
of the other. With another text they are documents of their own. A NULL id
counts as the lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.chunking import local_limits
from lotline.llm.packed import text_bytes
from lotline.llm.tables import row_key, with_spans, written

LEAST = 24
MIN_RUN = 96


def chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """One row per chunk: doc_id, start, size (bytes), digest (high, low) and whether the text ends with it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            raw = memoryview(data)
            rows, starts, sizes, digests, lasts, held = [], [], [], [], [], 0
            for row in range(len(bounds) - 1):
                a, b = int(bounds[row]), int(bounds[row + 1])
                limits = np.concatenate([[0], local_limits(data[a:b], least), [b - a]]) if b > a else np.zeros(1, np.int64)
                edges = (limits + a).tolist()
                digests += [xxhash.xxh3_128_digest(raw[x:y]) for x, y in zip(edges, edges[1:])]
                starts.append(limits[:-1])
                sizes.append(np.diff(limits))
                rows.append(np.full(len(limits) - 1, row))
                lasts.append(limits[1:] == b - a)
                held += len(limits)
                if held > 200_000 or row == len(bounds) - 2:
                    both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(np.concatenate(rows))),
                            pa.array(np.concatenate(starts), pa.int32()),
                            pa.array(np.concatenate(sizes), pa.int32()),
                            pa.array(both[:, 0]),
                            pa.array(both[:, 1]),
                            pa.array(np.concatenate(lasts), pa.bool_()),
                        ],
                        names=["doc_id", "start", "size", "high", "low", "last"],
                    )
                    rows, starts, sizes, digests, lasts, held = [], [], [], [], [], 0

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, start int, size int, high long, low long, last boolean"
    )


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST, min_run: int = MIN_RUN) -> DataFrame:
    """doc_id, text_hash and spans: the byte runs of each document that an earlier place in the corpus already holds."""
    all_chunks = chunks(docs.select(row_key(doc_id, text).alias("doc_id"), F.col(text).alias("text")), least=least)
    place = F.struct("doc_id", "start")
    firsts = all_chunks.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("_last")).where(~F.col("first").eqNullSafe(F.col("_last")))
    # stored, so that the join can split the rows of a digest that very many documents hold
    firsts = written(firsts.drop("_last"), "first-chunks")
    copies = all_chunks.join(firsts, ["high", "low"]).where(~place.eqNullSafe(F.col("first")))
    runs = (
        copies.groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"), "last"))).alias("found"))
        .withColumn("spans", F.aggregate("found", F.expr("cast(array() as array<struct<start:int,end:int,last:boolean>>)"), _joined))
    )
    long = F.filter("spans", lambda x: (x["end"] - x["start"] >= min_run) | ((x["start"] == 0) & x["last"]))
    spans = F.transform(long, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return runs.select("doc_id.*", spans.alias("spans")).where(F.size("spans") > 0)


def _joined(runs, chunk):
    """Appends a chunk to the runs so far, or lengthens the last run if the chunk follows it."""
    last = F.get(runs, F.size(runs) - 1)
    longer = F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(F.struct(last["start"].alias("start"), chunk["end"].alias("end"), chunk["last"].alias("last"))))
    return F.when(last["end"] == chunk["start"], longer).otherwise(F.concat(runs, F.array(chunk)))


def remove_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without the bytes of their spans; a character cut in two at a span's end is dropped."""
    names = docs.columns
    joined = with_spans(docs, spans, doc_id, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text)).to_pylist()
            for row, found in enumerate(batch.column(len(names)).to_pylist()):
                if found:
                    raw, at, kept = texts[row].encode(), 0, []
                    for span in found:
                        kept.append(raw[at : span["start"]].decode(errors="ignore"))
                        at = span["end"]
                    texts[row] = "".join([*kept, raw[at:].decode(errors="ignore")])
            columns = list(batch.columns[:-1])
            columns[names.index(text)] = pa.array(texts, columns[names.index(text)].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(cut, docs.schema)
