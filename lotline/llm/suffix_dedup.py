"""Removal of every byte inside a string that occurs more than once.

Any two places whose next ``length`` bytes are equal are found by sorting
suffixes, block by block, without ever ordering the whole corpus.

1. Cover sample. Of all 32-byte strings inside a ``length``-byte string, the one
   with the lowest hash is its sample. Two equal strings have their samples at
   the same offset: the property that a difference cover has for any two
   suffixes, but needing one position in 85 instead of one in 11. Neighbouring
   suffixes with the same sample form a segment.
2. Ranks. All segments are counted by sample. A segment whose sample occurs once
   has no repeats. Where all segments of a sample are the same text, every
   suffix in them is repeated. Only the rest needs sorting.
3. Suffix buckets. The remaining segments meet by sample. Each bucket is sorted
   on its own, by hashes of the suffixes' first ``length`` bytes, which
   resolves even the longest ties in one step. A bucket holds each distinct text once, however
   many documents repeat it.
4. Crowded samples. A line that very many documents share, each with other text
   round it, has more different texts than a bucket should hold. Their suffixes
   are counted by hash instead, so one sample spreads over all tasks.

Matches stay within a text. NULL texts count as empty; texts shorter than
``length`` have no spans. Rows that repeat an id are documents of their own;
rows equal in id and text share one result row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.chunking import sliding_min
from lotline.llm.packed import pieces, span_hashes, text_bytes
from lotline.llm.tables import row_key, written

LENGTH = 200
SAMPLE = 32
#: Corpus bytes per suffix bucket.
BUCKET_BYTES = 2 << 20
SPANS = "array<struct<start:int,end:int>>"


def _segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, end of suffixes and sample of every segment."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - SAMPLE + 1)
    short = span_hashes(data, at, at + SAMPLE)
    sample = sliding_min(short, length - SAMPLE + 1)
    inside = np.zeros(n + 1, np.int8)
    whole = np.flatnonzero(np.diff(bounds) >= length)
    inside[bounds[whole]] += 1
    inside[bounds[whole + 1] - length + 1] -= 1
    inside = np.cumsum(inside[: len(sample)], dtype=np.int8).astype(bool)
    change = np.ones(len(sample) + 1, bool)
    # a suffix that starts at its own sample is the last with it, even if the same string follows again
    change[1:-1] = (sample[1:] != sample[:-1]) | (sample[:-1] == short[: len(sample) - 1]) | ~inside[1:] | ~inside[:-1]
    change[bounds[bounds <= len(sample)]] = True
    edges = np.flatnonzero(change)
    first, end = edges[:-1], edges[1:]
    kept = inside[first]
    return first[kept], end[kept], sample[first[kept]]


def segments(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """sample, text hash, doc_id and suffix range (first, end) of every segment of docs (doc_id, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in pieces(batch.column(1)):
                first, end, sample = _segments(data, bounds, length)
                owner = np.searchsorted(bounds, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(sample.view(np.int64)),
                        pa.array(span_hashes(data, first, end + length - 1).view(np.int64)),
                        batch.column(0).take(pa.array(row + owner)),
                        pa.array((first - bounds[owner]).astype(np.int32)),
                        pa.array((end - bounds[owner]).astype(np.int32)),
                    ],
                    names=["sample", "whole", "doc_id", "first", "end"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"sample long, whole long, doc_id {kind}, first int, end int")


def _repeats(length: int):
    """Marks the repeated suffixes of all segments in the buckets of one task's batch."""

    def sort(table: pa.Table) -> pa.Table:
        data, bounds = text_bytes(table.column("body").combine_chunks())
        counts = np.diff(bounds) - length + 1
        at = np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        ranks = span_hashes(data, at, at + length)
        owner = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(ranks, kind="stable")
        same = ranks[order[1:]] == ranks[order[:-1]]
        repeated = np.zeros(len(at) + 1, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated[:-1] |= (table.column("times").to_numpy() > 1)[owner]
        # runs of repeated suffixes within a segment
        new = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
        before = np.concatenate([[False], repeated[:-2]]) & ~new if len(owner) else new
        opens = np.flatnonzero(repeated[:-1] & ~before)
        last = np.concatenate([new[1:], [True]]) if len(owner) else new
        closes = np.flatnonzero(repeated[:-1] & (~repeated[1:] | last))
        base = (np.cumsum(counts) - counts)[owner[opens]]
        return pa.table(
            {
                "sample": table.column("sample").combine_chunks().take(pa.array(owner[opens])),
                "whole": table.column("whole").combine_chunks().take(pa.array(owner[opens])),
                "from": pa.array((opens - base).astype(np.int32)),
                "to": pa.array((closes - base + 1).astype(np.int32)),
            }
        )

    return sort


def _suffixes(length: int):
    """One row per suffix of each segment text: its place in the segment and the hash of its first bytes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(3))
            counts = np.diff(bounds) - length + 1
            owner = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(counts.sum()) - (np.cumsum(counts) - counts)[owner]
            first = bounds[owner] + at
            columns = [column.take(pa.array(owner)) for column in batch.columns[:3]]
            hashes = pa.array(span_hashes(data, first, first + length).view(np.int64))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(at.astype(np.int32)), hashes], names=["sample", "whole", "times", "at", "suffix"])

    return split


def _counted_repeats(bodies: DataFrame, length: int) -> DataFrame:
    """The runs that _repeats finds, by counting suffixes over all tasks."""
    suffixes = bodies.mapInArrow(_suffixes(length), "sample long, whole long, times long, at int, suffix long")
    # stored, so that the join can split the rows of a suffix that very many texts hold
    again = written(suffixes.groupBy("suffix").agg(F.sum("times").alias("n")).where("n > 1").select("suffix"), "suffixes")
    places = suffixes.join(again, "suffix").groupBy("sample", "whole").agg(F.array_sort(F.collect_list("at")).alias("at"))
    opens = F.filter("at", lambda x, k: F.coalesce(F.get("at", k - 1) != x - 1, F.lit(True)))
    closes = F.filter("at", lambda x, k: F.coalesce(F.get("at", k + 1) != x + 1, F.lit(True)))
    runs = places.select("sample", "whole", F.explode(F.arrays_zip(opens.alias("opens"), closes.alias("closes"))).alias("run"))
    return runs.select("sample", "whole", F.col("run.opens").alias("from"), (F.col("run.closes") + 1).alias("to"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """doc_id, text_hash and spans: the maximal byte runs covered by strings of ``length`` bytes that occur elsewhere too."""
    texts = docs.select(row_key(doc_id, text).alias("doc_id"), F.col(text).alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    found = segments(texts, length)
    # stored counts let the joins below split the rows of a sample that very many documents hold
    again = written(found.groupBy("sample").agg(F.count("*").alias("n")).where("n > 1").select("sample"), "samples")
    repeated = written(found.join(again, "sample"), "segments")
    # counted per text before anything meets by sample, so that a sample which very many documents hold is spread and small
    texts_of = written(repeated.groupBy("sample", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "end")).alias("at")), "segment-texts")
    kinds = written(texts_of.groupBy("sample").agg(F.count("*").alias("n")), "samples")
    mixed = repeated.join(kinds.where("n > 1").select("sample"), "sample")
    alike = repeated.join(kinds.where("n = 1").select("sample"), "sample")
    # a segment text has less than twice length bytes, so the texts of one sample never outgrow a bucket
    most = max(1, BUCKET_BYTES // (2 * length))
    body = F.substring(F.col("text").cast("binary"), F.col("at.first") + 1, F.col("at.end") - F.col("at.first") + (length - 1))

    def bodies(which: Column) -> DataFrame:
        held = texts_of.join(kinds.where(which).select("sample"), "sample")
        # the texts are shuffled in the way in which callers join them with the spans, so Spark can use that exchange twice
        return texts.join(held, F.col("doc_id").eqNullSafe(F.col("at.doc_id"))).select("sample", "whole", "times", body.cast("string").alias("body"))

    sorted_ = bodies(F.col("n").between(2, most)).groupBy(F.pmod("sample", F.lit(buckets)).alias("bucket")).applyInArrow(_repeats(length), "sample long, whole long, from int, to int")
    crowded = F.col("n") > most
    if kinds.where(crowded).take(1):
        sorted_ = sorted_.union(_counted_repeats(bodies(crowded), length))

    span = lambda start, end: F.struct(start.cast("int").alias("start"), (end + (length - 1)).cast("int").alias("end")).alias("span")
    parts = mixed.join(sorted_, ["sample", "whole"]).select("doc_id", span(F.col("first") + F.col("from"), F.col("first") + F.col("to")))
    parts = parts.union(alike.select("doc_id", span(F.col("first"), F.col("end"))))
    spans = parts.groupBy("doc_id").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    return spans.select("doc_id.*", F.aggregate("spans", F.expr(f"cast(array() as {SPANS})"), _merged).alias("spans"))


def _merged(spans, span):
    """Appends a span to those before it, or lengthens the last one that it touches."""
    last, end = F.element_at(spans, -1), F.greatest(F.element_at(spans, -1)["end"], span["end"])
    longer = F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(last["start"].alias("start"), end.alias("end"))))
    return F.when(F.size(spans) == 0, F.array(span)).when(span["start"] <= last["end"], longer).otherwise(F.concat(spans, F.array(span)))


def kept_bytes(text, spans):
    """The text's bytes outside the spans, as a string column that may be cut inside a character."""
    none = F.expr(f"cast(array() as {SPANS})")
    found = F.coalesce(spans, none)
    raw = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.transform(found, lambda x: x["end"]))
    ends = F.concat(F.transform(found, lambda x: x["start"]), F.array(F.octet_length(raw)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(raw, a + 1, b - a).cast("string")), "")
