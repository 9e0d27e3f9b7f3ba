"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts become vectors of hashed byte trigrams, damped and weighted by rarity,
plus a few terms for how much a text repeats itself. The strongest directions
of a labelled sample (a truncated singular value decomposition) span the latent
space. The sample's vectors are broadcast, and every document is compared with
all of them: one exact matrix product per block of documents. The ``NEIGHBOURS``
nearest vote with their labels, weighted by cosine similarity.

The sample has at most ``max_labelled`` rows, taken in the order of a hash of
the id, which bounds the broadcast whatever the corpus size. NULL and empty
texts, and any text with nothing in common with the sample, get the share of
label 1 in the sample; without labels every score is 0.5. Repeated rows get
equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.packed import BLANKS, mixed, pieces, span_hashes, word_limits

TERMS = 1024
FORM_TERMS = 32
LATENT = 64
NEIGHBOURS = 25
MAX_LABELLED = 8192
BLOCK = 256


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of up to BLOCK rows of damped term counts."""
    block = []
    for _, _, data, bounds in pieces(texts):
        code = data.astype(np.uint64)
        if len(code) > 2:
            code[:-2] |= (code[1:-1] << np.uint64(8)) | (code[2:] << np.uint64(16))
        term = (mixed(code) >> np.uint64(40)).astype(np.int64) % TERMS
        starts, ends, first = word_limits(data, bounds, BLANKS)
        words = span_hashes(data, starts, ends)
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            out = np.zeros(TERMS + FORM_TERMS, np.float32)
            if b > a:
                out[:TERMS] = np.log1p(np.bincount(term[a : max(a, b - 2)], minlength=TERMS))
                own = words[first[row] : first[row + 1]]
                if len(own):
                    # share of different words, given the length of the text: one term out of FORM_TERMS
                    usual = len(own) ** 0.9
                    share = min(1.0, len(np.unique(own)) / usual)
                    out[TERMS + int(share * (FORM_TERMS - 1))] = 0.35 * np.linalg.norm(out[:TERMS])
            block.append(out)
            if len(block) == BLOCK:
                yield np.stack(block)
                block = []
    if block:
        yield np.stack(block)


class Neighbours:
    """The labelled sample in its latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.share = float(labels.mean()) if len(labels) else 0.5
        if len(labels):
            self.rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
            weighted = self._unit(counts * self.rarity)
            self.centre = weighted.mean(axis=0)
            weighted -= self.centre
            _, directions = np.linalg.eigh(weighted.T @ weighted)
            self.directions = np.ascontiguousarray(directions[:, ::-1][:, :LATENT]).astype(np.float32)
            self.vectors = np.ascontiguousarray(self._unit(weighted @ self.directions).T)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        latent = self._unit((self._unit(counts * self.rarity) - self.centre) @ self.directions)
        cosine = latent @ self.vectors
        nearest = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(cosine, -nearest, axis=1)[:, -nearest:]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        vote = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where((total > 1e-6) & (counts.sum(axis=1) > 0), np.clip(vote, 0, 1), self.share).astype(float)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_labelled: int = MAX_LABELLED) -> Neighbours:
    """Learns from up to ``max_labelled`` rows of labels (doc_id, label 0 or 1) whose documents exist."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in term_counts(batch.column(2)):
                part = batch.slice(done, len(block))
                done += len(block)
                rows = pa.array([x.tobytes() for x in block], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), rows], names=["id", "label", "counts"])

    # at most max_labelled rows of an id and a number are broadcast
    sample = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")).select(F.col(doc_id).cast("string").alias("id"), "_label", F.col(text).cast("string").alias("text"))
    rows = sample.mapInArrow(count, "id string, label double, counts binary").toArrow().sort_by("id")
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, TERMS + FORM_TERMS)
    return Neighbours(counts, rows.column("label").to_numpy())


def score(docs: DataFrame, model: Neighbours, text: str = "text") -> DataFrame:
    """docs with ``score`` (0 to 1, higher: label 1 is likelier) in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text, "score")]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(block) for block in term_counts(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(np.concatenate([*scores, []]), pa.float64())], names=[*kept, "score"])

    return docs.select(*kept, F.col(text).cast("string")).mapInArrow(vote, docs.select(*kept).schema.add("score", "double"))
