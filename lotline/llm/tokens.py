"""Byte-pair encoding and decoding with reuse of content-defined chunks.

A rolling hash cuts each text into chunks that documents with shared passages
have in common. A task encodes every distinct chunk once and keeps the result
for the documents that follow (up to ``CACHE_BYTES``, then it starts afresh).

Tokens may span a cut, so chunk joins are repaired. The encoder first splits a
text into pre-tokens, and none of them runs from a visible character into a
space. Around each cut, the text between the nearest such places on both sides
is encoded anew; both neighbours agree with the whole text up to there. The
ids therefore equal those of encoding the whole text at once.

The tokenizer is a JSON file of the ``tokenizers`` library holding a byte-level
BPE without normaliser. Its special tokens are recognised in texts. NULL texts
count as empty and give no ids. Repeated rows give repeated results.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from lotline.llm.chunking import sparse_limits
from lotline.llm.packed import text_bytes

#: How byte-level BPE splits a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BITS = 8
CACHE_BYTES = 64 << 20
OUT_BYTES = 4 << 20


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself, or the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoding that a tokenizer's JSON text describes."""
    spec = json.loads(tokenizer)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    if spec.get("normalizer") or spec["model"]["type"] != "BPE" or any(" " in x for x in special):
        raise ValueError("only byte-level BPE without normaliser, and with special tokens without spaces, is supported")
    values = _printable_bytes()
    ranks = {bytes(values[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    def __init__(self, tokenizer: str):
        self.encoding = load_encoding(tokenizer)
        self.marks = [x.encode() for x in self.encoding.special_tokens_set]
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _ids(self, chunk: bytes) -> bytes:
        found = self.known.get(chunk)
        if found is None:
            text = chunk.decode()
            marked = any(x in chunk for x in self.marks)
            ids = self.encoding.encode(text, allowed_special="all") if marked else self.encoding.encode_ordinary(text)
            found = np.array(ids, "<u4").tobytes()
            if self.held > CACHE_BYTES:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk) + len(found) + 100
        return found

    def encode(self, data: np.ndarray) -> bytes:
        """Ids of one text (its UTF-8 bytes), as little-endian unsigned 32-bit integers."""
        if not len(data):
            return b""
        cuts = sparse_limits(data, CHUNK_BITS)
        visible = (data > 32) & (data < 127)
        agreed = np.concatenate([[0], np.flatnonzero(visible[:-1] & (data[1:] == 32)) + 1, [len(data)]])
        right = np.searchsorted(agreed, cuts)
        left = np.searchsorted(agreed, cuts, side="right") - 1
        edges = agreed[np.unique(np.concatenate([[0], left, right, [len(agreed) - 1]]))].tolist()
        raw = data.tobytes()
        return b"".join([self._ids(raw[a:b]) for a, b in zip(edges, edges[1:])])


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """docs with the column ``ids`` (binary: little-endian unsigned 32-bit integers) in place of the text.

    The tokenizer file is read here and sent to the tasks, so only this process needs it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in (text, "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer.value)
        for batch in batches:
            data, bounds = text_bytes(batch.column(len(kept)))
            first, ids, held = 0, [], 0
            for row in range(batch.num_rows):
                ids.append(encoder.encode(data[bounds[row] : bounds[row + 1]]))
                held += len(ids[-1])
                if held > OUT_BYTES or row == batch.num_rows - 1:
                    columns = [batch.column(k).slice(first, row + 1 - first) for k in range(len(kept))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=[*kept, "ids"])
                    first, ids, held = row + 1, [], 0

    schema = docs.select(*kept).schema.add("ids", "binary")
    return docs.select(*kept, text).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """encoded with the texts that its ids stand for; a sequence that isn't valid UTF-8 gets replacement characters."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in encoded.columns if c != text]
    place = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer.value)
        for batch in batches:
            first, texts, held = 0, [], 0
            for row, packed in enumerate(batch.column(place)):
                numbers = np.frombuffer(packed.as_py() or b"", "<u4").tolist()
                texts.append(encoding.decode_bytes(numbers).decode(errors="replace"))
                held += len(texts[-1])
                if held > OUT_BYTES or row == batch.num_rows - 1:
                    part = batch.slice(first, row + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*kept, text])
                    first, texts, held = row + 1, [], 0

    return encoded.select(*kept).mapInArrow(decode, encoded.select(*kept).schema.add(text, "string"))
