"""Benchmark decontamination with an FM-index per training shard.

The question is turned round: not the benchmark is indexed but the training
text, shard by shard, and all benchmark windows are searched in it at once.

1. A shard is an Arrow batch of documents. Its words become symbols: the rank of the
   word among the benchmark's words, or a break for any other word. A window
   can't contain a break, so only runs of benchmark words that are as long as
   the shortest window enter the index.
2. The suffix order of the shard gives its Burrows-Wheeler transform, kept as a
   wavelet matrix: one bit row per bit of a symbol, with running counts.
3. Backward search narrows the suffix interval of every window symbol by
   symbol, for all windows together.
4. Suffix positions are sampled. An occurrence walks back through the text
   until it meets a sampled one.
5. The occurrences in a document are merged to removal spans.

Words are runs of ASCII letters and digits and of any non-ASCII characters,
compared in lower case (A-Z only). A window is ``window`` consecutive words of
an item; an item with fewer words is one window. NULL and wordless texts have
no windows and no hits. Repeated documents each get their own result, and
repeated items count once per item id. Items without an id are searched like
any other, but add no name to the items found. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.llm.packed import LOWER, byte_set, pieces, span_hashes, text_bytes, word_limits

WINDOW = 10
#: Bytes of benchmark text that one pass searches; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
BREAKS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SAMPLE = 8
FOUND = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    _, rank = np.unique(symbols, return_inverse=True)
    n, step = len(symbols), 1
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank, step = new, step * 2
        if rank.max(initial=0) == n - 1 or step >= n:
            return np.argsort(rank, kind="stable")


class WaveletMatrix:
    """Counts of a symbol before any position, from one bit row per bit."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.rows = []
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (symbols >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            zeros = len(symbols) - int(counts[-1])
            self.rows.append((bit, counts, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each end."""
        start = np.zeros_like(end)
        for bit, counts, zeros in self.rows:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + counts[start], start - counts[start])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - start


class ShardIndex:
    """FM-index of a sequence of symbols from 0 to top."""

    def __init__(self, symbols: np.ndarray, top: int):
        # the end mark sorts before every symbol and occurs once, which makes steps back exact
        symbols, top = np.append(symbols + 1, 0), top + 1
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, top)
        self.sampled = order % SAMPLE == 0
        self.slot = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval of every phrase (a row of symbols), by backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1] + 1:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            s = symbol[open_]
            low[open_] = self.below[s] + self.ranks.rank(s, low[open_])
            high[open_] = self.below[s] + self.ranks.rank(s, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: steps back to the nearest sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walk := np.flatnonzero(~self.sampled[rows])):
            s = self.last[rows[walk]]
            rows[walk] = self.below[s] + self.ranks.rank(s, rows[walk])
            steps[walk] += 1
        return self.samples[self.slot[rows]] + steps


class Phrases:
    """The distinct windows of a block of benchmark items, as symbols, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        data, bounds = text_bytes(pa.array([text for _, text in items], pa.string()))
        starts, ends, first = word_limits(data, bounds, BREAKS)
        hashes = span_hashes(data, starts, ends, LOWER)
        self.words = np.unique(hashes)
        symbols = np.searchsorted(self.words, hashes) + 1
        self.names = [name for name, _ in items]
        holders: dict[tuple, set[int]] = {}
        for item in range(len(items)):
            own = symbols[first[item] : first[item + 1]].tolist()
            for k in range(max(1, len(own) - window + 1) if own else 0):
                holders.setdefault(tuple(own[k : k + window]), set()).add(item)
        self.groups = []
        for size in sorted({len(x) for x in holders}):
            rows = [x for x in holders if len(x) == size]
            self.groups.append((size, np.array(rows, np.int64), [sorted(holders[x]) for x in rows]))
        self.shortest = min((size for size, _, _ in self.groups), default=0)


def _search_batch(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """For each text: its words, the (first, end) byte spans covered by windows, and the items found."""
    rows = len(texts)
    n_words, spans, items = np.zeros(rows, np.int64), [[] for _ in range(rows)], [set() for _ in range(rows)]
    kept_symbols, kept_rows, kept_starts, kept_ends = [], [], [], []
    for row, end, data, bounds in pieces(texts):
        starts, ends, first = word_limits(data, bounds, BREAKS)
        n_words[row:end] = np.diff(first)
        if not phrases.shortest or not len(starts):
            continue
        hashes = span_hashes(data, starts, ends, LOWER)
        at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
        known = phrases.words[at] == hashes
        # runs of benchmark words within a text
        opens = known & ~np.concatenate([[False], known[:-1]])
        heads = first[:-1][first[:-1] < len(known)]
        opens[heads] = known[heads]
        run = np.cumsum(opens) - 1
        long = known & (np.bincount(run[known], minlength=int(run[-1]) + 2)[run] >= phrases.shortest)
        keep = np.flatnonzero(long)
        if not len(keep):
            continue
        # each run is followed by a break
        gaps = np.flatnonzero(np.diff(run[keep])) + 1
        texts_of = row + np.searchsorted(first, keep, side="right") - 1
        kept_symbols += [np.insert(at[keep] + 1, gaps, 0), np.zeros(1, np.int64)]
        for store, values in ((kept_rows, texts_of), (kept_starts, starts[keep] - bounds[texts_of - row]), (kept_ends, ends[keep] - bounds[texts_of - row])):
            store += [np.insert(values, gaps, -1), np.full(1, -1)]
    if not kept_symbols:
        return n_words, spans, items
    symbols, of, start, stop = map(np.concatenate, (kept_symbols, kept_rows, kept_starts, kept_ends))
    index = ShardIndex(symbols, len(phrases.words))
    covered = np.zeros(len(symbols) + 1, np.int64)
    for size, windows, holders in phrases.groups:
        low, high = index.search(windows)
        found = np.flatnonzero(low < high)
        counts = (high - low)[found]
        which = np.repeat(found, counts)
        rows_at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[found], counts)
        places = index.locate(rows_at)
        np.add.at(covered, places, 1)
        np.add.at(covered, places + size, -1)
        for text, window in set(zip(of[places].tolist(), which.tolist())):
            items[text].update(phrases.names[i] for i in holders[window] if phrases.names[i] is not None)
    hit = np.flatnonzero(np.cumsum(covered)[:-1] > 0)
    for text, a, b in zip(of[hit].tolist(), start[hit].tolist(), stop[hit].tolist()):
        spans[text].append((a, b))
    return n_words, spans, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs with n_words, hit_words (byte spans of the words inside any window) and items (ids found).

    Only one block of the benchmark is sent to the tasks at a time. Each further
    block is one more step over the same rows, without a shuffle.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + int(size) // block_bytes
    phrased = benchmark.select(F.col(item_id).cast("string").alias("name"), F.coalesce(F.col(item_text), F.lit("")).alias("body"))
    out = docs.drop("n_words", "hit_words", "items")
    for name, kind in (("n_words", "long"), ("hit_words", FOUND), ("items", "array<string>")):
        out = out.withColumn(name, F.lit(None).cast(kind))
    schema = out.schema
    names = schema.names
    for block in range(blocks):
        rows = phrased.where(F.pmod(F.xxhash64("name", "body"), F.lit(blocks)) == block).toLocalIterator()
        phrases = Phrases([(r["name"], r["body"]) for r in rows], window)

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, items = _search_batch(batch.column(names.index(text)), phrases)
                hits, ids = batch.column(names.index("hit_words")).to_pylist(), batch.column(names.index("items")).to_pylist()
                spans = [sorted({*((x["start"], x["end"]) for x in old or []), *new}) for old, new in zip(hits, spans)]
                ids = [sorted({*(old or []), *new}) for old, new in zip(ids, items)]
                columns = list(batch.columns)
                columns[names.index("n_words")] = pa.array(n_words, pa.int64())
                kind = batch.schema.field("hit_words").type
                columns[names.index("hit_words")] = pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], kind)
                columns[names.index("items")] = pa.array(ids, batch.schema.field("items").type)
                yield pa.RecordBatch.from_arrays(columns, names=names)

        out = out.mapInArrow(search, schema)
    return out


def remove_contamination(found: DataFrame, text: str = "text") -> DataFrame:
    """The documents of find_contamination without the passages that benchmark windows cover.

    Neighbouring hit words are one passage; the characters between them go too.
    A document that has nothing else left keeps an empty text.
    """
    names, schema = found.columns, found.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text)).to_pylist()
            for row, words in enumerate(batch.column(names.index("hit_words")).to_pylist()):
                if words:
                    raw, kept, at, last = texts[row].encode(), [], 0, None
                    for word in words:
                        if last is None or BREAKS[np.frombuffer(raw[last : word["start"]], np.uint8)].all():
                            if last is None:
                                kept.append(raw[at : word["start"]])
                        else:
                            kept.append(raw[last : word["start"]])
                        last = word["end"]
                    kept.append(raw[last:])
                    texts[row] = b"".join(kept).decode()
            columns = list(batch.columns)
            columns[names.index(text)] = pa.array(texts, batch.schema.field(text).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return found.mapInArrow(cut, schema)
