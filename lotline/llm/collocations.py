"""Phrases whose words belong together, from exact phrase counts of the whole corpus.

``phrase_counts`` orders the suffixes of the text, each cut after a few words:

1. Tasks turn their texts into numbered words and merge equal suffixes.
2. The suffixes are routed by their leading words into ranges of the global
   order. A sample finds range limits of near-equal content; it has no effect
   on the counts. A frequent leading word, or a frequent pair, spans several
   ranges.
3. In each range, a multikey quicksort splits the suffix pointers by one word
   at a time into smaller, equal and greater. The size of an equal part is the
   count of its phrase. Parts that are too small for a frequent phrase are
   abandoned, small ones are sorted directly.

A phrase that lies across a range limit begins the limit's own suffix, so each
range counts these few phrases separately, and their counts are added.

``collocations`` scores phrases by how often they occur next to their parts.

NULL texts count as empty and a NULL language as ``und``. Repeated rows count
each time. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import written

#: Text bytes that a task turns into words at once, words whose suffixes it merges at once, and text bytes per range.
PIECE_BYTES = 1 << 20
BLOCK_WORDS = 1 << 20
RANGE_BYTES = 8 << 20
#: Suffixes sampled per range, and the size of a part that is sorted directly.
SAMPLES = 64
SMALL = 1 << 14

#: Marks the end of a piece. This byte occurs in no UTF-8 text.
END = b"\xff"
# ASCII letters in lower case; what ends a piece becomes END
_WORD_BYTES = bytes(0xFF if chr(c) in ".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_and_ends(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).replace(END, b" " + END + b" ").split()


def _cut(text: bytes) -> Iterator[bytes]:
    """The text in parts of about PIECE_BYTES, cut between words."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        stop = text.find(b" ", start + PIECE_BYTES)
        if stop < 0:
            break
        yield text[start:stop]
        start = stop
    yield text[start:]


class _Words:
    """Suffixes of many texts of one language, as numbers of their words."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {END: 0}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        numbers = self.numbers
        for part in _cut(text):
            found = np.array([numbers.setdefault(w, len(numbers)) for w in words_and_ends(part)], np.int32)
            self.parts.append(found)
            self.size += len(found)
        self.parts.append(np.zeros(1, np.int32))

    def suffixes(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words in order, the distinct suffixes in order as rows of places in them (from 1; 0 after the end), and their counts."""
        words = np.array(list(self.numbers), object)
        order = np.argsort(words)
        order = order[order != 0]
        place = np.zeros(len(words), np.int32)
        place[order] = np.arange(1, len(words))
        joined = np.concatenate([place[np.concatenate(self.parts)], np.zeros(length, np.int32)])
        rows = np.stack([joined[k : len(joined) - length + k] for k in range(length)], 1)
        rows = rows[rows[:, 0] > 0]
        for k in range(1, length):
            rows[rows[:, k - 1] == 0, k] = 0
        rows, counts = merged(rows, np.ones(len(rows), np.int64))
        return words[order], rows, counts


def merged(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows once, in order, with the sum of their counts."""
    if not len(rows):
        return rows, counts
    wide = rows.astype(np.int64)
    # two columns make one sort key
    keys = [wide[:, k] << 32 | wide[:, k + 1] if k + 1 < rows.shape[1] else wide[:, k] for k in range(0, rows.shape[1], 2)]
    order = np.lexsort(keys[::-1])
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)]))
    return rows[starts], np.add.reduceat(counts[order], starts)


def _first_at_least(words: np.ndarray, rows: np.ndarray, limit: list[bytes]) -> int:
    """Where a limit, given as words, falls among ordered rows."""
    low, high = 0, len(rows)
    for k, word in enumerate(limit):
        at = int(np.searchsorted(words, word)) + 1 if len(words) else 1
        column = rows[low:high, k]
        start = low + int(np.searchsorted(column, at))
        if at > len(words) or words[at - 1] != word:
            return start
        low, high = start, low + int(np.searchsorted(column, at, side="right"))
    return low


def _range_limits(docs: DataFrame, length: int) -> dict[str, list[list[bytes]]]:
    """Per language the first suffix of every range but the first."""
    sizes = {lang: n for lang, n in docs.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()}
    ranges = {lang: n // RANGE_BYTES + 1 for lang, n in sizes.items()}
    share = {lang: min(1.0, SAMPLES * ranges[lang] / max(1, n)) for lang, n in sizes.items() if ranges[lang] > 1}

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                picks = random.binomial(text.as_buffer().size, share.get(lang, 0)) if lang in share else 0
                if picks:
                    data = text.as_py().encode()
                    for at in random.integers(0, len(data), picks):
                        part = words_and_ends(data[at : at + 400])[1 : length + 1]
                        part = part[: part.index(END)] if END in part else part
                        if part:
                            langs.append(lang)
                            found.append(b" ".join(part))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "suffix"])

    limits = {}
    if share:
        for lang, found in docs.mapInArrow(sample, "lang string, suffix binary").groupBy("lang").agg(F.collect_list("suffix")).collect():
            ordered = sorted(bytes(s).split(b" ") for s in found)
            picked = [ordered[len(ordered) * k // ranges[lang]] for k in range(1, ranges[lang])]
            limits[lang] = [s for k, s in enumerate(picked) if k == 0 or s != picked[k - 1]]
    return limits


def _routed(docs: DataFrame, limits: dict[str, list[list[bytes]]], length: int) -> DataFrame:
    """Ordered suffixes of each task by language and range, with the words that they use."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
        held: dict[str, _Words] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = held.setdefault(lang, _Words())
                found.add(text.as_py().encode())
                if sum(f.size for f in held.values()) >= BLOCK_WORDS:
                    yield from held.items()
                    held = {}
        yield from held.items()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in blocks(batches):
            words, rows, counts = block.suffixes(length)
            cuts = [0, *(_first_at_least(words, rows, limit) for limit in limits.get(lang, [])), len(rows)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    used, places = np.unique(rows[a:b], return_inverse=True)
                    places = places.reshape(b - a, length).astype(np.int32) + (used[0] > 0)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang]),
                            pa.array([number], pa.int32()),
                            pa.array([b" ".join(words[used[used > 0] - 1])], pa.binary()),
                            pa.array([places.T.tobytes()], pa.binary()),
                            pa.array([counts[a:b].tobytes()], pa.binary()),
                        ],
                        ["lang", "range", "words", "suffixes", "counts"],
                    )

    return docs.mapInArrow(route, "lang string, range int, words binary, suffixes binary, counts binary")


def frequent_prefixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every beginning of a row that occurs at least ``least`` times, with its count, by multikey quicksort."""
    length = rows.shape[1]
    parts = [(np.arange(len(rows)), ())]
    while parts:
        pointers, begin = parts.pop()
        depth = len(begin)
        if depth == length or counts[pointers].sum() < least:
            continue
        if len(pointers) <= SMALL:
            ordered, n = merged(rows[pointers, depth:], counts[pointers])
            before = np.concatenate([[0], np.cumsum(n)])
            new = np.zeros(len(ordered), bool)
            new[0] = True
            for k in range(length - depth):
                new[1:] |= ordered[1:, k] != ordered[:-1, k]
                starts = np.flatnonzero(new)
                sums = before[np.append(starts[1:], len(ordered))] - before[starts]
                for at in np.flatnonzero((sums >= least) & (ordered[starts, k] > 0)):
                    yield (*begin, *ordered[starts[at], : k + 1].tolist()), int(sums[at])
            continue
        word = rows[pointers, depth]
        pivot = int(np.partition(word, len(word) // 2)[len(word) // 2])
        parts += [(pointers[word < pivot], begin), (pointers[word > pivot], begin)]
        equal = pointers[word == pivot]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            yield (*begin, pivot), total
            parts.append((equal, (*begin, pivot)))


def phrase_counts(docs: DataFrame, least: int = 30, length: int = 4) -> DataFrame:
    """lang, phrase, n_words and count of every phrase of up to ``length`` words that occurs ``least`` times in its language.

    The empty phrase counts all words. ``docs`` has the columns lang and text.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    limits = _range_limits(docs, length)

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, number = key[0].as_py(), key[1].as_py()
        parts = []
        for batch in batches:
            for words, places, n in zip(*(batch.column(name).to_pylist() for name in ("words", "suffixes", "counts"))):
                n = np.frombuffer(n, np.int64)
                parts.append((words.split(b" "), np.frombuffer(places, np.int32).reshape(length, len(n)).T, n))
        words = sorted({w for part, _, _ in parts for w in part})
        place = {w: k for k, w in enumerate(words, 1)}
        rows = np.concatenate([np.array([0, *(place[w] for w in part)], np.int32)[places] for part, places, _ in parts])
        counts = np.concatenate([n for _, _, n in parts])

        near = limits.get(lang, [])[max(0, number - 1) : number + 1]
        across = {tuple(place.get(w, -1) for w in limit[:k]) for limit in near for k in range(1, len(limit) + 1)}
        found = [((), int(counts.sum()))]
        found += [(p, int(counts[(rows[:, : len(p)] == p).all(1)].sum())) for p in across if -1 not in p]
        found += [(p, n) for p, n in frequent_prefixes(rows, counts, least) if p not in across]
        phrases = [b" ".join(words[w - 1] for w in p).decode() for p, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found)), pa.array(phrases), pa.array([len(p) for p, _ in found], pa.int32()), pa.array([n for _, n in found], pa.int64())],
            ["lang", "phrase", "n_words", "count"],
        )

    ranges = _routed(docs, limits, length).groupBy("lang", "range")
    counted = ranges.applyInArrow(count, "lang string, phrase string, n_words int, count long")
    summed = counted.groupBy("lang", "phrase", "n_words").agg(F.sum("count").alias("count"))
    return summed.where((F.col("count") >= least) | (F.col("n_words") == 0))


def _part(first: F.Column | int, size: F.Column | int) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = 30, length: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two to ``length`` words of every language by score.

    A phrase is cut into two parts where that gives the lowest score:
    2,000,000 times its count, divided by the sum of the parts' counts. A
    phrase is left out if a longer frequent phrase holds at least ``covered``
    percent of its occurrences.
    """
    counts = written(phrase_counts(docs, least, length), "phrase-counts")
    phrases = counts.where("n_words > 1")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"), "n_words")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("n_words")).alias("right"))
    of = lambda part, name: counts.where("n_words > 0").select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    # decimals, as the product may pass 64 bits
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)
    inside = phrases.where("n_words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size")).select("*", F.explode(starts).alias("at"))
    inside = inside.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("count").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.expr("cast(longer as decimal(20)) * 100") < F.expr("cast(a as decimal(20))") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
