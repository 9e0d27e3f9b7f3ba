"""Ranked search, exact de-duplication and collocations against plain computations.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotline.llm import collocations, exact_dedup, queries, ranked_search

LOWER = {k: k + 32 for k in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, score string, rank string, file string"


def documents(spark, rows):
    """Rows of (id, text, lang) with extra columns whose names clash with results."""
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}é" + rng.choice(["", "", "", ".", ","]) for _ in range(words))


ROWS = [(k, prose(k, 5 + 7 * (k % 60)), "en" if k % 3 else None) for k in range(300)]
ROWS += [(1000 + k, ROWS[7][1], "en") for k in range(80)]
ROWS += [(2000, None, None), (2001, "", "fr"), (2002, " \t\n", "fr"), (2003, "w1É w2é", "en"), (2004, "W3é " * 30_000, "en"), (None, ROWS[5][1], "en")]


def term_counts(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def ranking(rows, items, k):
    counted = [(d, term_counts(text)) for d, text in rows]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1)))
    found = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in term_counts(text) if c[w])
            if score and doc is not None:
                scores.append((-score, doc))
        found += [(item, at, doc, -score) for at, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_ranked_search_equals_scoring_every_document(spark):
    items = [(1, "W1é w1É w39é, w38é"), (2, None), (3, ""), (4, "nowhere"), (5, prose(5, 50)), (5, "w3é"), (None, "w2é w30é")]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    found = ranked_search.ranked_documents(documents(spark, ROWS), table, k=20)
    assert sorted(map(tuple, found.collect()), key=str) == ranking([r[:2] for r in ROWS], items, 20)


def test_ranked_search_without_rows(spark):
    docs, items = documents(spark, ROWS[:5]), spark.createDataFrame([(1, "w1é")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0


def test_search_of_benchmark(spark, sf0001):
    read = lambda name, *columns: [tuple(r) for r in queries.read_table(spark, sf0001, name).select(*columns).collect()]
    expected = ranking(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 50)
    assert sorted(map(tuple, queries.search_benchmark(spark, sf0001).collect()), key=str) == expected


def equal_groups(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    return sorted(((m[3], min(g)[3], len(g)) for g in groups.values() for m in g), key=str)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: exact_dedup.F.length(text) % 5], ids=["sha256", "clashing"])
def test_exact_duplicates_across_arrivals(spark, scratch, digest):
    """Documents arrive in two loads; a digest shared by different texts must not join them."""
    rows = ROWS + [(3000, "A b\nc", "en"), (3001, "Abc", "en"), (3002, "A b c", "en"), (3002, "A b c", "en"), (3003, "abc", "en")]
    for load in (rows[::2], rows[1::2], []):
        documents(spark, load).write.mode("append").parquet(f"{scratch}/docs")
        exact_dedup.absorb(spark, f"{scratch}/docs", f"{scratch}/state", digest=digest)
    found = exact_dedup.decisions(spark, f"{scratch}/docs", f"{scratch}/state", digest=digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == equal_groups([r[:2] for r in rows])
    assert sum(r.kept for r in found) == len({re.sub(r"\s", "", r[1] or "") for r in rows})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_without_rows(spark, scratch):
    documents(spark, ROWS[:1]).where("false").write.parquet(f"{scratch}/docs")
    exact_dedup.absorb(spark, f"{scratch}/docs", f"{scratch}/state")
    assert exact_dedup.decisions(spark, f"{scratch}/docs", f"{scratch}/state").count() == 0


def test_equal_documents_of_a_table(spark, sf0001):
    rows = [tuple(r) for r in queries.read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    found = queries.find_equal_documents(spark, sf0001).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == equal_groups(rows)


def phrase_table(rows, length):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(length + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - max(k, 1) + 1))
    return counts


def strongest(counts, least, top):
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        rows = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, at, p.decode(), -a, left, right, count[()], -score) for at, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_collocations_equal_plain_counts_with_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5000)
    rows = [(lang, text) for _, text, lang in ROWS]
    found = collocations.collocations(documents(spark, ROWS), least=20, top=100)
    assert sorted(map(tuple, found.collect())) == strongest(phrase_table(rows, 4), 20, 100)


def test_collocations_without_rows(spark):
    assert collocations.collocations(documents(spark, ROWS[:1]).where("false")).count() == 0
    assert collocations.collocations(documents(spark, [(1, None, None), (2, ".,", "en")])).count() == 0


def test_quicksort_counts_equal_plain_counts(monkeypatch):
    monkeypatch.setattr(collocations, "SMALL", 10)
    rng = np.random.default_rng(3)
    rows = np.minimum(rng.integers(0, 9, (5000, 4)), rng.integers(0, 9, (5000, 4))).astype(np.int32)
    for k in range(1, 4):
        rows[rows[:, k - 1] == 0, k] = 0
    times = rng.integers(1, 4, len(rows))
    expected = Counter()
    for row, n in zip(rows.tolist(), times.tolist()):
        for k in range(1, 5):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    found = list(collocations.frequent_prefixes(rows, times, 25))
    assert dict(found) == {p: n for p, n in expected.items() if n >= 25} and len(found) == len(dict(found))


def test_words_of_a_long_text_are_whole(monkeypatch):
    monkeypatch.setattr(collocations, "PIECE_BYTES", 50)
    block = collocations._Words()
    block.add(("Word " * 100 + "x" * 200 + " end.").encode())
    words, rows, counts = block.suffixes(2)
    assert [w.decode() for w in words] == ["end", "word", "x" * 200] and rows.tolist() == [[1, 0], [2, 2], [2, 3], [3, 1]] and counts.tolist() == [1, 99, 1, 1]
