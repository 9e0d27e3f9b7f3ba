"""The corpus jobs over whole tables, compared with plain computations of the same results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from lotline.llm import queries

ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    rows = queries.read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"] or "") for r in rows]


def compared(found, expected):
    """Both sides as sorted tuples, so that repeated rows count."""
    columns = [f for f in found.columns if f in expected[0]]
    assert set(columns) == set(expected[0])
    key = lambda row: tuple((x is None, str(x)) for x in row)
    left = sorted((tuple(r[c] for c in columns) for r in found.collect()), key=key)
    right = sorted((tuple(r[c] for c in columns) for r in expected), key=key)
    assert len(left) == len(right)
    wrong = [(a, b) for a, b in zip(left, right) if a != b]
    assert not wrong, wrong[:3]


def checksum_holds(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, str, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(m.start(), 0, "email", m.end()) for m in ADDRESS.finditer(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in NUMBERS.finditer(text) if all(int(x) <= 255 for x in m.group().split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and checksum_holds(digits(m))]
    found += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_personal_data(spark, sf0001, documents):
    expected = []
    for doc_id, text in documents:
        spans = fixed_spans(text)
        counts = Counter(kind for _, _, kind, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        expected.append({"doc_id": doc_id, "base_sha256": digest(listed)} | {f"n_{k}": counts[k] for k in ("email", "ip", "card", "phone")})
    compared(queries.find_personal_data(spark, sf0001).drop("spans"), expected)


def test_benchmark_leaks(spark, sf0001, documents):
    windows = defaultdict(set)
    for item in queries.read_table(spark, sf0001, "benchmark").collect():
        words = LETTER_WORDS.findall((item["text"] or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(item["item_id"])
    lengths, expected = {len(w) for w in windows}, []
    for doc_id, text in documents:
        words, hit, items = LETTER_WORDS.findall(text.translate(LOWER)), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(words[k : k + n])]
        listed = digest(",".join(sorted(map(str, items))))
        expected.append({"doc_id": doc_id, "n_words": len(words), "n_hit": len(hit), "n_items": len(items), "items_sha256": listed, "contaminated": bool(hit)})
    compared(queries.find_benchmark_leaks(spark, sf0001), expected)


def test_tokens(spark, sf0001, documents):
    from tokenizers import Tokenizer

    whole, expected = Tokenizer.from_file(queries.tokenizer_file()), []
    whole.no_truncation()
    whole.no_padding()
    for doc_id, text in documents:
        ids = whole.encode(text, add_special_tokens=False).ids
        packed, decoded = np.array(ids, "<u4").tobytes(), whole.decode(ids, skip_special_tokens=False)
        expected.append({"doc_id": doc_id, "n_tokens": len(ids), "ids_sha256": sha256(packed).hexdigest(), "decoded_sha256": digest(decoded)})
    compared(queries.encode_and_decode(spark, sf0001), expected)


def test_repeated_strings(spark, sf0001, documents):
    texts = [(doc_id, text.encode()) for doc_id, text in documents]
    seen = Counter(hash(b[k : k + 200]) for _, b in texts for k in range(len(b) - 199))
    expected = []
    for doc_id, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[hash(b[k : k + 200])] > 1:
                gone[k : k + 200] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        expected.append({"doc_id": doc_id, "n_bytes": len(b), "n_removed": int(gone.sum()), "n_spans": runs, "kept_sha256": sha256(kept).hexdigest()})
    compared(queries.find_repeated_strings(spark, sf0001), expected)


def test_similar_documents(spark, sf0001, documents):
    sets, holders = [], defaultdict(list)
    for place, (_, text) in enumerate(documents):
        words = BLANK_WORDS.findall(text.translate(LOWER))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
        for shingle in sets[-1]:
            holders[shingle].append(place)
    lowest = [doc_id for doc_id, _ in documents]
    links = set()
    for a, own in enumerate(sets):
        shared = Counter(b for shingle in own for b in holders[shingle] if b < a)
        links |= {(a, b) for b, n in shared.items() if 100 * n >= 85 * (len(own) + len(sets[b]) - n)}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    expected = [{"doc_id": doc_id, "n_shingles": len(own), "component_id": low} for (doc_id, _), own, low in zip(documents, sets, lowest)]
    compared(queries.group_similar_documents(spark, sf0001), expected)


def test_quality_measures(spark, sf0001, documents):
    expected = []
    for doc_id, text in documents:
        words, places, lines = BLANK_WORDS.findall(text), defaultdict(list), [x for x in text.split("\n") if BLANK_WORDS.search(x)]
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = len({k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)})
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "word_chars": sum(map(len, words)),
                "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                "n_dup_lines": len(lines) - len(set(lines)),
                "n_repeat_words": repeated,
                "base_failed": len(words) < 20 or 100 * repeated > 30 * len(words),
            }
        )
    found = queries.judge_quality(spark, sf0001)
    assert found.where("base_failed and kept").count() == 0
    compared(found.drop("kept", "failed_rules"), expected)


def test_shards(spark, sf0001, documents):
    rows = queries.shard_documents(spark, sf0001).collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((doc_id, len(text.encode()) + 16) for doc_id, text in documents)
    for shard in range(queries.SHARDS):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_quality_scores_separate_held_out_labels(spark, sf0001):
    scored = {r["doc_id"]: r for r in queries.score_quality(spark, sf0001).collect()}
    labels = [(r["quality"], scored[r["doc_id"]]["score"]) for r in queries.read_table(spark, sf0001, "labels").collect() if scored[r["doc_id"]]["held_out"]]
    good, bad = ([score for label, score in labels if label == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.8
