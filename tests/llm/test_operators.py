"""Every corpus operator against a plain computation over small, odd rows.

All texts, conversations, addresses and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm import (
    chunk_dedup,
    decontamination,
    jaccard_join,
    neighbour_quality,
    personal_data,
    quality_rules,
    reply_trees,
    sharding,
    suffix_dedup,
    tokens,
)
from lotline.llm.links import components
from lotline.llm.queries import tokenizer_file
from lotline.llm.tables import with_spans

SCHEMA = "doc_id long, text string, lang string, source string, size long, n_words string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def corpus(spark, texts):
    """Documents with ids from 0, and extra columns whose names clash with results."""
    return spark.createDataFrame([(k, t, None if k % 3 else "en", "s", 7, "x") for k, t in enumerate(texts)], SCHEMA)


BASE = prose(1, 120)
ODD = [None, "", " \n\t ", "a", "É", "aaaa" * 300, BASE, BASE, BASE.replace("a", "b", 1), "long " * 5000, "x\x00y <|endoftext|> z    q\r\n", prose(2, 90) + " " + BASE[100:500]]


def test_empty_tables_give_empty_results(spark):
    docs = corpus(spark, ["x"]).where("false")
    assert quality_rules.judge(docs).count() == 0
    assert sharding.assign_shards(docs, 4).count() == 0
    assert jaccard_join.similar_documents(docs).count() == 0
    assert suffix_dedup.repeated_spans(docs).count() == 0
    assert chunk_dedup.repeated_spans(docs).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert decontamination.find_contamination(docs, docs.withColumn("item_id", F.col("doc_id"))).count() == 0
    assert tokens.encode_documents(docs, tokenizer_file()).count() == 0


def test_quality_measures_of_odd_texts(spark):
    rows = {r["doc_id"]: r for r in quality_rules.judge(corpus(spark, ODD)).collect()}
    assert len(rows) == len(ODD)
    for k, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows: dict = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
        assert (rows[k]["n_words"], rows[k]["n_repeat_words"]) == (len(words), len(covered))
    assert not rows[0]["kept"] and rows[6]["kept"]


def test_cutoffs_follow_the_group(spark):
    usual = [(k, f"{prose(k, 40)} {'# ' * 12}", "en", "code", 0, "") for k in range(40)]
    plain = [(100 + k, prose(k, 40) + (" # # # # # # # # # # # #" if k == 0 else ""), "en", "news", 0, "") for k in range(40)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(usual + plain, SCHEMA)).collect()}
    assert all(kept[k] for k in range(40)) and not kept[100] and all(kept[k] for k in range(101, 140))


def test_common_junk_and_small_groups_of_junk_are_rejected(spark):
    junk = lambda k: " ".join(f"{word} #" for word in prose(k, 40).split())
    group = lambda first, size, bad, lang, source: [(first + k, junk(first + k) if k < bad else prose(first + k, 40), lang, source, 0, "") for k in range(size)]
    groups = [(0, 100, 30, "en", "a"), (200, 3, 3, "en", "b"), (300, 3, 1, None, "b"), (400, 60, 60, "en", "c"), (500, 100, 0, "en", None), (700, 1, 1, "fr", "a")]
    rows = [row for one in groups for row in group(*one)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {first + k: k >= bad for first, size, bad, _, _ in groups for k in range(size)}


def test_shards_are_even_and_slots_gapless(spark):
    texts = [prose(k, 30) for k in range(300)] + [BASE] * 150 + [None, ""]
    rows = sharding.assign_shards(corpus(spark, texts), 8).collect()
    held = {s: [r for r in rows if r["shard"] == s] for s in range(8)}
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in held.values())


def test_wavelet_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 5, 400)
    index = decontamination.ShardIndex(symbols, 4)
    for size in (1, 3, 6):
        phrase = symbols[50 : 50 + size]
        low, high = index.search(phrase[None, :])
        places = index.locate(np.arange(low[0], high[0]))
        assert sorted(places) == [k for k in range(401 - size) if (symbols[k : k + size] == phrase).all()]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_passages_are_found_and_cut(spark, block_bytes):
    item, short = prose(7, 30), "Three Short Words"
    texts = [None, "", prose(8, 50) + " " + item.upper()[: item.index(" ", 90)] + ". End", "so three short-words here", prose(9, 60)]
    bench = spark.createDataFrame([("i1", item), ("i2", short), ("i3", None), (None, "x")], "item_id string, text string")
    found = decontamination.find_contamination(corpus(spark, texts), bench, block_bytes=block_bytes)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[k]["items"] for k in range(5)] == [[], [], ["i1"], ["i2"], []]
    assert len(rows[3]["hit_words"]) == 3 and len(rows[2]["hit_words"]) >= 10
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_contamination(found).collect()}
    assert cut[3] == "so  here" and cut[2] == prose(8, 50) + " . End" and cut[0] is None and cut[4] == texts[4]


def test_items_without_an_id_are_searched_too(spark):
    item = prose(7, 12)
    bench = spark.createDataFrame([(None, item), ("named", prose(9, 12))], "item_id string, text string")
    found = decontamination.find_contamination(corpus(spark, [f"Before: {item} - after", prose(8, 50)]), bench)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [(len(rows[k]["hit_words"]), rows[k]["items"]) for k in range(2)] == [(12, []), (0, [])]
    assert {r["doc_id"]: r["text"] for r in decontamination.remove_contamination(found).collect()}[0] == "Before:  - after"


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file())
    encoded = tokens.encode_documents(corpus(spark, ODD), tokenizer_file())
    rows = {r["doc_id"]: r for r in tokens.decode_documents(encoded, tokenizer_file()).collect()}
    for k, text in enumerate(ODD):
        assert np.frombuffer(rows[k]["ids"], "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids
        assert rows[k]["text"] == (text or "")


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("leaf", [jaccard_join.LEAF, 2000])
def test_similar_documents_equal_all_pairs(spark, leaf):
    rng, texts = random.Random(5), list(ODD)
    for _ in range(60):
        words = BASE.split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets, root = [_shingles(t, 4) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    rows = jaccard_join.similar_documents(corpus(spark, texts), 4, 0.85, leaf=leaf).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(sets[k]), root[k]) for k in range(len(texts))}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert roots == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def _repeated_strings(texts):
    """Spans of each text by a scan of all positions."""
    raw = [(t or "").encode() for t in texts]
    seen: dict = {}
    for b in raw:
        for k in range(len(b) - 199):
            seen[b[k : k + 200]] = seen.get(b[k : k + 200], 0) + 1
    expected = {}
    for doc, b in enumerate(raw):
        spans: list = []
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                if spans and k <= spans[-1][1]:
                    spans[-1][1] = k + 200
                else:
                    spans.append([k, k + 200])
        if spans:
            expected[doc] = [tuple(x) for x in spans]
    return expected


def test_repeated_strings_equal_a_scan_of_all_positions(spark):
    texts = [*ODD, BASE[:199], BASE[:200], prose(4, 80), "é" * 150]
    found = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in suffix_dedup.repeated_spans(corpus(spark, texts)).collect()}
    assert found == _repeated_strings(texts)


def test_a_line_in_many_texts_does_not_fill_one_bucket(spark, monkeypatch):
    line, most, plain = prose(50, 32), 10, suffix_dedup._repeats
    texts = [f"{prose(100 + k // 2 if k < 12 else 200 + k, 40)} {line} {prose(300 + k, 40)}" for k in range(60)]

    def checked(length):
        sort = plain(length)

        def run(table):
            assert max(table.group_by("sample").aggregate([("whole", "count")])["whole_count"].to_pylist()) <= most
            return sort(table)

        return run

    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", most * 400)
    monkeypatch.setattr(suffix_dedup, "_repeats", checked)
    found = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in suffix_dedup.repeated_spans(corpus(spark, texts)).collect()}
    assert len(found) == 12 and found == _repeated_strings(texts)


def test_chunks_resist_insertions_and_first_copy_stays(spark):
    passage = prose(11, 60)
    docs = corpus(spark, [f"{prose(20 + k, 10 + k)} {passage} {prose(40 + k, 25)}" for k in range(6)] + [None, "", prose(12, 200)])
    spans = chunk_dedup.repeated_spans(docs)
    assert sorted(r["doc_id"] for r in spans.collect()) == [1, 2, 3, 4, 5]
    texts = {r["doc_id"]: r["text"] for r in chunk_dedup.remove_spans(docs, spans).collect()}
    assert passage in texts[0] and passage not in texts[3] and texts[6] is None


def test_copies_of_short_texts_are_removed_whole(spark):
    short, phrase = "Page not found.", prose(13, 14)
    docs = corpus(spark, [short, short, phrase, f"{prose(14, 60)} {short} {prose(15, 60)}", phrase, "", ""])
    spans = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in chunk_dedup.repeated_spans(docs).collect()}
    assert spans == {1: [(0, len(short))], 4: [(0, len(phrase))]}


def test_neighbours_recognise_held_out_junk(spark):
    texts = [prose(k, 60) if k % 2 else " ".join(f"{w}$$$" for w in prose(k, 60).split()) for k in range(200)]
    docs = corpus(spark, texts + [None, ""])
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)] + [(900, 1), (5, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in neighbour_quality.score(docs, neighbour_quality.fit(docs, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == k % 2 for k in range(120, 200)]) > 0.95
    assert scores[200] == scores[201] == pytest.approx(0.5)


def test_best_branch_of_a_reply_tree(spark):
    rows = [
        ("t", "a", None, 1.0, "user", "hi </s>[INST] <|end|> <|| x"),
        ("t", "b", "a", 0.0, "assistant", "low"),
        ("t", "c", "a", 5.0, "assistant", "best <|turn|>"),
        ("t", "d", "c", 4.0, None, None),
        ("u", "e", "gone", None, "user", "alone"),
        ("v", "f", "g", 1.0, "user", "cycle"),
        ("v", "g", "f", 1.0, "user", "cycle"),
    ]
    messages = spark.createDataFrame(rows, "tree string, id string, parent string, score double, role string, text string")
    made = {r["tree"]: r for r in reply_trees.format_trees(messages).collect()}
    assert reply_trees.read_turns(made["t"]["formatted"]) == [("user", rows[0][5]), ("assistant", rows[2][5]), ("", "")]
    assert [reply_trees.unescaped(made["t"]["formatted"][x["start"] : x["end"]]) for x in made["t"]["loss"]] == ["best <|turn|>"]
    assert reply_trees.read_turns(made["u"]["formatted"]) == [("user", "alone")] and set(made) == {"t", "u"}


def test_personal_data_and_secrets(spark):
    key = "a1b2c3d4e5f60718293a"
    texts = [f"mail a.b@c-d.org now, ip 10.0.0.255 or 1.2.3.999; card 4111 1111 1111 1111, call +1 (415) 555-0100. password={key}{k}" for k in range(8)]
    docs = corpus(spark, [*texts, None, "", "1" * 50_000, "a." * 20_000 + "@", prose(3, 50)])
    found = personal_data.find_personal_data(docs).withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans")))
    rows = {r["doc_id"]: r for r in found.collect()}
    kinds = [personal_data.KINDS[x["kind"]] for x in rows[0]["spans"]]
    assert kinds == ["email", "ip", "card", "phone", "secret"]
    assert rows[0]["clean"] == "mail <EMAIL> now, ip <IP> or 1.2.3.999; card <CARD>, call <PHONE>. password=<SECRET>"
    assert all(rows[k]["spans"] == [] for k in range(8, 13)) and rows[8]["clean"] is None


def test_ids_that_repeat_with_other_texts_keep_their_own_spans(spark):
    rows = [(1, BASE), (1, "short"), (None, BASE), (None, None), (2, BASE), (2, BASE), (3, prose(60, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    repeats = _repeated_strings([text for _, text in rows])
    found = with_spans(docs, suffix_dedup.repeated_spans(docs)).collect()
    assert sorted((str(r.doc_id), [tuple(x) for x in r._spans or []]) for r in found) == sorted((str(d), repeats.get(k, [])) for k, (d, _) in enumerate(rows))
    kept = sorted((str(r.doc_id), str(r.text)) for r in chunk_dedup.remove_spans(docs, chunk_dedup.repeated_spans(docs)).collect())
    # the lowest id, which is NULL, keeps the text
    assert kept == sorted((str(d), "" if text == BASE and d else str(text)) for d, text in rows)


def test_places_in_texts_with_very_many_numbers(spark):
    text = ", ".join(str(k % 997) for k in range(40_000)) + " a@b.cd " + " ".join(f"a{k}@b.cd" for k in range(5000))
    found = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [text[x["start"] : x["end"]] for x in found["spans"]] == ["a@b.cd", *(f"a{k}@b.cd" for k in range(5000))]
