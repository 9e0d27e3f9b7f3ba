"""Make spellings against a plain comparison of every text with every entry; publishing by name."""

from __future__ import annotations

from collections import Counter

from lotline import schemas
from lotline.operators import suggestions
from lotline.operators.repair import clean_dictionary
from lotline.plans import flow, jobs


def _errors(a: str, b: str) -> int | None:
    if a == b:
        return 0
    shorter = {text: {text[:i] + text[i + 1:] for i in range(len(text))} for text in (a, b)}
    swapped = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return 1 if b in shorter[a] or a in shorter[b] or b in swapped or replaced else None


def _spellings(repaired, manufacturers) -> Counter:
    entries = {m: " ".join(w for w in m.lower().split(" ") if w) for m in manufacturers}
    found = Counter()
    for make, model in repaired:
        if make is not None and not make.strip(" "):
            continue
        words = [w for w in (model or "" if make is None else make).lower().split(" ") if w]
        for m, entry in entries.items():
            k = len(entry.split(" ")) if make is None else len(words)
            text = " ".join(words[:k])
            if len(words) < k or (make is not None and text in entries.values()):
                continue
            errors = _errors(text, entry)
            if errors is not None:
                found[text, m, errors] += 1
    return found


def _found(df) -> dict:
    return {(r.typed_text, r.manufacturer, r.typing_errors): r.listings for r in df.collect()}


def test_spellings_of_small_rows(spark):
    rows = [("frod", "x"), ("Ford ", "x"), ("fords", None), ("fo", "x"), (None, "lnad  rover sport"), (None, "ford"), (None, ""),
            (None, None), ("", "ford"), ("élam", "x"), ("elan", "x"), ("nale", "x"), ("b", "x"), ("ab", "x"), (None, "land")]
    names = ["Ford", "Land Rover", "Élan", "A", "Ba"]
    repaired = spark.createDataFrame(rows, "make string, model string")
    got = _found(suggestions.make_spellings(repaired, clean_dictionary(spark.createDataFrame([(n,) for n in names], schemas.DICTIONARY))))
    assert got == dict(_spellings(rows, names))
    assert got["frod", "Ford", 1] == 1 and got["lnad rover", "Land Rover", 1] == 1 and got["ab", "Ba", 1] == 1


def test_spellings_without_entries(spark):
    repaired = spark.createDataFrame([(None, "ford focus"), ("frod", "x")], "make string, model string")
    assert suggestions.make_spellings(repaired, clean_dictionary(spark.createDataFrame([], schemas.DICTIONARY))).count() == 0


def test_spellings_of_whole_tables(spark, sf001):
    inputs = flow.FlowInputs.from_dir(spark, sf001)
    rows = [tuple(r) for r in flow.repaired(inputs).select("make", "model").collect()]
    names = [r.manufacturer for r in flow.dictionary(inputs).collect()]
    assert _found(jobs.suggest_make_spellings(spark, sf001)) == dict(_spellings(rows, names))
