"""Personal data in texts: fixed patterns, and secrets found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers have patterns
that decide alone. Keys, tokens and passwords don't: many long strings of
letters and digits are harmless. For these, three labelers vote on each
candidate without any labelled data:

- a pattern labeler knows the shapes of generated keys,
- a gazetteer labeler looks for a word such as ``password`` just before it,
- a context labeler looks for an assignment or a quotation mark.

Expectation-maximisation over the counts of each combination of votes estimates
how reliable every labeler is, and so how probable each combination makes a
secret. With these probabilities as labels, a naive Bayes classifier of the
span itself (length, digits, letter case, what precedes it) is trained from
sums over all candidates; it decides on each span.

All of it is built-in column functions. Positions are code points, ends
exclusive. NULL and empty texts have no spans. Repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a pattern of their own, in the order in which spans of one start are listed.
#: Possessive repeats and the look-behinds keep long runs of digits or letters linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A number from 0 to 255, with any leading zeros.
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+"
#: Words that announce a secret.
GAZETTEER = ["password", "passwd", "pwd", "token", "secret", "key", "apikey", "credential", "auth"]
KINDS = [*PATTERNS, "secret"]
ROUNDS = 50
#: Running sums take LEVELS steps, enough for RADIX ** LEVELS matches in a text.
RADIX, LEVELS = 32, 6


def _running_sums(sizes: Column) -> Column:
    """Sum of each element and all before it.

    Each step adds up RADIX times as many elements as the one before. An
    ``aggregate`` that appends to a list would copy the list for every element.
    """
    for level in range(LEVELS):
        reach = RADIX**level
        steps = F.array(*(F.lit(k * reach) for k in range(1, RADIX) if k * reach < 1 << 31))
        earlier = lambda a, i: F.aggregate(steps, F.lit(0), lambda total, k: total + F.coalesce(F.get(a, i - k), F.lit(0)))
        longer = lambda a: F.when(F.size(a) > reach, F.transform(a, lambda x, i: x + earlier(a, i))).otherwise(a)
        # a one-element transform names the array, so that it isn't computed again for every use
        sizes = F.get(F.transform(F.array(sizes), longer), F.lit(0))
    return sizes


def _located(text: Column, matches: Column, pattern: str, good: Callable[[Column], Column]) -> Column:
    """(start, end, match, before) of every match that is good; before is the text since the previous match."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    ends = _running_sums(F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)))
    found = F.filter(F.arrays_zip(matches.alias("match"), gaps.alias("before"), ends.alias("end")), good)
    placed = F.transform(found, lambda x: F.struct((x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), x["match"].alias("match"), x["before"].alias("before")))
    return F.when(F.size(matches) > 0, placed).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string>>)"))


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match of the kind's pattern must also fulfil."""
    digits = lambda x: F.regexp_replace(x["match"], "[^0-9]", "")
    return {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["match"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda x: F.length(digits(x)).between(14, 19) & F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(10, 15),
    }[kind]


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with ``base`` (spans of the fixed patterns) and ``candidates`` (possible secrets with votes and features)."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    matches = {kind: F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()}
    matches["email"] = F.when(F.contains(body, F.lit("@")), matches["email"]).otherwise(none)
    matches["phone"] = F.when(F.contains(body, F.lit("+")), matches["phone"]).otherwise(none)
    matches["secret"] = F.regexp_extract_all(body, F.lit(SECRET), F.lit(0))
    out = docs.withColumns({f"_{kind}": found for kind, found in matches.items()})
    spans = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        spans.append(F.transform(_located(body, F.col(f"_{kind}"), pattern, _valid(kind)), _span(place)))
    found = F.transform(_located(body, F.col("_secret"), SECRET, lambda x: F.lit(True)), _candidate)
    out = out.withColumn("base", F.array_sort(F.concat(*spans))).withColumn("_found", found)
    apart = F.filter("_found", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return out.withColumn("candidates", apart).drop("_found", *(f"_{kind}" for kind in KINDS))


def _span(kind: int) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"))


def _candidate(x: Column) -> Column:
    """A possible secret: its range, the labelers' votes and the features of the span."""
    match, lead = x["match"], F.lower(F.right(x["before"], F.lit(24)))
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    case = F.when(match.rlike("[a-z]") & match.rlike("[A-Z]"), "mixed").when(match.rlike("[a-z]"), "lower").otherwise("upper")
    votes = F.array(
        match.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|AKIA[0-9A-Z]{16})$").cast("int"),
        lead.rlike("(?:" + "|".join(GAZETTEER) + r")[^a-z0-9]{0,6}$").cast("int"),
        lead.rlike(r"[=:\"'`]\s*$").cast("int"),
    )
    features = F.array(
        F.concat(F.lit("length "), F.least(F.length(match) / 8, F.lit(8)).cast("int").cast("string")),
        F.concat(F.lit("digits "), (4 * digits / F.length(match)).cast("int").cast("string")),
        F.concat(F.lit("case "), case),
        F.concat(F.lit("after "), F.when(lead.rlike(r"[=:\"'`]\s*$"), "sign").when(lead.rlike(r"\s$"), "blank").otherwise("other")),
    )
    return F.struct(x["start"].alias("start"), x["end"].alias("end"), votes.alias("votes"), features.alias("features"))


def vote_reliability(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability of a secret for each combination of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. The start is the share of
    yes votes, which fixes what the two hidden classes mean.
    """
    chance = {v: 0.1 + 0.8 * sum(v) / len(v) for v in counts}
    total = sum(counts.values())
    for _ in range(ROUNDS):
        yes = sum(n * chance[v] for v, n in counts.items())
        rates = []
        for k in range(len(next(iter(counts)))):
            right = sum(n * chance[v] for v, n in counts.items() if v[k])
            wrong = sum(n * (1 - chance[v]) for v, n in counts.items() if v[k])
            rates.append(((right + 1) / (yes + 2), (wrong + 0.5) / (total - yes + 2)))
        for v in counts:
            odds = math.log((yes + 1) / (total - yes + 1))
            odds += sum(math.log(a / b) if vote else math.log((1 - a) / (1 - b)) for vote, (a, b) in zip(v, rates))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def learn(scanned: DataFrame) -> tuple[float, dict[str, float]]:
    """Log odds of a secret: the prior, and what each feature adds. Only sums per vote pattern and feature leave Spark."""
    candidates = scanned.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count()
    patterns = {tuple(r["votes"]): r["n"] for r in candidates.groupBy("votes").agg(F.sum("count").alias("n")).collect()}
    if not patterns:
        return -1.0, {}
    chance = vote_reliability(patterns)
    likely = reduce(lambda rest, x: F.when(F.col("votes") == F.array(*map(F.lit, x[0])), F.lit(x[1])).otherwise(rest), chance.items(), F.lit(0.0))
    sums = candidates.select(F.explode("features").alias("feature"), "count", likely.alias("p")).groupBy("feature").agg(F.sum(F.col("count") * F.col("p")).alias("yes"), F.sum(F.col("count") * (1 - F.col("p"))).alias("no"))
    yes = sum(n * chance[v] for v, n in patterns.items())
    no = sum(patterns.values()) - yes
    adds = {r["feature"]: math.log((r["yes"] + 1) / (yes + 4)) - math.log((r["no"] + 1) / (no + 4)) for r in sums.collect()}
    return math.log((yes + 1) / (no + 1)), adds


def find_personal_data(docs: DataFrame, text: str = "text", stored=lambda scanned: scanned) -> DataFrame:
    """docs with ``base`` and ``spans`` (all kinds): arrays of (start, kind, end), kind being a place in KINDS.

    ``stored`` may write the scanned rows once, as training and the verdicts both read them.
    """
    scanned = stored(scan(docs, text))
    prior, adds = learn(scanned)
    weights = F.create_map(*(x for name, add in adds.items() for x in (F.lit(name), F.lit(add)))) if adds else None
    odds = lambda c: F.aggregate(c["features"], F.lit(prior), lambda total, f: total + F.coalesce(weights[f], F.lit(0.0)))
    secrets = F.filter("candidates", lambda c: odds(c) > 0) if adds else F.filter("candidates", lambda c: F.lit(False))
    spans = F.concat("base", F.transform(secrets, _span(KINDS.index("secret"))))
    return scanned.withColumn("spans", F.array_sort(spans)).drop("candidates")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; a span that begins inside another one goes with it."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    state = lambda at, out: F.struct(at.cast("int").alias("at"), out.alias("out"))
    replaced = F.aggregate(
        spans,
        state(F.lit(0), F.lit("")),
        lambda acc, x: state(
            F.greatest(acc["at"], x["end"]),
            F.when(x["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.get(names, x["kind"]))),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
