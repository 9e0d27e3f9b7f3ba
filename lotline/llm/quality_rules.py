"""Document quality rules whose cut-offs follow each language and source.

Fixed cut-offs punish sources that are merely different: code-heavy sites use
more symbols, forums repeat more lines. Here every ratio is compared with the
spread of its own (language, source) group, or with its language where the
group is small. The spread comes from KLL quantile sketches, which Spark builds
per task and merges, so a group of any size costs a few kilobytes; the cut-offs
are then joined back to the documents.

Two fixed rules hold everywhere (``base_failed``): fewer than ``min_words``
words, or more than ``max_repeated`` of the words inside repeated passages.

Everything is built-in column functions. NULL text counts as a text without
words. NULL languages or sources form groups of their own. Rows are never
merged, so repeated documents give repeated result rows. Columns of the input
other than those named in ``text``, ``lang`` and ``source`` are passed through;
one that has the name of a measure is replaced by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import written

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Ratios that the adaptive rules judge, each with the value up to which it is always fine.
RATIOS = {"symbols_per_word": 0.1, "repeated_lines": 0.5, "exclamations_per_word": 0.25}
#: How far a source's limit may lie above that of its language.
EXCESS = {"symbols_per_word": 0.3, "repeated_lines": 0.25, "exclamations_per_word": 0.25}
SPREADS = 4.0
#: Fewest documents with which a source or language sets its own limit.
ENOUGH = 30
MAX_BROADCAST_GROUPS = 100_000


def words(text: Column) -> Column:
    """Words between ASCII blanks, as an array."""
    return F.array_remove(F.split(text, BLANKS), "")


def _joined_hashes(hashes: Column, step: int, size: Column) -> Column:
    """Hash of each element with the one ``step`` places on; ``size`` elements remain."""
    return F.zip_with(F.slice(hashes, 1, size), F.slice(hashes, F.lit(step + 1), size), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows that occur more than once.

    The windows are sorted with their positions, so equal ones are neighbours;
    each repeated window adds the words that the previous one doesn't cover.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(found: Column) -> Column:
        at = F.array_sort(F.transform(F.filter(found, lambda x: x["again"]), lambda x: x["i"]))
        return F.aggregate(
            at,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    def flagged(rows: Column) -> Column:
        return F.transform(
            rows,
            lambda x, k: F.struct(
                x["i"].alias("i"),
                (
                    F.coalesce(F.get(rows, k - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(rows, k + 1)["h"] == x["h"], F.lit(False))
                ).alias("again"),
            ),
        )

    # a one-element transform names the sorted array once, so that it isn't sorted again for every use
    return F.get(F.transform(F.array(placed), lambda rows: covered(flagged(rows))), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to every document."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", words(body)).withColumn("n_words", F.size("_words").cast("long"))
    out = out.withColumn("_lines", lines)
    spans = F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")
    two = _joined_hashes(F.transform("_words", lambda w: F.xxhash64(w)), 1, F.greatest(F.col("n_words") - 1, F.lit(0)).cast("int"))
    four = _joined_hashes(two, 2, F.greatest(F.col("n_words") - 3, F.lit(0)).cast("int"))
    out = out.withColumn("_windows", _joined_hashes(four, 4, spans))
    return out.withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
            "n_exclamations": F.regexp_count(body, F.lit("!")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_words(F.col("_windows"))
            ).otherwise(F.lit(0).cast("long")),
        }
    ).drop("_words", "_lines", "_windows")


def _ratios() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
    }


def limits(measured: DataFrame, lang: str = "lang", source: str = "source", spreads: float = SPREADS) -> DataFrame:
    """Highest accepted value of each ratio per language and source.

    That is the median plus ``spreads`` times its distance from the lowest
    tenth. Junk has high ratios, so neither moves much while less than half of
    a group is junk. The groups' sketches are merged to those of languages and
    of the corpus, which keep groups in check: one of fewer than ``ENOUGH``
    documents takes the median of its language, and a language that of the
    corpus; a larger one exceeds it by no more than ``EXCESS``, even if it is
    junk altogether. No limit is below the value that is fine anywhere, as most
    documents have no symbol or repeated line at all.
    """
    sketched = measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count("*").alias("_n"), *(F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in _ratios().items())
    )
    sketched = written(sketched, "quality-sketches")
    quantile = lambda name, rank: F.kll_sketch_get_quantile_double(F.col(name), F.lit(rank))
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATIOS]
    corpus = {name: sketched.agg(column).select(quantile(name, 0.5)).scalar() for name, column in zip(RATIOS, merged)}
    languages = sketched.groupBy(F.col("_lang").alias("_of")).agg(F.sum("_n").alias("_of_n"), *merged)
    languages = languages.select(
        "_of", *(F.when(F.col("_of_n") < ENOUGH, corpus[name]).otherwise(quantile(name, 0.5)).alias(f"_of_{name}") for name in RATIOS)
    )

    def most(name: str) -> Column:
        own = quantile(name, 0.5) + spreads * (quantile(name, 0.5) - quantile(name, 0.1))
        usual = F.col(f"_of_{name}")
        return F.greatest(F.lit(RATIOS[name]), F.when(F.col("_n") < ENOUGH, usual).otherwise(F.least(own, usual + EXCESS[name])))

    return sketched.join(languages, F.col("_lang").eqNullSafe(F.col("_of"))).select("_lang", "_source", *(most(name).alias(f"_most_{name}") for name in RATIOS))


def judge(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_words: int = 20,
    max_repeated: float = 0.3,
    stored=lambda measured: measured,
) -> DataFrame:
    """Every document with its measures, ``base_failed``, ``failed_rules`` and the verdict ``kept``.

    ``stored`` may write the measures once, as both the sketches and the
    verdicts read them.
    """
    measured = stored(measure(docs, text))
    cut = written(limits(measured, lang, source), "quality-limits")
    # about a hundred bytes a row; with more groups Spark chooses the join
    few = cut.limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS
    joined = measured.join(F.broadcast(cut) if few else cut, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    failed = F.array_compact(
        F.array(*(F.when(ratio > F.col(f"_most_{name}"), F.lit(name)) for name, ratio in _ratios().items()))
    )
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    judged = joined.withColumns({"base_failed": base, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop(*cut.columns)
