"""Manufacturer dictionary and the repair of missing makes by model prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.rules import classify_model
from lotline.functions.text import trim_spaces
from lotline.operators.sizing import broadcast_if_bounded
from lotline.schemas import LISTING_COLUMNS


def clean_dictionary(raw_dictionary: DataFrame) -> DataFrame:
    """One row per manufacturer ignoring case: ``manufacturer, match_key``.

    Entries are trimmed of spaces, NULL and empty ones dropped, and case
    variants merged, keeping the smallest spelling by code point.
    """
    trimmed = raw_dictionary.select(trim_spaces("manufacturer").alias("manufacturer")).where(
        F.col("manufacturer").isNotNull() & (F.col("manufacturer") != "")
    )
    return (
        trimmed.groupBy(F.lower("manufacturer").alias("match_key"))
        .agg(F.min("manufacturer").alias("manufacturer"))
        .select("manufacturer", "match_key")
    )


def raw_dictionary_entries(raw_dictionary: DataFrame) -> DataFrame:
    """The dictionary as written: no trimming, no merging (``manufacturer, match_key``)."""
    return raw_dictionary.where(F.col("manufacturer").isNotNull()).select(
        "manufacturer", F.lower("manufacturer").alias("match_key")
    )


def _first_word(c) -> F.Column:
    return F.substring_index(c, " ", 1)


def prefix_candidates(dictionary: DataFrame) -> DataFrame:
    """Cleaned dictionary grouped by first word, longest entry first.

    A model can only start with ``entry + ' '`` if its first word equals the
    entry's first word, so this turns the prefix test into an equi-join with at
    most one candidate list per listing.
    """
    return dictionary.groupBy(_first_word(F.col("match_key")).alias("first_word")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.length("match_key").alias("key_length"), "match_key", "manufacturer")
            ),
            asc=False,
        ).alias("candidates")
    )


def attach_prefix_match(staged: DataFrame, dictionary: DataFrame, longest_only: bool = True) -> DataFrame:
    """Add ``_match`` (struct of key_length, match_key, manufacturer, or NULL).

    Only rows whose make IS NULL are looked up; the longest entry that the
    lower-cased model starts with, followed by one space, wins. The candidate
    table has one row per first word and a proven small size, so it is
    broadcast and the listing side is never shuffled. With ``longest_only``
    off, every matching entry yields its own row.
    """
    candidates = broadcast_if_bounded(prefix_candidates(dictionary))
    lowered = F.lower(F.col("model"))
    key = F.when(F.col("make").isNull(), _first_word(lowered))
    joined = staged.withColumn("_first_word", key).join(
        candidates, F.col("_first_word") == candidates["first_word"], "left"
    )
    matching = F.filter(
        F.col("candidates"), lambda e: F.startswith(lowered, F.concat(e["match_key"], F.lit(" ")))
    )
    pick = F.get(matching, 0) if longest_only else F.explode_outer(matching)
    return joined.withColumn("_match", pick).drop("_first_word", "first_word", "candidates")


def prefix_matches(staged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Make-less staged listings and the dictionary entry their model starts with."""
    matched = attach_prefix_match(staged, dictionary).where(F.col("_match").isNotNull())
    return matched.select(
        "listing_id",
        "model",
        F.col("_match.manufacturer").alias("manufacturer"),
        F.col("_match.key_length").cast("int").alias("match_length"),
    )


def repair_listings(staged: DataFrame, dictionary: DataFrame, longest_only: bool = True) -> DataFrame:
    """Fill NULL makes from the dictionary, strip the prefix, classify the model."""
    matched = attach_prefix_match(staged, dictionary, longest_only)
    m = F.col("_match")
    repaired = matched.withColumns(
        {
            "make": F.coalesce(F.col("make"), m["manufacturer"]),
            "model": F.when(
                m.isNotNull(), trim_spaces(F.substr(F.col("model"), m["key_length"] + F.lit(2)))
            ).otherwise(F.col("model")),
        }
    )
    return repaired.withColumn("model_quality_status", classify_model(F.col("model"))).select(
        *LISTING_COLUMNS, "model_quality_status"
    )
