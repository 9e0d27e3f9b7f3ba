"""Suggestions for people to confirm: VINs of pending listings, spellings of makes.

Both only report; no dataset changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import is_blank, trim_spaces
from lotline.operators.review import PENDING

#: Largest difference in mileage between two listings of one vehicle.
MILEAGE_TOLERANCE = 1_000


def _vehicle() -> list[Column]:
    """What must be equal, and the mileage bin: bins are as wide as the tolerance."""
    return [
        F.lower(trim_spaces("make")).alias("make"),
        F.lower(trim_spaces("model")).alias("model"),
        F.col("year"),
        F.col("mileage"),
        F.expr(f"mileage div {MILEAGE_TOLERANCE}").alias("bin"),
    ]


def missing_vins(audit: DataFrame, fact: DataFrame) -> DataFrame:
    """The VIN of pending listings without one, where admitted listings name exactly one vehicle.

    An admitted listing matches on make and model (ignoring case and outer
    spaces), year, and a mileage at most ``MILEAGE_TOLERANCE`` away; NULL
    matches nothing. Placeholders and junk VINs are never suggested.

    Both sides are reduced to one row per mileage before they meet in the
    listing's bin and the two beside it, so popular models don't multiply.
    """
    pending = audit.where((F.col("approval_status") == PENDING) & (F.col("has_vin_issue") == 1)).select("listing_id", *_vehicle())
    usable = F.col("vin").rlike(r"\A[A-Za-z0-9]{17}\z") & (F.col("vin") != "0" * 17)
    known = (
        fact.where(usable)
        .select("vin", *_vehicle())
        .groupBy("make", "model", "year", "bin", F.col("mileage").alias("known_mileage"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("vin").alias("first_vin"), F.max("vin").alias("last_vin"))
    )
    vehicle = ["make", "model", "year", "mileage"]
    near = pending.select(*vehicle, "bin").distinct().withColumn("bin", F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)))
    matched = (
        near.join(known, ["make", "model", "year", "bin"])
        .where(F.abs(F.col("mileage") - F.col("known_mileage")) <= MILEAGE_TOLERANCE)
        .groupBy(*vehicle)
        .agg(F.sum("n").alias("matching_listings"), F.min("first_vin").alias("suggested_vin"), F.max("last_vin").alias("_last"))
        .where("suggested_vin = _last")
    )
    return pending.join(matched, vehicle).select("listing_id", "suggested_vin", "matching_listings")


def _comparable(c: str) -> Column:
    """Lower case, without outer spaces, runs of spaces as one."""
    return F.regexp_replace(trim_spaces(F.lower(F.col(c))), " +", " ")


def _shortened(text: Column) -> Column:
    """The text and every form of it with one character left out.

    Two texts that are one typing error apart have one of these in common.
    """
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
    )
    return F.array_distinct(F.concat(F.array(text), without))


def _typing_errors(typed: Column, meant: Column) -> Column:
    """0 for equal texts, 1 for one typing error, else NULL."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(typed) - 1, F.lit(1))),
        lambda i: F.concat(F.substr(typed, F.lit(1), i - 1), F.substr(typed, i + 1, F.lit(1)), F.substr(typed, i, F.lit(1)), F.substr(typed, i + 2)) == meant,
    )
    return F.when(typed == meant, 0).when((F.levenshtein(typed, meant) == 1) | swapped, 1)


def make_spellings(repaired: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Manufacturers that unknown makes, or the models of make-less listings, may mean.

    A listing without a make offers an entry of k words the first k words of
    its model; a make that equals no entry is offered to every entry. An entry
    is proposed for a text at most one typing error away: a character
    inserted, left out or replaced, or two neighbours swapped.

    Listings are counted per text first. Texts and entries then meet in the
    forms that lack one character, so no text is compared with every entry.
    """
    entries = dictionary.select("manufacturer", _comparable("manufacturer").alias("entry")).withColumn("words", F.size(F.split("entry", " ")))
    longest = entries.agg(F.max("words").alias("words"), F.max(F.length("entry")).alias("length")).first()
    most_words, most_letters = longest["words"] or 0, longest["length"] or 0

    words = F.filter(F.split(_comparable("model"), " "), lambda w: w != "")
    from_models = (
        repaired.where(F.col("make").isNull())
        .select(F.slice(words, 1, max(most_words, 1)).alias("first"))
        .where(F.size("first") > 0)
        .select("first", F.explode(F.sequence(F.lit(1), F.size("first"))).alias("k"))
        .select(F.array_join(F.slice("first", F.lit(1), F.col("k")), " ").alias("typed_text"), "k")
    )
    makes = repaired.where(~is_blank("make")).select(_comparable("make").alias("typed_text"), F.lit(None).cast("int").alias("k"))
    offered = (
        from_models.unionByName(makes)
        .where(F.length("typed_text") <= most_letters + 1)
        .groupBy("typed_text", "k")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    known = entries.select(F.col("entry").alias("typed_text")).distinct().withColumn("known", F.lit(True))
    offered = offered.join(known, "typed_text", "left").where(F.col("k").isNotNull() | F.col("known").isNull()).drop("known")

    forms = entries.withColumn("form", F.explode(_shortened(F.col("entry"))))
    pairs = (
        offered.withColumn("form", F.explode(_shortened(F.col("typed_text"))))
        .join(forms, "form")
        .where(F.col("k").isNull() | (F.col("k") == F.col("words")))
        .select("typed_text", "k", "listings", "manufacturer", "entry")
        .distinct()
        .withColumn("typing_errors", _typing_errors(F.col("typed_text"), F.col("entry")))
        .where(F.col("typing_errors").isNotNull())
    )
    return pairs.groupBy("typed_text", "manufacturer", "typing_errors").agg(F.sum("listings").alias("listings")).select("typed_text", "manufacturer", "typing_errors", "listings")
