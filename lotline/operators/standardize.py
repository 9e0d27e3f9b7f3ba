"""Staging: rename, re-case and filter raw listings (one row per listing id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import title_case
from lotline.schemas import STAGED_FROM_RAW

# Staged title values that are dropped for good (compared exactly, after title
# casing); a NULL title is dropped as well.
EXCLUDED_TITLES = ("Missing", "Parts Only", "Salvage")

UPPER_CASED = ("vin", "drivetrain", "state")
TITLE_CASED = (
    "make",
    "model",
    "fuel_type",
    "transmission",
    "exterior_color",
    "vehicle_condition",
    "title_status",
    "region",
)


def is_kept_title(staged_title) -> F.Column:
    """Whether staging keeps a row with this (already title-cased) title.

    NULL for a NULL title, which a filter drops like False.
    """
    return ~staged_title.isin(*EXCLUDED_TITLES)


def kept_rows(raw: DataFrame) -> DataFrame:
    """Raw rows renamed to the staged names, excluded and NULL titles removed."""
    renamed = raw.select(*[F.col(f"`{src}`").alias(dst) for dst, src in STAGED_FROM_RAW])
    return renamed.where(is_kept_title(title_case("title_status")))


def recase(kept: DataFrame) -> DataFrame:
    """Upper-case codes and title-case names; nothing is trimmed."""
    recased = {c: F.upper(c) for c in UPPER_CASED}
    recased.update({c: title_case(c) for c in TITLE_CASED})
    return kept.withColumns(recased).select(*[dst for dst, _ in STAGED_FROM_RAW])


def stage_listings(raw: DataFrame) -> DataFrame:
    """Standardise raw listings into the 18 staged columns, one row per id.

    Re-delivered copies share their id and are identical, so they collapse with
    a hash ``distinct`` (map-side combined) on the projected columns; the title
    filter runs first so dropped rows are never shuffled.
    """
    return recase(kept_rows(raw).distinct())
