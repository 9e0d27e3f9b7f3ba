"""Quality rules for listing values.

Each classifier is an ordered list of (condition, status[, reason]) branches:
the first matching branch wins. The same rule serves the first classification
and the recheck after a reviewer's correction; only the mileage limit differs
between the two, so it is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import is_blank, trim_spaces

# Model values that are placeholders rather than models (compared trimmed and
# upper-cased).
MODEL_PLACEHOLDERS = ("-", "--", "/", "N/A", "NA", "NONE", "UNKNOWN")

# A model whose first non-space character is one of these is not a model name.
MODEL_BAD_LEADING = ("$", "*", "/", "(")

PRICE_LOW = 500
PRICE_HIGH = 1_000_000
MILEAGE_LIMIT = 999_999
RECHECK_MILEAGE_LIMIT = 1_000_000

ACCEPTED = "accepted"


def _first_match(branches: list[tuple[Column, str | None]], default: str | None) -> Column:
    expr = None
    for cond, value in branches:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def classify_model(model: Column) -> Column:
    """'missing' when blank; 'invalid' for placeholders or a bad first character."""
    trimmed = trim_spaces(model)
    return _first_match(
        [
            (is_blank(model), "missing"),
            (F.upper(trimmed).isin(*MODEL_PLACEHOLDERS), "invalid"),
            (F.left(trimmed, F.lit(1)).isin(*MODEL_BAD_LEADING), "invalid"),
        ],
        ACCEPTED,
    )


def _price_branches(price: Column, low: int, high: int) -> list[tuple[Column, str, str]]:
    return [
        (price.isNull(), "missing", "Listing price is missing"),
        (price <= 0, "invalid_nonpositive", "Price is zero or negative"),
        (price < low, "suspiciously_low", "Price is below consumer inventory threshold"),
        (price > high, "suspiciously_high", "Price exceeds plausible marketplace threshold"),
    ]


def classify_price(price: Column, low: int = PRICE_LOW, high: int = PRICE_HIGH) -> Column:
    """Price status; both bounds themselves are accepted."""
    return _first_match([(c, s) for c, s, _ in _price_branches(price, low, high)], ACCEPTED)


def price_reason(price: Column, low: int = PRICE_LOW, high: int = PRICE_HIGH) -> Column:
    """Readable reason for a price problem; NULL when the price is accepted."""
    return _first_match([(c, r) for c, _, r in _price_branches(price, low, high)], None)


def classify_mileage(mileage: Column, limit: int = MILEAGE_LIMIT) -> Column:
    """Mileage status; zero is accepted, ``limit`` and above are suspicious."""
    return _first_match(
        [
            (mileage.isNull(), "missing"),
            (mileage < 0, "invalid"),
            (mileage >= limit, "suspicious"),
        ],
        ACCEPTED,
    )


def flag_blank(c: Column) -> Column:
    """Integer issue flag: 1 when blank, else 0; never NULL."""
    return F.when(is_blank(c), F.lit(1)).otherwise(F.lit(0))


def flag_not_accepted(status: Column) -> Column:
    """Integer issue flag: 1 unless the status is exactly 'accepted'; never NULL."""
    return F.when(status == F.lit(ACCEPTED), F.lit(0)).otherwise(F.lit(1))
