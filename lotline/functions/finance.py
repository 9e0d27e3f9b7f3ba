"""Loan arithmetic for shopper searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def financed_amount(price: Column, down_payment: Column) -> Column:
    """Amount borrowed: price less the down payment (NULL means none), never negative.

    NULL when the price is NULL (``greatest`` alone would skip the NULL and give 0).
    """
    borrowed = price.cast("double") - F.coalesce(down_payment, F.lit(0.0))
    return F.when(borrowed.isNotNull(), F.greatest(borrowed, F.lit(0.0)))


def loan_payment(financed: Column, apr: Column, term_months: Column) -> Column:
    """Monthly payment of an amortised loan.

    ``financed * r / (1 - (1 + r) ** -n)`` with ``r = apr / 12`` and ``n`` months,
    or ``financed / n`` when the rate is zero. NULL when the terms are unusable
    (NULL or negative rate, NULL or non-positive term).
    """
    r = apr / F.lit(12.0)
    n = term_months.cast("double")
    usable = apr.isNotNull() & (apr >= 0) & term_months.isNotNull() & (term_months > 0)
    amortised = financed * r / (F.lit(1.0) - F.pow(F.lit(1.0) + r, -n))
    return F.when(~usable, F.lit(None).cast("double")).when(
        r == 0, financed / n
    ).otherwise(amortised)
