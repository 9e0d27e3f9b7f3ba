"""Column expressions: text normalisation, quality rules and loan arithmetic.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it runs inside the JVM next to the scan and never crosses into Python.
"""

from lotline.functions.finance import financed_amount, loan_payment
from lotline.functions.rules import (
    classify_mileage,
    classify_model,
    classify_price,
    flag_blank,
    flag_not_accepted,
    price_reason,
)
from lotline.functions.text import is_blank, title_case, trim_spaces

__all__ = [
    "classify_mileage",
    "classify_model",
    "classify_price",
    "financed_amount",
    "flag_blank",
    "flag_not_accepted",
    "is_blank",
    "loan_payment",
    "price_reason",
    "title_case",
    "trim_spaces",
]
