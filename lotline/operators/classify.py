"""Price and mileage classification of repaired listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.rules import classify_mileage, classify_price, price_reason


def classify_prices(repaired: DataFrame) -> DataFrame:
    price = F.col("listing_price")
    return repaired.withColumns(
        {"price_quality_status": classify_price(price), "price_quality_reason": price_reason(price)}
    )


def classify_mileages(priced: DataFrame) -> DataFrame:
    return priced.withColumn("mileage_quality_status", classify_mileage(F.col("mileage")))
