"""Vehicle history over the listing fact: recency ranking, the consumer
inventory and per-vehicle price observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.schemas import FACT_COLUMNS


def recency_order(null_dates_first: bool = True) -> list[Column]:
    """Newest first; an undated listing counts as the newest by default."""
    date = F.desc_nulls_first("posting_date") if null_dates_first else F.desc_nulls_last("posting_date")
    return [date, F.desc("listing_id")]


def rank_by_recency(fact: DataFrame, null_dates_first: bool = True) -> DataFrame:
    """Add ``listing_rank``: 1..n per vin, newest first, no ties."""
    w = Window.partitionBy("vin").orderBy(*recency_order(null_dates_first))
    return fact.withColumn("listing_rank", F.row_number().over(w))


def latest_per_vin(fact: DataFrame, null_dates_first: bool = True) -> DataFrame:
    """The latest fact row of every vin (the consumer inventory).

    ``row_number() == 1`` plans as a WindowGroupLimit on both sides of the
    shuffle, so a heavily reposted vin (the dealer placeholder) contributes at
    most one row per map partition to the exchange.
    """
    return rank_by_recency(fact, null_dates_first).where(F.col("listing_rank") == 1).select(
        *FACT_COLUMNS
    )
