"""Alerts for saved searches: shoppers hear once of each newly listed vehicle that they look for.

A search names one combination of make, state and model. The listings of a
vehicle that share such a combination are brought together, and each search for
it takes the first one that it wants. So a search and a vehicle meet once, and
their alert is written where they meet: alerts, which grow with searches times
vehicles, are neither sorted nor moved. What a search has been told is a table
that only grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.operators.search import keyed_vehicles, search_keys
from lotline.operators.sizing import broadcast_if_bounded
from lotline.operators.timeline import arrivals
from lotline.plans.flow import FlowInputs, evaluate
from lotline.sources.store import TableStore, ensure_checkpoint_dir
from lotline.streaming.queries import KeyedTable, _begin_epoch, _epoch_committed, _epoch_tag

ALERTS = "saved_search_alerts"
#: Searches up to this number are sent to every task; so are the vehicles of a micro-batch.
MAX_SENT = 1_000_000
#: About as many listings of one vehicle are looked through at a time.
LISTINGS_AT_A_TIME = 64


def _first_wanted(vehicles: DataFrame, searches: DataFrame, *group: str) -> DataFrame:
    """Per search and ``group`` of ``vehicles`` (gkey, vin and perhaps more) the first listing that the search wants."""
    keys = search_keys(searches).join(searches.select("search_id", "searched_at"), "search_id").distinct()
    # a number of tasks is given, as few bytes of vehicles make many alerts
    tasks = int(vehicles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listings = vehicles.repartition(tasks, *group).groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("scraped_at", "listing_id", "listing_price", "mileage"))).alias("_listings"),
        F.max("scraped_at").alias("_latest"),
        F.min("listing_price").alias("_cheapest"),
        F.max("listing_price").alias("_dearest"),
        F.min("mileage").alias("_least_driven"),
    )

    def wanted(latest: Column, cheapest: Column, dearest: Column, least_driven: Column) -> Column:
        return (
            (latest > F.col("searched_at"))
            & (F.col("s_min_price").isNull() | (dearest >= F.col("s_min_price")))
            & (F.col("s_max_price").isNull() | (cheapest <= F.col("s_max_price")))
            & (F.col("s_max_mileage").isNull() | (least_driven <= F.col("s_max_mileage")))
        )

    # cheap and exact for a single listing; of several, one must meet all bounds by itself
    perhaps = wanted(*map(F.col, ("_latest", "_cheapest", "_dearest", "_least_driven")))
    first = F.slice(F.filter("_listings", lambda x: wanted(x["scraped_at"], x["listing_price"], x["listing_price"], x["mileage"])), 1, 1)
    found = listings.join(broadcast_if_bounded(keys, MAX_SENT), "gkey").where(perhaps).select("search_id", "vin", F.inline(first))
    return found.select("search_id", "vin", "listing_id", "listing_price", F.col("scraped_at").alias("alerted_at"))


def first_matches(fact: DataFrame, searches: DataFrame) -> DataFrame:
    """Per search and vehicle the first matching row of ``fact`` fetched after the search was saved.

    ``fact`` also holds ``scraped_at`` and is read several times, so pass it
    stored. Ties go to the smaller listing_id. A search without a time is told
    of nothing. A vehicle with very many listings, such as a placeholder VIN, is
    looked through in parts, and the first of their finds counts.
    """
    vehicles = keyed_vehicles(fact, searches, ("scraped_at",))
    parts = F.ceil(F.col("count") / LISTINGS_AT_A_TIME).alias("_parts")
    often = vehicles.groupBy("gkey", "vin").count().where(F.col("count") > LISTINGS_AT_A_TIME).select("gkey", "vin", parts)
    often = broadcast_if_bounded(often.checkpoint())
    whole = vehicles.join(often, ["gkey", "vin"], "left_anti")
    split = vehicles.join(often, ["gkey", "vin"]).withColumn("_part", F.pmod(F.xxhash64("listing_id"), "_parts"))
    first = F.min(F.struct("alerted_at", "listing_id", "listing_price")).alias("_f")
    of_parts = _first_wanted(split, searches, "gkey", "vin", "_part").groupBy("search_id", "vin").agg(first)
    of_parts = of_parts.select("search_id", "vin", "_f.listing_id", "_f.listing_price", "_f.alerted_at")
    return _first_wanted(whole, searches, "gkey", "vin").unionByName(of_parts)


def start_alerts(
    listings: DataFrame, reviews: DataFrame, dictionary: DataFrame, searches: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends new alerts to ``store``'s table as raw listings arrive in the order of ``scraped_at``.

    The other inputs are static. An alert that was given stays as it is: copies
    and later listings of the vehicle add nothing, and a micro-batch that runs
    again after a restart is skipped if its alerts were committed.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(KeyedTable(store, ALERTS, "search_id"), checkpoint, epoch_id)
        if _epoch_committed(store, tag):
            return
        fact = evaluate(FlowInputs(batch, reviews, dictionary)).fact.join(arrivals(batch), "listing_id").checkpoint()
        found = first_matches(fact, searches)
        base, run = store.current_run(), _begin_epoch(store, tag)
        if base is None:
            run.write(ALERTS, found)
        else:
            # only what was told of this batch's vehicles is compared
            vehicles = broadcast_if_bounded(fact.select("vin").distinct(), MAX_SENT)
            told = base.read(ALERTS).select("search_id", "vin").join(vehicles, "vin", "left_semi")
            run.extend(ALERTS, base, found.join(told, ["search_id", "vin"], "left_anti"))
        store.commit(run)

    writer = listings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
