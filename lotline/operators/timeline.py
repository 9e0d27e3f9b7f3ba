"""The consumer inventory of every past day, without building it once per day.

A listing enters the fact when it arrives or when a decision releases it, and a
later decision may change or withdraw it. So each admitted listing is a row
with the days on which it counted (``fact_versions``). The inventory shows each
vehicle's latest listing among those that count on a day.

For that, days form a tree of blocks of 1, 2, 4, ... days. A version is noted at
the few blocks that make up its days, and each block keeps only the latest
listing per vehicle, which Spark combines before it shuffles. The latest
listing on a given day is then the best of the blocks round that day. Work
grows with the versions and not with versions times days, and a VIN that very
many listings share costs no more per task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators import review
from lotline.schemas import CLASSIFIED_COLUMNS, FACT_COLUMNS

#: Block sizes go up to 2 ** LEVELS days; day numbers count from 1970-01-01.
LEVELS = 16
ALWAYS, NEVER = 0, 1 << LEVELS


def _day(moment: str) -> Column:
    """Day number of a timestamp, within the range of the tree."""
    return F.least(F.greatest(F.datediff(F.to_date(moment), F.lit("1970-01-01")), F.lit(ALWAYS)), F.lit(NEVER - 1))


def arrivals(listings: DataFrame) -> DataFrame:
    """listing_id and scraped_at, the first fetch, of every raw listing."""
    return listings.groupBy(F.col("id").alias("listing_id")).agg(F.min("scraped_at").alias("scraped_at"))


def decision_days(reviews: DataFrame) -> DataFrame:
    """The decision that was current for each listing from day ``since`` until before day ``until``.

    An undated decision counts from the beginning.
    """
    last = (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id", F.coalesce(_day("reviewed_at"), F.lit(ALWAYS)).alias("since"))
        .agg(F.max(review.decision_order()).alias("_decision"))
    )
    following = F.lead("since").over(Window.partitionBy("listing_id").orderBy("since"))
    return last.select("listing_id", "since", F.coalesce(following, F.lit(NEVER)).alias("until"), "_decision.*")


def fact_versions(classified: DataFrame, reviews: DataFrame, arrived: DataFrame, blank_blocks: bool = True) -> DataFrame:
    """Every row that the listing fact has held, with the days ``since`` until before ``until`` on which it did."""
    days = ("since", "until")
    clean = review.automated_listings(classified, blank_blocks).withColumns({"since": F.lit(ALWAYS), "until": F.lit(NEVER)})
    flagged = review.with_flags(classified.select(*CLASSIFIED_COLUMNS)).where(review.any_flag())
    resolved = review.resolved_listings(flagged.join(decision_days(reviews), "listing_id"), days)
    released = review.released_listings(resolved, blank_blocks, days)

    # a decision that repeats the one before it changes nothing
    by_day = Window.partitionBy("listing_id").orderBy("since")
    row = F.struct(*FACT_COLUMNS)
    repeats = F.lag("until").over(by_day).eqNullSafe(F.col("since")) & F.lag(row).over(by_day).eqNullSafe(row)
    marked = released.withColumn("_run", F.when(repeats, 0).otherwise(1)).withColumn("_run", F.sum("_run").over(by_day))
    ends = F.max("until").over(Window.partitionBy("listing_id", "_run"))
    starts = F.row_number().over(Window.partitionBy("listing_id", "_run").orderBy("since"))
    merged = marked.withColumns({"until": ends, "_n": starts}).where("_n = 1").drop("_run", "_n")

    from_arrival = clean.unionByName(merged).join(arrived, "listing_id")
    since = F.greatest("since", _day("scraped_at"))
    return from_arrival.withColumn("since", since).where("since < until").drop("scraped_at")


def _blocks(since: Column, until: Column) -> Column:
    """The fewest blocks that make up a range of days; a block's number is unique over all sizes."""
    found = []
    for level in range(LEVELS + 1):
        size = 1 << level
        first, end = F.floor((since + (size - 1)) / size).cast("int"), F.floor(until / size).cast("int")
        number = lambda at: at + (NEVER >> level)
        found.append(F.when((first < end) & (first % 2 == 1), number(first)))
        found.append(F.when((first < end) & (end % 2 == 1), number(end - 1)))
    return F.array_compact(F.array(*found))


def _blocks_round(day: Column) -> Column:
    return F.array(*(F.floor(day / (1 << level)).cast("int") + (NEVER >> level) for level in range(LEVELS + 1)))


def inventory_history(versions: DataFrame) -> DataFrame:
    """Each vehicle's inventory rows with the first and last day on which they were shown.

    ``valid_to`` is NULL for rows that are still shown. ``versions`` is read
    twice, so pass it stored.
    """
    latest = F.struct(
        F.col("posting_date").isNull().alias("undated"), "posting_date", "listing_id", "since", "listing_price", "record_resolution"
    )
    best = versions.select("vin", latest.alias("row"), F.explode(_blocks(F.col("since"), F.col("until"))).alias("block"))
    best = best.groupBy("vin", "block").agg(F.max("row").alias("row"))
    changes = versions.select("vin", F.explode(F.array("since", "until")).alias("day")).where(F.col("day") < NEVER).distinct()
    shown = (
        changes.select("vin", "day", F.explode(_blocks_round(F.col("day"))).alias("block"))
        .join(best, ["vin", "block"], "left")
        .groupBy("vin", "day")
        .agg(F.max("row").alias("row"))
    )
    # at most one row per vehicle and day from here on
    by_day = Window.partitionBy("vin").orderBy("day")
    version = F.struct("row.listing_id", "row.since")
    first = F.row_number().over(by_day) == 1
    turns = shown.withColumn("_turn", first | ~F.lag(version).over(by_day).eqNullSafe(version)).where("_turn")
    date = lambda day: F.date_add(F.lit("1970-01-01").cast("date"), day)
    runs = turns.withColumn("_next", F.lead("day").over(by_day)).where(F.col("row").isNotNull())
    return runs.select(
        "vin",
        date(F.col("day")).alias("valid_from"),
        date(F.col("_next") - 1).alias("valid_to"),
        "row.listing_id",
        "row.listing_price",
        "row.record_resolution",
    )
