"""Ordered neighbours within a key, without sending a whole key to one task.

``with_previous`` numbers the rows of each key in a given order and attaches
the previous row's values, like a window partitioned by the key. There, one
task would handle all rows of a key, which stalls on a key that holds a large
share of them (the dealer placeholder VIN). So the rows are first cut into
ranges of (key, order), and the window runs per range and key: a large key is
spread over many ranges, and every task stays small.

A key that continues from one range to the next needs three things carried
over: how many rows came before, the last row's values, and the last non-NULL
values. Only such keys have them, and there are fewer of them than ranges, so
that table is always small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.sources.store import ensure_checkpoint_dir

SEQ = "_seq"


def with_previous(
    df: DataFrame,
    key: str,
    order: list[Column],
    carry: list[str],
    partitions: int | None = None,
    fill: list[str] | None = None,
) -> DataFrame:
    """Add ``_seq`` (1-based position within ``key`` by ``order``), ``prev_<c>``
    (the previous row's ``c`` within the key, NULL for the first) for each
    carried column, and ``last_<f>`` (the last non-NULL ``f`` before the row
    within the key) for each ``fill`` column, which gives as-of lookups.

    ``order`` must make the order total within a key (end it with a unique
    column).
    """
    fill, spark = list(fill or []), df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key).asc_nulls_last(), *order).withColumn("_range", F.spark_partition_id())

    within = Window.partitionBy("_range", key).orderBy(*order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.select(
        "*",
        F.row_number().over(within).cast("long").alias(SEQ),
        F.lead(F.lit(True)).over(within).isNull().alias("_is_last"),
        *[F.lag(c).over(within).alias(f"prev_{c}") for c in carry],
        *[F.last(f, ignorenulls=True).over(before).alias(f"last_{f}") for f in fill],
    ).checkpoint()

    # keys in several ranges: fewer than there are ranges
    spread = numbered.groupBy(F.col(key).alias("_key")).agg(F.min("_range").alias("a"), F.max("_range").alias("b")).where("a < b")
    ends = numbered.where("_is_last").join(F.broadcast(spread), F.col(key).eqNullSafe(F.col("_key")))
    earlier = Window.partitionBy("_key").orderBy("_range")
    all_earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "_key",
        F.col("_range").alias("_at"),
        F.sum(SEQ).over(all_earlier).alias("_before"),
        *[F.lag(c).over(earlier).alias(f"_prev_{c}") for c in carry],
        *[F.last(F.coalesce(F.col(f), F.col(f"last_{f}")), ignorenulls=True).over(all_earlier).alias(f"_last_{f}") for f in fill],
    )
    joined = numbered.join(F.broadcast(carried), (F.col("_range") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(
        *df.columns,
        (F.col(SEQ) + F.coalesce("_before", F.lit(0))).alias(SEQ),
        *[F.when(F.col(SEQ) == 1, F.col(f"_prev_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry],
        *[F.coalesce(f"last_{f}", f"_last_{f}").alias(f"last_{f}") for f in fill],
    )


def running_totals(df: DataFrame, key: str, order: list[Column], totals: dict, partitions: int | None = None) -> DataFrame:
    """Add running totals over the rows of each key up to and including the row.

    ``totals`` maps a name to (aggregate function, how two results combine,
    column), for example ``(F.min, F.least, F.col("price"))``. ``order`` must be
    total within a key. Large keys are spread over many tasks as in
    ``with_previous``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key).asc_nulls_last(), *order).withColumn("_range", F.spark_partition_id())
    upto = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select("*", *[total(column).over(upto).alias(name) for name, (total, _, column) in totals.items()]).checkpoint()

    # what the earlier ranges of a key add; keys in several ranges are fewer than there are ranges
    added = within.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(
        *[total(column).alias(name) for name, (total, _, column) in totals.items()]
    )
    spread = added.groupBy("_key").count().where("count > 1").select(F.col("_key").alias("_wide"))
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = added.join(F.broadcast(spread), F.col("_key").eqNullSafe(F.col("_wide"))).select(
        "_key", "_at", *[total(name).over(earlier).alias(f"_before_{name}") for name, (total, _, _) in totals.items()]
    )
    joined = within.join(F.broadcast(carried), (F.col("_range") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    both = lambda name, combined: F.when(F.col(f"_before_{name}").isNull(), F.col(name)).otherwise(
        F.when(F.col(name).isNull(), F.col(f"_before_{name}")).otherwise(combined(F.col(name), F.col(f"_before_{name}")))
    )
    return joined.select(*df.columns, *[both(name, combined).alias(name) for name, (_, combined, _) in totals.items()])
