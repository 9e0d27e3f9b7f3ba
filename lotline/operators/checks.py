"""Data-quality assertions over built datasets.

Each check returns the violating rows (or values); an empty result is a pass.
``run_checks`` evaluates the sixteen assertions of the flow in a single job
and reports one row per assertion. Checks only read; they never alter data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.review import RESOLUTIONS, REVIEW_STATUSES
from lotline.operators.standardize import EXCLUDED_TITLES


def count_by(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (map-side combined)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once."""
    return count_by(df.where(F.col(col).isNotNull()), col).where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_positive(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col) <= 0)


def coordinates_out_of_range(lat: Column, lon: Column) -> Column:
    """Outside -90..90 / -180..180; bounds and NULL pass, NaN fails (NaN sorts above all numbers)."""
    return ~lat.between(-90, 90) | ~lon.between(-180, 180)


def check_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.where(coordinates_out_of_range(F.col(lat), F.col(lon)))


def check_excluded_values(df: DataFrame, col: str, values) -> DataFrame:
    return df.where(F.col(col).isin(*values))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _dataset_checks(df: DataFrame, dataset: str, row_checks: list) -> DataFrame:
    """Unique-id and row-level checks of one dataset in a single grouped pass.

    Rows are grouped by listing_id once (narrow rows: the id and a few
    counters); the second aggregation counts repeated ids and sums the
    row-level violations. ``row_checks`` is a list of (check, column, condition).
    """
    per_id = df.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[_count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(row_checks)],
    )
    totals = per_id.agg(
        _count_if(F.col("listing_id").isNotNull() & (F.col("_n") > 1)).alias("_unique"),
        *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(row_checks))],
    )
    entries = [F.struct(F.lit("unique").alias("check"), F.lit("listing_id").alias("column_name"),
                        F.col("_unique").cast("bigint").alias("failing"))]
    entries += [
        F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                 F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias("failing"))
        for i, (check, column, _) in enumerate(row_checks)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(dataset).alias("dataset"), "e.check", "e.column_name", "e.failing"
    )


def _is_null(col: str) -> Column:
    return F.col(col).isNull()


def run_checks(staged: DataFrame, fact: DataFrame, inventory: DataFrame) -> DataFrame:
    """The sixteen assertions: dataset, check, column_name, failing, passed.

    failing counts distinct repeated values for 'unique', distinct values
    outside the list for 'accepted_values', and violating rows otherwise.
    """
    staged_rows = _dataset_checks(staged, "staged", [
        ("not_null", "listing_id", _is_null("listing_id")),
        ("excluded_title", "title_status", F.col("title_status").isin(*EXCLUDED_TITLES)),
    ])
    fact_rows = _dataset_checks(fact, "fact", [
        ("not_null", c, _is_null(c))
        for c in ("listing_id", "listing_price", "vin", "make", "mileage", "record_resolution")
    ])
    outside = fact.where(F.col("record_resolution").isNotNull() & ~F.col("record_resolution").isin(*RESOLUTIONS))
    accepted = outside.agg(F.count_distinct("record_resolution").cast("bigint").alias("failing")).select(
        F.lit("fact").alias("dataset"), F.lit("accepted_values").alias("check"),
        F.lit("record_resolution").alias("column_name"), "failing",
    )
    inventory_rows = _dataset_checks(inventory, "inventory", [
        ("not_null", "listing_id", _is_null("listing_id")),
        ("not_null", "listing_price", _is_null("listing_price")),
        ("positive", "listing_price", F.col("listing_price") <= 0),
        ("coordinates", "latitude,longitude", coordinates_out_of_range(F.col("latitude"), F.col("longitude"))),
    ])
    report = reduce(DataFrame.unionByName, [staged_rows, fact_rows, accepted, inventory_rows])
    return report.withColumn("passed", F.col("failing") == 0)


def _null_count(col: str) -> Column:
    return F.count(F.when(F.col(col).isNull(), F.lit(1)))


def unique_listing_id_report(staged: DataFrame, fact: DataFrame, inventory: DataFrame) -> DataFrame:
    """Listing ids repeated within the staged data, the fact or the inventory."""
    parts = [
        check_unique(df, "listing_id").select(F.lit(name).alias("dataset"), "listing_id", "occurrences")
        for name, df in (("staged", staged), ("fact", fact), ("inventory", inventory))
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null_report(staged: DataFrame, fact: DataFrame, inventory: DataFrame) -> DataFrame:
    """NULL counts of the nine columns declared as required."""
    declared = [
        ("staged", staged, ["listing_id"]),
        ("fact", fact, ["listing_id", "listing_price", "vin", "make", "mileage", "record_resolution"]),
        ("inventory", inventory, ["listing_id", "listing_price"]),
    ]
    parts = []
    for name, df, cols in declared:
        counts = df.agg(*[_null_count(c).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("e")
        )
        parts.append(
            stacked.select(F.lit(name).alias("dataset"), "e.column_name", F.col("e.null_rows").cast("bigint").alias("null_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def review_status_report(reviews: DataFrame) -> DataFrame:
    """Decision statuses the workflow does not understand (exact text)."""
    return (
        reviews.where(F.col("approval_status").isNotNull() & ~F.col("approval_status").isin(*REVIEW_STATUSES))
        .groupBy("approval_status")
        .agg(F.count(F.lit(1)).alias("decisions"), F.count_distinct("listing_id").alias("listings"))
    )
