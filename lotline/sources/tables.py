"""Declared-schema scans of the flow's input tables.

A source is any DataFrame-producing path; its columns are matched to the
declared schema ignoring case, extra columns are ignored, missing ones read as
NULL, and a value that does not fit its declared type becomes NULL instead of
failing the run. When the stored type already matches, the column is passed
through untouched so Parquet filter pushdown and column pruning still apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline import schemas

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, _INTEGRAL) and isinstance(source, (T.StringType, T.DoubleType, T.FloatType, T.DecimalType)):
        # '2015.0' is a whole number, '12.7' is none and doesn't fit
        number = (F.trim(c) if isinstance(source, T.StringType) else c).try_cast(T.DecimalType(38, 6))
        return F.when(number == F.floor(number), number.try_cast(target))
    if isinstance(target, (T.DoubleType, T.FloatType)) and isinstance(source, T.StringType):
        return F.trim(c).try_cast(target)
    return c.try_cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name, typed."""
    by_lower: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    cols = []
    for field in schema.fields:
        found = by_lower.get(field.name.lower())
        if found is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_convert(F.col(f"`{found.name}`"), found.dataType, field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def scan_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw listings, every delivered record (copies included)."""
    return read_parquet(spark, table_path(source_dir, "car_listings"), schemas.RAW_LISTINGS)


def scan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review decisions as logged, every row."""
    return read_parquet(spark, table_path(source_dir, "listing_reviews"), schemas.REVIEWS)


def scan_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hand-kept manufacturer list, uncleaned."""
    return read_parquet(spark, table_path(source_dir, "make_dictionary"), schemas.DICTIONARY)


def scan_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved shopper searches."""
    return read_parquet(spark, table_path(source_dir, "shopper_searches"), schemas.SEARCHES)


def scan_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewers' single votes."""
    return read_parquet(spark, table_path(source_dir, "review_votes"), schemas.REVIEW_VOTES)
