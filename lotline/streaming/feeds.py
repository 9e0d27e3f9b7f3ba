"""Streaming sources of the flow's inputs (file sources with declared schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline import schemas
from lotline.sources.tables import conform


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """New files under ``path`` as they appear, oldest first, conformed to ``schema``."""
    stream = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(path)
    )
    return conform(stream, schema)


def listing_feed(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, path, schemas.RAW_LISTINGS, max_files_per_trigger)


def review_feed(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    return file_stream(spark, path, schemas.REVIEWS, max_files_per_trigger)
