"""Input tables and written intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and every executor can read: ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder in the shared folder."""
    return f"{shared_folder(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of df, stored in the shared folder: later steps reread them and lost executors cost nothing."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart by id and text, as ids may repeat or be NULL. Only rows equal in both share a key."""
    return F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def with_spans(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with the column ``_spans``: what ``spans`` (doc_id, text_hash, spans) holds for each row, or NULL."""
    found = spans.select(F.struct("doc_id", "text_hash").alias("_key"), F.col("spans").alias("_spans"))
    return docs.join(found, row_key(doc_id, text).eqNullSafe(F.col("_key")), "left").drop("_key")
