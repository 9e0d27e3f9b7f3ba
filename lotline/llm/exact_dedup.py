"""Exact de-duplication of arriving documents by a stream with durable keyed state.

Texts are equal when they are identical without white space. ``absorb`` reads
the files that arrived since its last call as a stream and notes every
document's fingerprint: digest, length, id and locator (file and row). A second
stream groups the fingerprints by digest. Its state lies on disk (RocksDB), is
saved with each checkpoint and never expires; per digest it holds the number of
documents and the id and locator of the one that stays: the longest original
text, then the smallest id.

A digest alone doesn't prove equality. So ``decisions`` compares the full text
of all documents that share a digest, and groups those of a clashing digest by
their text.

NULL texts count as empty. Repeated rows and repeated or NULL ids are documents
of their own; of equally long texts a NULL id stays last. A folder without rows
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.tables import written

SPACES = r"[\x20\x09-\x0D]+"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # many small stores would reserve far more disk than they fill
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _bare(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, "")


def _place() -> Column:
    """The document with the smallest place stays."""
    return F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row")


def fingerprints(docs: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """One row per document of a file-based table or stream."""
    located = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars"),
        _bare(text).alias("bare"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return located.select("doc_id", "n_chars", "file", "row", digest(F.col("bare")).alias("digest"), F.xxhash64("bare").alias("quick"))


def grouped(noted: DataFrame) -> DataFrame:
    """Per digest the number of documents and the one that stays."""
    return noted.groupBy("digest").agg(F.count("*").alias("size"), F.min(_place()).alias("keep"))


def absorb(
    spark: SparkSession, source: str, folder: str, doc_id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256
) -> None:
    """Takes all Parquet files of ``source`` that are new since the last call into the state in ``folder``.

    ``source`` is a folder or a pattern. A stopped call continues where it was.
    """
    arriving = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    noted = fingerprints(arriving, doc_id, text, digest)
    landing = noted.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{folder}/landing")
    landing.start(f"{folder}/fingerprints", format="parquet", outputMode="append").awaitTermination()

    def store(changed: DataFrame, batch: int) -> None:
        # a batch that is repeated adds equal rows, which don't change the latest values
        changed.write.mode("append").parquet(f"{folder}/groups")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        groups = grouped(spark.readStream.schema(noted.schema).parquet(f"{folder}/fingerprints"))
        keyed = groups.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{folder}/state")
        keyed.outputMode("update").foreachBatch(store).start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _clashing(docs: DataFrame, text: str, noted: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests that stand for several different texts, by the full texts of all documents that share one."""
    # stored, so that its size is known: texts are only moved where it's too large to broadcast
    shared = written(noted.join(groups.where("size > 1"), "digest", "left_semi").select("quick").distinct(), "shared-digests")
    texts = docs.select(_bare(text).alias("bare")).withColumn("quick", F.xxhash64("bare")).join(shared, "quick", "left_semi")
    return texts.select("bare").distinct().groupBy(digest(F.col("bare")).alias("digest")).count().where("count > 1").select("digest")


def decisions(
    spark: SparkSession, source: str, folder: str, doc_id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """For every document taken in so far: doc_id, keep_id, group_size, kept, digest, and keep_file and keep_row of the text that stays."""
    docs = spark.read.parquet(source)
    noted = spark.read.schema(fingerprints(docs, doc_id, text, digest).schema).parquet(f"{folder}/fingerprints")
    changes = spark.read.schema(grouped(noted).schema).parquet(f"{folder}/groups")
    groups = written(changes.groupBy("digest").agg(F.max("size").alias("size"), F.min("keep").alias("keep")), "exact-groups")
    clashing = written(_clashing(docs, text, noted, groups, digest), "clashing-digests")
    found = noted.join(groups, "digest")
    if not clashing.isEmpty():
        rows = noted.join(clashing, "digest", "left_semi")
        texts = docs.select(_bare(text).alias("bare"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        rows = written(rows.join(texts, ["file", "row"]), "clashing-texts")
        by_text = written(rows.groupBy("bare").agg(F.count("*").alias("size"), F.min(_place()).alias("keep")), "clashing-groups")
        found = found.join(clashing, "digest", "left_anti").unionByName(rows.join(by_text, "bare").select(found.columns))
    return found.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        ((F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))).alias("kept"),
        "digest",
        F.col("keep.file").alias("keep_file"),
        F.col("keep.row").alias("keep_row"),
    )
