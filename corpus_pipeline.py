"""Prepares a document corpus for training: filter, de-duplicate, decontaminate, redact, tokenise.

``run(spark, source_dir)`` applies the stages in order to the table
``documents`` of a folder; each stage's result is written as Parquet in the
shared folder and reread by the next, so a lost executor repeats tasks of one
stage only. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import decontamination, jaccard_join, personal_data, quality_rules, tokens
from lotline.llm.queries import tokenizer_file
from lotline.llm.tables import read_table, written


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The changed rows in the columns of docs, with n_chars counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    judged = quality_rules.judge(docs, stored=lambda measured: written(measured, "quality-measures"))
    return judged.where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one row of each group that shares at least 80 % of its five-word shingles: the one with the lowest id.

    Ids may repeat or be NULL, so rows are told apart by a stored number. NULL ids come last.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard_join.similar_documents(rows, size=5, threshold=0.8, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(place)["_row"].alias("_row"))
    return rows.join(firsts, "_row", "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes passages that repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, source_dir, "benchmark"))
    return _with_text(docs, decontamination.remove_contamination(found))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data and secrets by the name of their kind."""
    found = personal_data.find_personal_data(docs, stored=lambda scanned: written(scanned, "personal-data"))
    return _with_text(docs, found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans"))))


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that they decode to the same text."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    encoded = tokens.encode_documents(docs.withColumn("_digest", digest), tokenizer_file())
    decoded = tokens.decode_documents(encoded, tokenizer_file())
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", "lang", "source", "ids", n_tokens.alias("n_tokens"), (F.sha2("text", 256) == F.col("_digest")).alias("intact"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
