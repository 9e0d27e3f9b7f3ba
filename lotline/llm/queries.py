"""One job per corpus operator over a folder of tables.

Each job applies its operator to the whole table with production parameters and
returns one row per document (or conversation): counts, verdicts and digests
instead of texts and files, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import (
    chunk_dedup,
    collocations,
    decontamination,
    exact_dedup,
    jaccard_join,
    neighbour_quality,
    personal_data,
    quality_rules,
    ranked_search,
    sharding,
    suffix_dedup,
    tokens,
)
from lotline.llm.tables import fresh_folder, read_table, with_spans, written

SHARDS = 40


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures of every document and whether it stays, by cut-offs of its language and source."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = lambda df: written(df.drop("text"), "quality-measures")
    judged = quality_rules.judge(docs, stored=measured)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Puts all documents into 40 shards of near-equal bytes."""
    docs = read_table(spark, source_dir, "documents")
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how many of their words."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, source_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def tokenizer_file() -> str:
    """The tokenizer that the jobs use: byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode_documents(docs, tokenizer_file())
    return tokens.decode_documents(encoded, tokenizer_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def find_repeated_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of every document that an earlier document already holds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return with_spans(docs, chunk_dedup.repeated_spans(docs)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.greatest(F.size("_spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("_spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
    )


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return jaccard_join.similar_documents(docs, size=4, threshold=0.85)


def find_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the strings of 200 bytes that occur more than once."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return with_spans(docs, suffix_dedup.repeated_spans(docs)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(n_removed, F.lit(0)).cast("long").alias("n_removed"),
        F.greatest(F.size("_spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.kept_bytes(F.col("text"), F.col("_spans")), 256).alias("kept_sha256"),
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from the labels to measure accuracy."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    model = neighbour_quality.fit(docs, labels)
    scored = neighbour_quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data and secrets in every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, stored=lambda df: written(df.drop("text"), "personal-data"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.PATTERNS),
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def search_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def find_equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and which one of each group stays."""
    # a stream reads a single file only by a pattern
    source = f"{source_dir}/documents.parque[t]"
    folder = fresh_folder(spark, "exact-dedup")
    exact_dedup.absorb(spark, source, folder)
    return exact_dedup.decisions(spark, source, folder).withColumnRenamed("digest", "text_sha256")


def find_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))
