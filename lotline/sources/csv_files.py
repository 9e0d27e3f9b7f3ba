"""CSV interchange: ingest raw listing parts and export size-bounded parts.

Both sides use one dialect: UTF-8, a header line in every part, RFC 4180
quoting with doubled quotes, NULL as an unquoted empty field and empty text as
a quoted one, no trimming, timestamps with microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators.sizing import broadcast_if_bounded
from lotline.sources.store import ensure_checkpoint_dir, fresh_folder
from lotline.sources.tables import conform

PART_LIMIT_BYTES = 240 * 1024 * 1024  # 251,658,240 bytes per exported part
#: Records that are placed together in a part, unless they are large.
RECORDS_PER_BLOCK = 256
#: Up to this number, blocks are sent to every task instead of shuffling the records once more.
MAX_SENT_BLOCKS = 1_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# The reader hands an unquoted empty field over as its null marker and a quoted
# empty field as its empty value; a marker no real field holds keeps the two apart.
_READ_NULL_MARKER = "\u0000<null>\u0000"


def _reader(spark: SparkSession):
    return (
        spark.read.option("multiLine", "true")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
    )


def ingest_csv(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read CSV parts (each with its own header) into ``schema``.

    Fields are read as text and converted with ``try_cast``, so a value that
    does not parse becomes NULL instead of failing the load. Columns are
    matched to the schema by header name, ignoring case. Quoted fields may hold
    newlines, so each part is read whole by one task (parts are bounded in size).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return conform(_reader(spark).option("recursiveFileLookup", "true").csv(paths), schema)


def _record_bytes(df: DataFrame) -> F.Column:
    """UTF-8 size of a row as a CSV record, newline included."""
    text = F.to_csv(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]),
        {k: v for k, v in _DIALECT.items() if k not in ("header", "encoding", "lineSep")},
    )
    return F.octet_length(text) + F.lit(1)


def export_csv_parts(df: DataFrame, path: str, key: str, limit_bytes: int = PART_LIMIT_BYTES) -> DataFrame:
    """Write ``df`` as CSV parts of about ``limit_bytes`` and return their manifest.

    Rows that follow each other form small blocks; a large record is a block
    of its own. A running sum over the blocks' sizes gives each block its part,
    so only whole records are moved, once, and a part exceeds the limit by less
    than one record. Each part is written by a task of its own as one file that
    starts with the header, its rows in the order of ``key``. The rows are
    stored first (in the session's checkpoint folder) so that sizing and writing
    see the same ones without recomputing the input. The manifest lists every
    part file with its data rows and its size in bytes.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    header_bytes = len((",".join(df.columns) + "\n").encode("utf-8"))
    capacity = max(1, limit_bytes - header_bytes)
    row = F.col("_row")
    large = F.col("_bytes") * (4 * RECORDS_PER_BLOCK) > capacity
    block = F.when(large, -1 - row).otherwise(F.floor(row / RECORDS_PER_BLOCK))
    sized = df.withColumns({"_bytes": _record_bytes(df), "_row": F.monotonically_increasing_id()}).withColumn("_block", block).drop("_row")
    folder = fresh_folder(spark, "csv-rows")
    sized.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(sized.schema).parquet(folder)

    blocks = stored.groupBy("_block").agg(F.sum("_bytes").alias("size"), F.count(F.lit(1)).alias("row_count")).checkpoint()
    # a part takes the blocks that start in its stretch, so the last one may reach beyond it
    stretch = capacity - (blocks.where("_block >= 0").agg(F.max("size")).first()[0] or 0)
    before = F.coalesce(F.sum("size").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.withColumn("_part", F.floor(before / stretch))
    numbered = parts.withColumn("_file", F.dense_rank().over(Window.orderBy("_part")) - 1).checkpoint()
    files = numbered.groupBy("_file").agg(F.sum("row_count").alias("row_count")).checkpoint()
    placed = stored.join(broadcast_if_bounded(numbered.select("_block", "_file"), MAX_SENT_BLOCKS), "_block")
    (
        placed.repartitionById(max(1, files.count()), F.col("_file"))
        .sortWithinPartitions(F.col(f"`{key}`"))
        .select(*[F.col(f"`{c}`") for c in df.columns])
        .write.mode("errorifexists")
        .options(**_DIALECT)
        .csv(path)
    )
    return csv_manifest(spark, path, files)


def csv_manifest(spark: SparkSession, path: str, counts: DataFrame) -> DataFrame:
    """part_name (file name), row_count and byte_count of every CSV part under ``path``.

    ``counts`` has the rows of each file by its number, which Spark puts into the file's name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(path.rstrip("/"))
        .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("part_name"), F.col("length").alias("byte_count"))
    )
    numbered = files.withColumn("_file", F.regexp_extract("part_name", r"^part-(\d+)-", 1).cast("int"))
    return numbered.join(counts, "_file").select("part_name", F.col("row_count").cast("bigint"), F.col("byte_count").cast("bigint"))


def read_csv_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported parts back (recursively) into ``schema``."""
    return conform(_reader(spark).option("recursiveFileLookup", "true").csv(path), schema)


def load_listing_csv(spark: SparkSession, paths, table_path: str) -> DataFrame:
    """Ingest raw listing CSV parts and write them as the raw listings table.

    Listings are mostly text, which zstd packs far better than Parquet's usual codec.
    """
    from lotline.schemas import RAW_LISTINGS

    ingest_csv(spark, paths, RAW_LISTINGS).write.mode("errorifexists").option("compression", "zstd").parquet(table_path)
    return spark.read.schema(RAW_LISTINGS).parquet(table_path)
