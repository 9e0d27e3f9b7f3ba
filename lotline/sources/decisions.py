"""Durable, append-only store of review decisions.

Decisions survive every rebuild of the warehouse and are never rewritten. A
batch is identified by an id that its sender chooses, as two different batches may hold equal rows;
its rows are written into a folder of their own and the batch becomes visible
only when a row naming it is appended to the store's batch log. Appending a
batch whose id is already logged does nothing, so a batch that is retried
after an interruption is stored exactly once, and a half-written attempt that
never reached the log is never read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators.review import PENDING
from lotline.schemas import REVIEWS
from lotline.sources.store import nothing_there
from lotline.sources.tables import conform

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class DecisionStore:
    """Append-only decision store rooted at a folder (created on first append)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_batches"

    def batches(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _committed(self) -> list:
        first = self.batches().groupBy("batch_id").agg(F.min(F.struct("committed_at", "path")).alias("b"))
        return [r["b"]["path"] for r in first.select("b").collect()]

    def append(self, batch: DataFrame, batch_id: str) -> bool:
        """Store ``batch`` once; returns False when this batch id is already stored.

        Missing statuses default to 'pending'; every other value is kept as given.
        """
        rows = conform(batch, REVIEWS).withColumn(
            "approval_status", F.coalesce(F.col("approval_status"), F.lit(PENDING))
        )
        if self.batches().where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return False
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path).count()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(batch_id, path, written, now)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return True

    def read(self) -> DataFrame:
        """Every stored decision of every committed batch."""
        paths = self._committed()
        if not paths:
            return self.spark.createDataFrame([], REVIEWS)
        return conform(self.spark.read.parquet(*paths), REVIEWS)
