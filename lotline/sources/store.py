"""Published-table store with all-or-nothing runs.

Every build writes its datasets into a fresh run folder and, only when all of
them are written, appends one row to the store's commit log naming the files
of each table. Readers resolve the latest committed run, so they never see a
half-written build or a mix of two builds; a build that fails or is stopped
simply never commits, and the next one replaces every output by committing a
complete new run. Nothing is overwritten in place and nothing is deleted:
retention of old runs is the operator's choice.

A table of a run is a list of parts. A full build writes one part per table;
an incremental merge commits a run that reuses the previous run's parts and
adds a part holding only the new rows.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("schemas", T.MapType(T.StringType(), T.StringType())),
        T.StructField("buckets", T.MapType(T.StringType(), T.IntegerType())),
    ]
)


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed because the path doesn't exist or holds no data file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stored tables.

    Taken from the session's ``spark.checkpoint.dir``. Only a local session
    without one gets a private folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    folder = tempfile.mkdtemp(prefix="lotline-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the work root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/lotline/checkpoints")


#: Rows that a bucket of a keyed table is meant to hold; one task writes it.
ROWS_PER_BUCKET = 1_000_000


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one job's outputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/lotline/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def bucket_of(key: str, buckets: int):
    """Hash bucket of a key column (stable across runs and Spark versions' xxhash64)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))


def _bucket_number(path: str) -> int | None:
    """Bucket of a folder; None for a part that isn't split into buckets."""
    _, split, number = path.rpartition("_bucket=")
    return int(number) if split else None


@dataclass
class Run:
    """One build: its own folder plus the parts of every table it holds."""

    store: "TableStore"
    run_id: str
    parts: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)
    buckets: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.store.root}/runs/{self.run_id}"

    @property
    def written(self) -> list:
        return list(self.parts)

    def _write_part(self, name: str, df: DataFrame) -> str:
        path = f"{self.path}/{name}/part-{len(self.parts.get(name, [])):05d}"
        df.write.mode("errorifexists").parquet(path)
        self.schemas[name] = df.schema.json()
        return path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole of table ``name`` and return it read back."""
        self.parts[name] = [self._write_part(name, df)]
        return self.read(name)

    def extend(self, name: str, base: "Run", df: DataFrame) -> DataFrame:
        """Table ``name`` = ``base``'s parts of it plus a new part holding ``df``.

        Returns the new part alone, read back.
        """
        self.parts[name] = list(base.parts.get(name, []))
        path = self._write_part(name, df)
        self.parts[name].append(path)
        return self.read_parts(name, [path])

    def read_parts(self, name: str, paths: list) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self.schemas[name]))
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        return self.read_parts(name, self.parts[name])

    # -- tables bucketed by a hash of their key ---------------------------------

    def _write_buckets(self, name: str, df: DataFrame, key: str, buckets: int) -> list:
        """Write ``df`` split into bucket folders; returns the folders written."""
        out = f"{self.path}/{name}/part-{len(self.parts.get(name, [])):05d}"
        # Each bucket value lands in one task (adaptive execution may give a task
        # several small buckets), so each bucket folder gets a single file.
        bucketed = df.withColumn("_bucket", bucket_of(key, buckets))
        bucketed.repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(out)
        self.schemas[name] = df.schema.json()
        try:
            files = self.store.spark.read.parquet(out).inputFiles()
        except AnalysisException as error:  # an empty table writes no bucket folder at all
            if not nothing_there(error):
                raise
            files = []
        present = sorted({int(f.split("_bucket=", 1)[1].split("/", 1)[0]) for f in files})
        return [f"{out}/_bucket={b}" for b in present]

    def write_bucketed(self, name: str, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Write ``df`` as table ``name``, one folder per hash bucket of ``key``.

        The bucket count is recorded with the run; later merges use it.
        """
        self.parts[name] = self._write_buckets(name, df, key, buckets)
        self.buckets[name] = buckets
        return self.read(name)

    def merge_bucketed(
        self, name: str, base: "Run | None", delta: DataFrame, key: str, buckets: int, combine, rows_per_bucket: int | None = None
    ) -> None:
        """Table ``name`` = ``base``'s table with ``delta`` merged in, bucket by bucket.

        Only the buckets that ``delta``'s keys fall into are read and rewritten
        as ``combine(current rows of those buckets or None, delta)``; every
        other bucket folder of ``base`` is reused as it is. Parts that aren't
        split into buckets yet are rewritten too. With
        ``rows_per_bucket``, a table whose buckets hold over twice as many rows
        on average is written anew with more of them.
        """
        if base is not None and name in base.buckets:
            buckets = base.buckets[name]
        if rows_per_bucket:
            # counting a stored Parquet table reads only its footers
            current = base.read(name) if base is not None and base.parts.get(name) else None
            rows = delta.count() + (current.count() if current is not None else 0)
            if rows > 2 * buckets * rows_per_bucket:
                self.buckets[name] = -(-rows // rows_per_bucket)
                self.parts[name] = self._write_buckets(name, combine(current, delta), key, self.buckets[name])
                return
        self.buckets[name] = buckets
        touched = {r[0] for r in delta.select(bucket_of(key, buckets).alias("b")).distinct().collect()}
        old = list(base.parts.get(name, [])) if base is not None else []
        if base is not None and name in base.schemas:
            self.schemas[name] = base.schemas[name]
        affected = [p for p in old if _bucket_number(p) is None or _bucket_number(p) in touched]
        kept = [p for p in old if p not in affected]
        if not touched:
            self.parts[name] = old
            return
        current = base.read_parts(name, affected) if affected else None
        self.parts[name] = kept + self._write_buckets(name, combine(current, delta), key, buckets)

    def rows_of(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        """The rows whose ``key`` is in ``keys``, read only from the buckets that can hold them."""
        paths = self.parts.get(name, [])
        if name in self.buckets:
            touched = {r[0] for r in keys.select(bucket_of(key, self.buckets[name]).alias("b")).distinct().collect()}
            paths = [p for p in paths if _bucket_number(p) is None or _bucket_number(p) in touched]
        return self.read_parts(name, paths).join(keys.select(key), key, "left_semi")

    def replace_rows(self, name: str, base: "Run", keys: DataFrame, rows: DataFrame, key: str) -> None:
        """Table ``name`` = ``base``'s table with the rows of all ``keys`` withdrawn and ``rows`` put in their place.

        ``keys`` holds each key once, also those that have no new row.
        """
        delta = keys.select(key).join(rows.withColumn("_present", F.lit(True)), key, "left")

        def replaced(current: DataFrame | None, changed: DataFrame) -> DataFrame:
            new = changed.where("_present").select(*rows.columns)
            return new if current is None else current.join(keys.select(key), key, "left_anti").select(*rows.columns).unionByName(new)

        self.merge_bucketed(name, base, delta, key, max(1, base.read(name).count() // ROWS_PER_BUCKET), replaced)


class TableStore:
    """A folder of versioned, atomically published runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def begin(self) -> Run:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Run(self, f"{stamp}-{uuid.uuid4().hex[:12]}")

    def commit(self, run: Run) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame(
            [(run.run_id, now, dict(run.parts), dict(run.schemas), dict(run.buckets))], _COMMIT_SCHEMA
        )
        row.coalesce(1).write.mode("append").parquet(self.commit_log)

    def committed_runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commit_log)
        except AnalysisException as error:
            if not nothing_there(error):
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def current_run(self) -> Run | None:
        """The latest committed run, or None before the first commit."""
        latest = self.committed_runs().agg(
            F.max_by(F.struct("run_id", "tables", "schemas", "buckets"), F.struct("committed_at", "run_id")).alias("r")
        ).first()
        if latest is None or latest["r"] is None:
            return None
        r = latest["r"]
        return Run(
            self, r["run_id"], {k: list(v) for k, v in r["tables"].items()}, dict(r["schemas"]), dict(r["buckets"] or {})
        )

    def read(self, name: str) -> DataFrame:
        run = self.current_run()
        if run is None or name not in run.parts:
            raise LookupError(f"no committed run holds table {name!r}")
        return run.read(name)


def publish_views(frames: dict) -> None:
    """Expose datasets to SQL as temporary views without storing them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def publish_run_views(run: Run, prefix: str = "") -> None:
    """Register every table of a (committed) run as a temporary view."""
    publish_views({f"{prefix}{name}": run.read(name) for name in run.parts})
