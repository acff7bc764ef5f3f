"""The keyed profile store: immutable snapshots plus a ledger.

A file table cannot be overwritten while it is being read, so every run
writes a new snapshot folder and only then appends a ledger row naming it.
Frequent small updates (stream micro-batches) write a *delta* instead: only
the rows they touch.  The current target is the latest full snapshot with the
deltas recorded after it laid over it, the newest row of each key winning;
compaction folds the deltas into a new full snapshot.  The ledger is a plain
Parquet table of (job, batch, last_legacy_id, snapshot_path, kind) with one
writer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widekey.sources.tables import Source, read_target_raw
from widekey.spec import TARGET_COLUMNS, TARGET_KEYS, TARGET_SCHEMA

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), False),
        T.StructField("batch", T.LongType(), False),
        T.StructField("last_legacy_id", T.LongType(), True),
        T.StructField("snapshot_path", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
    ]
)

SNAPSHOT = "snapshot"
DELTA = "delta"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@dataclass
class Ledger:
    """Completed batches of each job; rows are appended after their data.

    The ledger has one writer, so the entries read for a job are kept and
    extended by ``record`` instead of being read back after every append.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self._entries: dict[str, list] = {}

    def entries(self, job: str) -> list:
        if job not in self._entries:
            self._entries[job] = self._read(job)
        return list(self._entries[job])

    def _read(self, job: str) -> list:
        if not path_exists(self.spark, self.path):
            return []
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).where(F.col("job") == job)
        # One row per completed batch: a few per job.
        return self._ordered(rows.collect())

    @staticmethod
    def _ordered(rows: list) -> list:
        # A delta and the compaction that follows it may share a batch; the
        # delta comes first.
        return sorted(rows, key=lambda r: (r.batch, r.kind != DELTA))

    def done(self, job: str) -> set[int]:
        return {r.batch for r in self.entries(job)}

    def last(self, job: str):
        """The latest full-snapshot entry, or None."""
        snapshots = [r for r in self.entries(job) if r.kind != DELTA]
        return snapshots[-1] if snapshots else None

    def deltas(self, job: str) -> list:
        """Delta entries recorded after the latest full snapshot, oldest first."""
        pending: list = []
        for r in self.entries(job):
            pending = pending + [r] if r.kind == DELTA else []
        return pending

    def record(
        self, job: str, batch: int, last_legacy_id: int | None, snapshot_path: str | None, kind: str = SNAPSHOT
    ) -> None:
        row = [(job, int(batch), None if last_legacy_id is None else int(last_legacy_id), snapshot_path, kind)]
        self.spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        if job in self._entries:
            self._entries[job] = self._ordered(self._entries[job] + [T.Row(*LEDGER_SCHEMA.fieldNames())(*row[0])])


@dataclass
class SnapshotStore:
    """Versioned snapshots of the profile target under ``root``.

    ``initial`` is the stored target the first run of a job starts from: a path, or
    any other source of ``widekey.sources.tables``.
    """

    spark: SparkSession
    root: str
    initial: Source

    def __post_init__(self) -> None:
        self._ledger = Ledger(self.spark, f"{self.root}/ledger")

    @property
    def ledger(self) -> Ledger:
        return self._ledger

    def current_path(self, job: str) -> Source:
        last = self.ledger.last(job)
        return last.snapshot_path if last is not None and last.snapshot_path else self.initial

    def current(self, job: str) -> DataFrame:
        """The latest full snapshot with any later deltas laid over it."""
        base = read_target_raw(self.spark, self.current_path(job))
        deltas = self.ledger.deltas(job)
        if not deltas:
            return base
        layers = None
        for layer, entry in enumerate(deltas):
            rows = self.spark.read.schema(TARGET_SCHEMA).parquet(entry.snapshot_path).withColumn(
                "_layer", F.lit(layer)
            )
            layers = rows if layers is None else layers.unionByName(rows)
        newest = layers.groupBy(*TARGET_KEYS).agg(
            F.max_by(F.struct(*[F.col(c) for c in TARGET_COLUMNS]), F.col("_layer")).alias("_row")
        ).select("_row.*")
        # Delta rows are the touched keys only, so the anti-join side is small.
        return base.join(newest.select(*TARGET_KEYS), list(TARGET_KEYS), "left_anti").unionByName(newest)

    def write_delta_data(self, df: DataFrame, job: str, batch: int) -> str:
        """Write the rows one update touched, unrecorded; returns the path."""
        path = self.side_path("deltas", job, batch)
        df.select(*TARGET_COLUMNS).write.parquet(path)
        return path

    def write_delta(self, df: DataFrame, job: str, batch: int, last_legacy_id: int | None = None) -> str:
        """Write the rows one update touched and record them as a delta."""
        path = self.write_delta_data(df, job, batch)
        self.ledger.record(job, batch, last_legacy_id, path, kind=DELTA)
        return path

    def compact(self, job: str) -> str:
        """Fold pending deltas into a new full snapshot; returns its path."""
        deltas = self.ledger.deltas(job)
        if not deltas:
            return self.current_path(job)
        batch = deltas[-1].batch
        path = self.write_snapshot(self.current(job), job, batch)
        self.ledger.record(job, batch, None, path)
        return path

    def new_snapshot_path(self, job: str, batch: int) -> str:
        return f"{self.root}/snapshots/{job}/batch={batch:06d}-{uuid.uuid4().hex[:8]}"

    def side_path(self, kind: str, job: str, batch: int) -> str:
        return f"{self.root}/{kind}/{job}/batch={batch:06d}-{uuid.uuid4().hex[:8]}"

    def write_snapshot(self, df: DataFrame, job: str, batch: int) -> str:
        path = self.new_snapshot_path(job, batch)
        df.select(*TARGET_COLUMNS).write.parquet(path)
        return path


class NullKey(ValueError):
    """An incoming row has a null key part."""


def reject_null_keys(rows: DataFrame, keys=TARGET_KEYS) -> None:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    if rows.where(cond).limit(1).collect():
        raise NullKey(f"incoming rows have a null key part in {list(keys)}")


def keyed_upsert(target: DataFrame, rows: DataFrame, keys=TARGET_KEYS, order: list | None = None) -> DataFrame:
    """Merge ``rows`` into ``target`` by key: new keys insert, existing keys are
    replaced whole (nulls overwrite), other stored rows are kept.

    Several incoming rows for one key collapse to the last by ``order`` when
    given, else to one of them (they are expected to be identical).  Null key
    parts are rejected before anything is planned for writing.
    """
    keys = list(keys)
    reject_null_keys(rows, keys)
    if order:
        w = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.struct(*order)).alias("_w")
        incoming = rows.groupBy(*keys).agg(w).select("_w.*")
    else:
        incoming = rows.dropDuplicates(keys)
    incoming = incoming.select(*target.columns)
    kept = target.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)


def ensure_table(
    spark: SparkSession, namespace: str, table: str, location: str | None = None, schema=TARGET_SCHEMA
) -> bool:
    """Create the namespace and the keyed table if absent; safe to repeat.

    Without a ``location`` the catalog chooses one.  Returns whether the table exists
    afterwards.
    """
    quoted = ".".join(f"`{part}`" for part in namespace.split("."))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted}.`{table}` ({cols}) USING parquet{place}")
    return spark.catalog.tableExists(f"{namespace}.{table}")
