"""Incremental migration over attribute files that keep arriving.

Three Structured Streaming queries read the same attribute folder, each with
its own checkpoint, so a restart neither loses nor re-applies input:

* cells       each micro-batch joins its routed rows to the static crosswalk and
              stores only its own winners: per (new id, column) in patch mode or
              per new id in overwrite mode, the write with the greatest
              (legacy_id, seq).  It keeps no state and never reads the target.
              When the run ends, the winners of all micro-batches are merged and
              applied to the initial target once, as a new snapshot.  Winners keep
              their (legacy_id, seq), so a late row never beats a newer one.
* audit       routed rows joined to the static pairs, appended to a file sink.
* quarantine  unroutable rows of paired legacy ids, appended to a file sink
              however late they land.  Repeated rows are equal in every
              column, so ``read_quarantine`` removes them; the stream keeps
              no state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widekey.functions.expressions import audit_message, with_names
from widekey.operators.attributes import routed, unrouted
from widekey.operators.crosswalk import links, pairs
from widekey.plans.lineage import cut_lineage
from widekey.sources.store import DELTA, SnapshotStore
from widekey.sources.tables import read_target_raw
from widekey.spec import ATTRIBUTE_COLUMNS, ATTRIBUTE_SCHEMA, CARRIED_COLUMNS, TARGET_COLUMNS, TARGET_KEYS, MigrationSpec


@dataclass
class StreamPaths:
    checkpoints: str
    audit: str
    quarantine: str


# Input read per micro-batch when no file count is given.  Each micro-batch stores at
# most one winner per new id and column, so large ones leave less to merge.
MICRO_BATCH_BYTES = 16 << 30


def attribute_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Attribute rows as a stream of Parquet files, oldest file first.

    Each micro-batch takes ``files_per_trigger`` files when given, else
    about ``MICRO_BATCH_BYTES`` bytes of input.
    """
    reader = spark.readStream.schema(ATTRIBUTE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    return reader.parquet(folder)


def cell_winners(writes: DataFrame, mode: str) -> DataFrame:
    """The winner of each cell: new_id, target_col, legacy_id, seq and value.

    A cell is a new id's column, or in overwrite mode its whole profile.  ``writes``
    has these columns too, so winners can be merged with later ones.
    """
    cell = ["new_id", "target_col"] if mode == "patch" else ["new_id"]
    # The greatest struct is the last write, as it begins with what writes are ordered by.
    last = F.max(F.struct("legacy_id", "seq", "target_col", "value")).alias("w")
    return writes.groupBy(*cell).agg(last).select("new_id", "w.*")


def apply_winners(target: DataFrame, winners: DataFrame, mode: str) -> DataFrame:
    """The target with the winners of all writes applied."""
    cell = {c: F.when(F.col("target_col") == c, F.struct("value")) for c in ATTRIBUTE_COLUMNS}
    per_id = winners.groupBy("new_id").agg(*[F.max(cell[c]).alias(f"_new_{c}") for c in ATTRIBUTE_COLUMNS])
    joined = target.join(per_id, target.userid == per_id.new_id, "left")
    kept = {c: F.col(c) if mode == "patch" else F.when(F.col("new_id").isNull(), F.col(c)) for c in ATTRIBUTE_COLUMNS}
    cols = [
        F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value")).otherwise(kept[c]).alias(c)
        for c in ATTRIBUTE_COLUMNS
    ]
    return joined.select(*TARGET_KEYS, *cols, *CARRIED_COLUMNS).select(*TARGET_COLUMNS)


def _winners_job(job: str) -> str:
    """The ledger's name for the winners behind a job's target."""
    return f"{job}-winners"


def _store_winners(store: SnapshotStore, job: str, mode: str):
    """Each micro-batch stores its winners and records them; a recorded one is skipped."""
    name = _winners_job(job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.ledger.done(name):
            return
        path = store.side_path("winners", job, batch_id)
        cell_winners(batch, mode).write.parquet(path)
        store.ledger.record(name, batch_id, None, path, kind=DELTA)

    return handle


def merge_winners(store: SnapshotStore, job: str, mode: str) -> str:
    """Apply all winners stored so far to the initial target; returns the snapshot's path.

    The merged winners replace those of single micro-batches, so that the next run
    reads one table of at most one row per cell.  Nothing new leaves all as it is.
    """
    name = _winners_job(job)
    pending = store.ledger.deltas(name)
    if pending:
        merged = store.ledger.last(name)
        paths = [entry.snapshot_path for entry in [*([merged] if merged else []), *pending]]
        # The winners of a single micro-batch are one row per cell already.
        path = paths[0]
        if len(paths) > 1:
            path = store.side_path("winners", job, pending[-1].batch)
            cell_winners(store.spark.read.parquet(*paths), mode).write.parquet(path)
        store.ledger.record(name, pending[-1].batch, None, path)
    merged, target = store.ledger.last(name), store.ledger.last(job)
    if merged and (target is None or target.batch < merged.batch):
        initial = read_target_raw(store.spark, store.initial)
        result = apply_winners(initial, store.spark.read.parquet(merged.snapshot_path), mode)
        store.ledger.record(job, merged.batch, None, store.write_snapshot(result, job, merged.batch))
    return store.current_path(job)


def run_incremental(
    spark: SparkSession,
    folder: str,
    mapping: DataFrame,
    store: SnapshotStore,
    spec: MigrationSpec,
    names: dict[int, str],
    paths: StreamPaths,
    job: str = "incremental",
    files_per_trigger: int | None = None,
    with_audit: bool = True,
    with_quarantine: bool = True,
) -> str:
    """Consume every file now in ``folder`` (availableNow) and return the
    current target snapshot path.  Calling it again after more files arrive
    continues from the checkpoints."""
    queries = []
    writes = routed(attribute_stream(spark, folder, files_per_trigger), spec.routing).join(links(mapping), "legacy_id")
    queries.append(
        writes.select("new_id", "target_col", "legacy_id", "seq", "value")
        .writeStream.option("checkpointLocation", f"{paths.checkpoints}/cells")
        .foreachBatch(_store_winners(store, job, spec.mode))
        .trigger(availableNow=True)
        .start()
    )
    if with_audit or with_quarantine:
        # The pairs are static for the run; materialised once so that each
        # micro-batch of the audit and quarantine streams reads them instead of
        # joining the crosswalk to the profiles again.
        pair_rows = cut_lineage(pairs(mapping, store.current(job)).select("legacy_id", "userid", "username"))
    if with_audit:
        stream = attribute_stream(spark, folder, files_per_trigger)
        audit = (
            routed(stream, spec.routing)
            .join(pair_rows.select("legacy_id", "userid", "username"), "legacy_id")
            .select(
                "userid",
                "username",
                "legacy_id",
                "seq",
                "field_id",
                "value",
                "target_col",
                audit_message(F.col("field_id"), F.col("value")).alias("message"),
            )
        )
        queries.append(
            audit.writeStream.format("parquet")
            .option("path", paths.audit)
            .option("checkpointLocation", f"{paths.checkpoints}/audit")
            .trigger(availableNow=True)
            .start()
        )
    if with_quarantine:
        queries.append(quarantine_query(spark, folder, pair_rows, spec, names, paths, files_per_trigger))
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
    return merge_winners(store, job, spec.mode)


def quarantined_stream(
    stream: DataFrame, pair_rows: DataFrame, spec: MigrationSpec, names: dict[int, str]
) -> DataFrame:
    paired = pair_rows.select("legacy_id").distinct()
    bad = unrouted(stream, spec.routing).join(paired, "legacy_id", "left_semi")
    return with_names(bad, names).select("legacy_id", "seq", "field_id", "value", "loaded_at", "attr_name")


def quarantine_query(spark, folder, pair_rows, spec, names, paths: StreamPaths, files_per_trigger=None):
    q = quarantined_stream(attribute_stream(spark, folder, files_per_trigger), pair_rows, spec, names)
    return (
        q.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoints}/quarantine")
        .trigger(availableNow=True)
        .start()
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows at ``path``, each once however often it was delivered."""
    return spark.read.parquet(path).distinct()


def run_quarantine(
    spark: SparkSession,
    folder: str,
    mapping: DataFrame,
    profiles: DataFrame,
    spec: MigrationSpec,
    names: dict[int, str],
    paths: StreamPaths,
    files_per_trigger: int | None = None,
) -> str:
    """Stream only the quarantine; returns the path for ``read_quarantine``."""
    paired = cut_lineage(pairs(mapping, profiles).select("legacy_id").distinct())
    q = quarantine_query(spark, folder, paired, spec, names, paths, files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return paths.quarantine
