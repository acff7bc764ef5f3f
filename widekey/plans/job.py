"""Migration runs with their side outputs, whole or in resumable batches.

A run validates, writes the quarantine, the new target snapshot, the audit
table and the progress counts, and only then records itself in the ledger.
A failure before the ledger row leaves the previous target current.  The counts
are observed while the other tables are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from widekey.operators.crosswalk import assert_mapping_valid
from widekey.operators.writes import legacy_summary, unrouted_fields, write_audit
from widekey.plans.lineage import cut_lineage
from widekey.plans.migrate import assert_routable, migrate
from widekey.sources.store import DELTA, SNAPSHOT, SnapshotStore, path_exists
from widekey.spec import MigrationSpec


@dataclass
class RunOutputs:
    snapshot: str
    audit: str
    quarantine: str | None
    progress: str


PROGRESS = ("mapping_rows", "pairs", "unmatched_rows", "writes", "touched_profiles", "unrouted_rows")


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` and its number of rows, known as ``name`` once it has been written."""
    count = Observation()
    return df.observe(count, F.count(F.lit(1)).alias(name)), count


def _counted_pairs(mapping: DataFrame, profiles: DataFrame) -> tuple[DataFrame, list[Observation]]:
    """All pairs of the crosswalk, stored, with the counts seen on the way."""
    m, rows = _counted(mapping.select("legacy_id", "new_id"), "mapping_rows")
    p = profiles.select("userid", "username")
    found = Observation()
    joined = m.join(p, m.new_id == p.userid, "left").observe(
        found, F.count("userid").alias("pairs"), F.count_if(F.col("userid").isNull()).alias("unmatched_rows")
    )
    return cut_lineage(joined.where("userid IS NOT NULL")), [rows, found]


def run_batch(
    store: SnapshotStore,
    job: str,
    batch: int,
    mapping: DataFrame,
    attributes: DataFrame,
    spec: MigrationSpec,
    names: dict[int, str],
    last_legacy_id: int | None = None,
    before_record: Callable[[], None] | None = None,
    as_delta: bool = False,
) -> RunOutputs:
    """Apply one batch of crosswalk and attribute rows to the current target.

    With ``as_delta`` only the profile rows the batch touches are written,
    as a delta over the current target; otherwise a full new snapshot.
    """
    if spec.strict_mapping:
        assert_mapping_valid(mapping)
    profiles = store.current(job)
    # Pairs and the per-account summary feed validation, the target, the
    # audit and the counts; each is computed once and kept in the shared
    # checkpoint folder, so later actions neither recompute them nor depend
    # on executors that may be gone.
    pair_rows, seen = _counted_pairs(mapping, profiles)
    offending = unrouted_fields(pair_rows, attributes, spec.routing, names)
    if spec.on_unrouted == "error":
        assert_routable(offending)
    summary = cut_lineage(legacy_summary(attributes, spec.routing))
    quarantine = store.side_path("quarantine", job, batch) if spec.on_unrouted == "quarantine" else None
    audit = store.side_path("audit", job, batch)
    progress = store.side_path("progress", job, batch)
    touched = Observation()
    result = migrate(profiles, mapping, attributes, spec, touched_only=as_delta, summary=summary, touched=touched)
    writes, n_writes = _counted(write_audit(pair_rows, attributes, spec.routing), "writes")
    offending, n_unrouted = _counted(offending, "unrouted_rows")
    # The outputs are independent, so they are written as concurrent Spark
    # jobs; the ledger row follows only when every one has succeeded.
    outputs = {
        "audit": lambda: writes.write.parquet(audit),
        # Rows that are only skipped are written nowhere, so they are counted on their own.
        "unrouted": offending.count if quarantine is None else lambda: offending.write.parquet(quarantine),
        "target": (
            (lambda: store.write_delta_data(result, job, batch))
            if as_delta
            else (lambda: store.write_snapshot(result, job, batch))
        ),
    }
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {name: pool.submit(fn) for name, fn in outputs.items()}
        done = {name: f.result() for name, f in futures.items()}
    snapshot = done["target"]
    counts = {name: int(n) for o in (*seen, touched, n_writes, n_unrouted) for name, n in o.get.items()}
    row = [tuple(counts[name] for name in PROGRESS)]
    schema = ", ".join(f"{name} bigint" for name in PROGRESS)
    store.spark.createDataFrame(row, schema).coalesce(1).write.parquet(progress)
    if before_record is not None:
        before_record()
    store.ledger.record(job, batch, last_legacy_id, snapshot, kind=DELTA if as_delta else SNAPSHOT)
    return RunOutputs(snapshot, audit, quarantine, progress)


def run_migration(
    store: SnapshotStore,
    job: str,
    mapping: DataFrame,
    attributes: DataFrame,
    spec: MigrationSpec,
    names: dict[int, str],
) -> str:
    """One uninterrupted run; a second call with a recorded run is a no-op.

    Returns the path of the resulting target snapshot.
    """
    if 0 in store.ledger.done(job):
        return store.current_path(job)
    return run_batch(store, job, 0, mapping, attributes, spec, names).snapshot


PLAN_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType(), False), T.StructField("upper", T.LongType(), True)]
)


def plan_ranges(spark: SparkSession, store: SnapshotStore, job: str, mapping: DataFrame, n_batches: int) -> list:
    """Ascending legacy_id ranges as (batch, lower, upper), upper exclusive.

    Cut points are approximate quantiles of the crosswalk's legacy ids; the
    plan is stored with the job so a restart reuses the same ranges.
    """
    path = f"{store.root}/plans/{job}"
    if not path_exists(spark, path):
        cuts = mapping.approxQuantile("legacy_id", [i / n_batches for i in range(1, n_batches)], 0.001)
        uppers = sorted({int(c) + 1 for c in cuts if c is not None})
        rows = [(i, u) for i, u in enumerate(uppers)] + [(len(uppers), None)]
        spark.createDataFrame(rows, PLAN_SCHEMA).coalesce(1).write.parquet(path)
    # One row per batch: the plan holds n_batches rows.
    existing = spark.read.schema(PLAN_SCHEMA).parquet(path).collect()
    uppers = sorted(existing, key=lambda r: r.batch)
    out, lower = [], None
    for r in uppers:
        out.append((r.batch, lower, r.upper))
        lower = r.upper
    return out


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


#: Files that a task keeps open at once while it deals rows to folders.
OPEN_FILES = 16


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes keep a file open for each folder instead of sorting all rows of
    a task first.  A task with more folders than ``OPEN_FILES`` sorts those left."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def attributes_by_batch(store: SnapshotStore, job: str, attributes: DataFrame, plan: list) -> DataFrame:
    """The attribute rows stored once in a folder for each batch, with their ``batch``.

    A batch then reads its own folder instead of the whole source, and a resumed run
    works on the same rows.
    """
    name = f"{job}-attributes"
    stored = store.ledger.last(name)
    if stored is None:
        past = [(F.col("legacy_id") >= upper).cast("int") for _, _, upper in plan if upper is not None]
        path = store.side_path("attributes", job, 0)
        with unsorted_folders(store.spark):
            attributes.withColumn("batch", sum(past, F.lit(0))).write.partitionBy("batch").parquet(path)
        store.ledger.record(name, 0, None, path)
        stored = store.ledger.last(name)
    return store.spark.read.schema(f"{_ddl(attributes)}, batch int").parquet(stored.snapshot_path)


def _in_range(df: DataFrame, lower, upper) -> DataFrame:
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col("legacy_id") >= F.lit(lower).cast("bigint"))
    if upper is not None:
        cond = cond & (F.col("legacy_id") < F.lit(upper).cast("bigint"))
    return df.where(cond)


def run_resumable(
    spark: SparkSession,
    store: SnapshotStore,
    job: str,
    mapping: DataFrame,
    attributes: DataFrame,
    spec: MigrationSpec,
    names: dict[int, str],
    n_batches: int = 4,
    stop_after: int | None = None,
    before_record: Callable[[int], None] | None = None,
) -> str:
    """Run the migration in ascending legacy_id ranges, resuming after the last
    recorded batch.  Batches apply in range order, so each later batch's
    writes rank after every earlier one's and the final target equals one
    uninterrupted run.  Each batch writes only the profile rows it touches,
    as a delta; when the last batch is recorded the deltas are compacted into
    one full snapshot, so the whole target is rewritten once per run.
    ``stop_after`` ends the call after that many new batches;
    ``before_record`` runs between a batch's data and its ledger row.
    Returns the current snapshot path (after compaction when finished).
    """
    done = store.ledger.done(job)
    ran = 0
    plan = plan_ranges(spark, store, job, mapping, n_batches)
    by_batch = None
    for batch, lower, upper in plan:
        if batch in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        if by_batch is None:
            by_batch = attributes_by_batch(store, job, attributes, plan)
        hook = (lambda b=batch: before_record(b)) if before_record else None
        run_batch(
            store,
            job,
            batch,
            _in_range(mapping, lower, upper),
            by_batch.where(F.col("batch") == batch).drop("batch"),
            spec,
            names,
            last_legacy_id=None if upper is None else upper - 1,
            before_record=hook,
            as_delta=True,
        )
        ran += 1
    if {b for b, _, _ in plan} <= store.ledger.done(job):
        return store.compact(job)
    return store.current_path(job)
