"""Migration jobs that write: each reads the inputs from a folder, writes its
tables under a fresh folder in the session's shared work area and returns
the table it produced, read back from storage.

Every function takes (spark, folder) where ``folder`` holds the four input
tables (see ``InputPaths``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widekey.jobs.inputs import Inputs, load_inputs
from widekey.operators.accounts import missing_profiles, profile_documents
from widekey.operators.crosswalk import pairs
from widekey.operators.ordering import clustered_order
from widekey.operators.writes import write_audit
from widekey.plans.job import run_migration, run_resumable
from widekey.plans.migrate import UnroutableFields, migrate, migration_frame, patch_delta
from widekey.session import new_work_folder
from widekey.sources.store import SnapshotStore, ensure_table, keyed_upsert
from widekey.sources.tables import key_guard
from widekey.spec import ATTRIBUTE_COLUMNS, CARRIED_COLUMNS, TARGET_COLUMNS, TARGET_SCHEMA, MigrationSpec

log = logging.getLogger(__name__)

# Batches a resumable run is cut into.
RESUMABLE_BATCHES = 4


def _store(spark: SparkSession, inputs: Inputs, purpose: str) -> SnapshotStore:
    return SnapshotStore(spark, new_work_folder(spark, purpose), inputs.paths.profiles)


def _snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(path)


def patch_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every matched legacy account's routed attributes, keeping stored
    values for attributes not supplied.  Writes the quarantine of unroutable
    rows, the new target snapshot, the audit table and the progress counts,
    then records the run; returns the new target."""
    inputs = load_inputs(spark, folder)
    spec = MigrationSpec(routing=inputs.routing, mode="patch", on_unrouted="quarantine")
    store = _store(spark, inputs, "migrate_patch")
    path = run_migration(store, "migrate_patch", inputs.mapping, inputs.attributes, spec, inputs.names)
    return _snapshot(spark, path)


def overwrite_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole-row saves of the original job: a touched profile keeps
    only its last attribute.  Unroutable rows are skipped."""
    inputs = load_inputs(spark, folder)
    spec = MigrationSpec(routing=inputs.routing, mode="overwrite", on_unrouted="skip")
    store = _store(spark, inputs, "migrate_overwrite")
    path = run_migration(store, "migrate_overwrite", inputs.mapping, inputs.attributes, spec, inputs.names)
    return _snapshot(spark, path)


def strict_migration(spark: SparkSession, folder: str) -> str:
    """The overwrite migration under the strict policy: validation runs as its
    own action before anything is written, and any unroutable row of a paired
    legacy id raises ``UnroutableFields``.  Returns the new snapshot path."""
    inputs = load_inputs(spark, folder)
    spec = MigrationSpec(routing=inputs.routing, mode="overwrite", on_unrouted="error")
    store = _store(spark, inputs, "migrate_strict")
    return run_migration(store, "migrate_strict", inputs.mapping, inputs.attributes, spec, inputs.names)


def strict_migration_result(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the strict migration leaves as its new target: the overwrite
    result when nothing offends, and no rows when the run is refused (the
    stored target is then untouched and the refusal is logged)."""
    try:
        return _snapshot(spark, strict_migration(spark, folder))
    except UnroutableFields as refusal:
        log.warning("strict migration refused: %s", refusal)
        return spark.createDataFrame([], TARGET_SCHEMA)


def dictionary_patch_migration(spark: SparkSession, folder: str) -> DataFrame:
    """The patch migration routed by dictionary names: a field feeds the
    attribute column bearing its catalog name (so field 3, named address,
    feeds address and field 11, homeaddress, feeds nothing)."""
    inputs = load_inputs(spark, folder)
    named = inputs.fields.where(F.col("attr_name").isin(list(ATTRIBUTE_COLUMNS)))
    routing = dict(named.select("field_id", "attr_name").collect())
    spec = MigrationSpec(routing=routing, mode="patch", on_unrouted="skip")
    return migrate(inputs.profiles, inputs.mapping, inputs.attributes, spec)


def _resumable(
    spark: SparkSession, folder: str, mode: str, job: str, location: str | None, n_batches: int
) -> DataFrame:
    inputs = load_inputs(spark, folder)
    on_unrouted = "quarantine" if mode == "patch" else "skip"
    spec = MigrationSpec(routing=inputs.routing, mode=mode, on_unrouted=on_unrouted)
    store = SnapshotStore(spark, location or new_work_folder(spark, job), inputs.paths.profiles)
    path = run_resumable(spark, store, job, inputs.mapping, inputs.attributes, spec, inputs.names, n_batches=n_batches)
    return _snapshot(spark, path)


def resumable_patch_migration(
    spark: SparkSession, folder: str, location: str | None = None, n_batches: int = RESUMABLE_BATCHES
) -> DataFrame:
    """The patch migration in ascending legacy-id range batches with a ledger.

    Called again with the same store ``location``, a stopped run resumes after its
    last recorded batch and a finished one does nothing.  Without a location each
    call is a run of its own.
    """
    return _resumable(spark, folder, "patch", "resumable_migration", location, n_batches)


def resumable_overwrite_migration(
    spark: SparkSession, folder: str, location: str | None = None, n_batches: int = RESUMABLE_BATCHES
) -> DataFrame:
    """The overwrite migration in legacy-id range batches, resumed as the patch one."""
    return _resumable(spark, folder, "overwrite", "resumable_overwrite", location, n_batches)


def upsert_crosswalk_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one blank profile per crosswalk account into the target: key
    (new_id, username), attributes null, both stamps 'upserted'.  Existing
    keys are replaced whole; the merged target is written as a new snapshot."""
    inputs = load_inputs(spark, folder)
    m = inputs.mapping.where(F.col("new_id").isNotNull() & F.col("username").isNotNull())
    blank = F.lit(None).cast("string")
    incoming = m.select(
        F.col("new_id").alias("userid"),
        "username",
        *[blank.alias(c) for c in ATTRIBUTE_COLUMNS],
        *[F.lit("upserted").alias(c) for c in CARRIED_COLUMNS],
    )
    store = _store(spark, inputs, "keyed_upsert")
    merged = keyed_upsert(inputs.profiles.select(*TARGET_COLUMNS), incoming)
    path = store.write_snapshot(merged, "keyed_upsert", 0)
    store.ledger.record("keyed_upsert", 0, None, path)
    return _snapshot(spark, path)


def audit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit table (one row per attribute write, with the printed
    message) and return it."""
    inputs = load_inputs(spark, folder)
    path = new_work_folder(spark, "write_audit")
    write_audit(pairs(inputs.mapping, inputs.profiles), inputs.attributes, inputs.routing).write.parquet(path)
    return spark.read.parquet(path)


def clustered_target(spark: SparkSession, folder: str) -> DataFrame:
    """Store the target clustered by userid with usernames descending, with
    each row's username_rank, and return the stored table."""
    inputs = load_inputs(spark, folder)
    path = new_work_folder(spark, "clustered_target_order")
    clustered_order(inputs.profiles).write.parquet(path)
    return spark.read.parquet(path)


def patch_delta_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Compute only the rows the patch changes and upsert them into a new
    target snapshot by key; returns the delta rows."""
    inputs = load_inputs(spark, folder)
    frame = migration_frame(inputs.profiles, inputs.mapping, inputs.attributes, inputs.routing)
    store = _store(spark, inputs, "patch_delta")
    delta_path = store.side_path("delta", "patch_delta", 0)
    patch_delta(frame).write.parquet(delta_path)
    delta = _snapshot(spark, delta_path)
    path = store.write_snapshot(keyed_upsert(store.current("patch_delta"), delta), "patch_delta", 0)
    store.ledger.record("patch_delta", 0, None, path)
    return delta


def load_missing_profiles(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add a profile with attributes for every new account in the crosswalk that has
    none, and return the profiles added.

    ``target`` names the table to fill (namespace.table, with a catalog before it for a
    connector's store).  It is created if absent.  Profiles it holds stay as they are, so
    a second run adds nothing.  Without a name, a new table takes the profiles of the
    folder first.
    """
    inputs = load_inputs(spark, folder)
    work = new_work_folder(spark, "load_missing_profiles")
    if target is None:
        target = f"default.work_profiles_{uuid.uuid4().hex[:12]}"
        ensure_table(spark, *target.split("."), location=f"{work}/target")
        inputs.profiles.select(*TARGET_COLUMNS).write.insertInto(target)
    else:
        ensure_table(spark, *target.rsplit(".", 1))
    profiles = key_guard(spark.table(target))
    missing_profiles(profiles, inputs.mapping, inputs.attributes, inputs.routing).write.parquet(f"{work}/added")
    added = _snapshot(spark, f"{work}/added")
    # One task writes all profiles of a userid.  If the write stops half way, a userid has
    # all of them or none, and the next run adds the rest.
    added.repartition("userid").write.insertInto(target)
    return added


def export_profile_documents(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write each new account in the crosswalk as one document with all its dictionary
    attributes, to ``location`` or a fresh folder, and return the stored documents."""
    i = load_inputs(spark, folder)
    path = location or new_work_folder(spark, "profile_documents")
    profile_documents(i.mapping, i.attributes, i.profiles, i.names).write.parquet(path)
    return spark.read.parquet(path)
