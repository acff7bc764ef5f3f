"""Resumable batches and streaming runs: a stopped and resumed run equals
one uninterrupted run, and finished work is never redone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import ATTRIBUTES, MAPPING, OVERWRITTEN, PATCHED, PROFILES, at, keyed, write_inputs
from widekey.jobs.inputs import load_inputs
from widekey.jobs.reports import progress_counts
from widekey.jobs.runs import resumable_patch_migration
from widekey.plans.job import attributes_by_batch, run_batch, run_resumable
from widekey.sources.store import SnapshotStore
from widekey.spec import ATTRIBUTE_SCHEMA, TARGET_SCHEMA, MigrationSpec
from widekey.streaming.incremental import StreamPaths, read_quarantine, run_incremental


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("mode,expected", [("patch", PATCHED), ("overwrite", OVERWRITTEN)])
def test_resumed_batches_equal_one_run(spark, scratch, mode, expected):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    spec = MigrationSpec(routing=i.routing, mode=mode, on_unrouted="skip")
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)

    def crash_on_second(batch):
        if batch == 1:
            raise Crash("stopped between data and ledger")

    # First start: one batch, then stop.
    run_resumable(spark, store, "job", i.mapping, i.attributes, spec, i.names, n_batches=3, stop_after=1)
    assert store.ledger.done("job") == {0}
    # Second start: the next batch writes its data but dies before its ledger row.
    with pytest.raises(Crash):
        run_resumable(spark, store, "job", i.mapping, i.attributes, spec, i.names, n_batches=3,
                      before_record=crash_on_second)
    assert store.ledger.done("job") == {0}
    # Third start finishes; the plan of ranges is the stored one.
    path = run_resumable(spark, store, "job", i.mapping, i.attributes, spec, i.names, n_batches=3)
    batches = store.ledger.done("job")
    assert len(batches) >= 2 and 0 in batches
    assert keyed(spark.read.schema(TARGET_SCHEMA).parquet(path)) == expected
    # A finished job is a no-op.
    again = run_resumable(spark, store, "job", i.mapping, i.attributes, spec, i.names, n_batches=3)
    assert again == path and store.ledger.done("job") == batches


def test_a_batch_reads_only_its_own_attribute_rows(spark, scratch, capsys):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)
    plan = [(0, None, 2), (1, 2, 6), (2, 6, None)]
    stored = attributes_by_batch(store, "job", i.attributes, plan)
    assert {r.legacy_id for r in stored.where("batch = 1").collect()} == {2, 3, 4}
    stored.where("batch = 1").explain()
    assert "PartitionFilters: [isnotnull(batch" in capsys.readouterr().out
    # A resumed run reads the rows as they were stored, whatever the source holds by now.
    again = attributes_by_batch(store, "job", i.attributes.where("false"), plan)
    assert again.count() == len(ATTRIBUTES)


@pytest.mark.parametrize("policy", ["quarantine", "skip"])
def test_progress_is_counted_while_writing(spark, scratch, policy):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)
    spec = MigrationSpec(routing=i.routing, on_unrouted=policy)
    out = run_batch(store, "job", 0, i.mapping, i.attributes, spec, i.names)
    assert spark.read.parquet(out.progress).collect() == progress_counts(spark, folder).collect()


def test_a_repeated_call_resumes_from_the_stored_ledger(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    spec = MigrationSpec(routing=i.routing, mode="patch", on_unrouted="quarantine")
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)
    run_resumable(spark, store, "resumable_migration", i.mapping, i.attributes, spec, i.names, n_batches=3, stop_after=1)
    # Each call below opens the store anew and reads its ledger from disk.
    first = resumable_patch_migration(spark, folder, f"{scratch}/store", n_batches=3)
    assert keyed(first) == PATCHED
    entries = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles).ledger.entries("resumable_migration")
    again = resumable_patch_migration(spark, folder, f"{scratch}/store", n_batches=3)
    assert again.inputFiles() == first.inputFiles()
    assert SnapshotStore(spark, f"{scratch}/store", i.paths.profiles).ledger.entries("resumable_migration") == entries
    assert entries[0].batch == 0 and len({e.batch for e in entries}) >= 2


def test_micro_batches_do_not_read_the_target(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    spec = MigrationSpec(routing=i.routing, on_unrouted="skip")
    paths = StreamPaths(f"{scratch}/ck", f"{scratch}/audit", f"{scratch}/quarantine")
    # A target that does not exist yet only fails the merge at the end.
    store = SnapshotStore(spark, f"{scratch}/store", f"{scratch}/later")
    run = dict(job="s", with_audit=False, with_quarantine=False)
    with pytest.raises(Exception, match="later"):
        run_incremental(spark, i.paths.attributes, i.mapping, store, spec, i.names, paths, **run)
    assert store.ledger.done("s-winners") == {0}
    i.profiles.write.parquet(f"{scratch}/later")
    path = run_incremental(spark, i.paths.attributes, i.mapping, store, spec, i.names, paths, **run)
    assert keyed(spark.read.schema(TARGET_SCHEMA).parquet(path)) == PATCHED


def test_winners_of_a_single_micro_batch_are_stored_once(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    spec = MigrationSpec(routing=i.routing, on_unrouted="skip")
    paths = StreamPaths(f"{scratch}/ck", f"{scratch}/audit", f"{scratch}/quarantine")
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)
    run_incremental(
        spark, i.paths.attributes, i.mapping, store, spec, i.names, paths, job="s", with_audit=False, with_quarantine=False
    )
    entries = store.ledger.entries("s-winners")
    assert [e.kind for e in entries] == ["delta", "snapshot"]
    assert entries[0].snapshot_path == entries[1].snapshot_path


@pytest.mark.parametrize("files", [None, 1])
@pytest.mark.parametrize("mode,expected", [("patch", PATCHED), ("overwrite", OVERWRITTEN)])
def test_stream_restart_equals_one_run(spark, scratch, mode, expected, files):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    i = load_inputs(spark, folder)
    spec = MigrationSpec(routing=i.routing, mode=mode, on_unrouted="quarantine")
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)
    paths = StreamPaths(f"{scratch}/ck", f"{scratch}/audit", f"{scratch}/quarantine")
    landing = f"{scratch}/landing"
    rows = spark.createDataFrame(ATTRIBUTES, ATTRIBUTE_SCHEMA)
    cut = F.col("loaded_at") < F.lit("2015-03-02").cast("timestamp")
    # The late row (seq 2, landed on day 5) arrives after the row it must not beat.
    rows.where(cut).write.mode("append").parquet(landing)
    run = dict(job="s", files_per_trigger=files)
    run_incremental(spark, landing, i.mapping, store, spec, i.names, paths, **run)
    first_batches = store.ledger.done("s")
    rows.where(~cut).write.mode("append").parquet(landing)
    path = run_incremental(spark, landing, i.mapping, store, spec, i.names, paths, **run)
    assert store.ledger.done("s") > first_batches
    assert keyed(spark.read.schema(TARGET_SCHEMA).parquet(path)) == expected
    # Each run wrote the target once, however many micro-batches it had.
    entries = store.ledger.entries("s")
    assert [e.kind for e in entries] == ["snapshot"] * 2
    assert not store.ledger.deltas("s-winners")
    # Nothing new: the checkpoints resume after the last file and nothing is re-applied.
    run_incremental(spark, landing, i.mapping, store, spec, i.names, paths, **run)
    assert store.ledger.entries("s") == entries
    audit = spark.read.parquet(paths.audit)
    assert audit.count() == 20
    assert sorted(r.seq for r in read_quarantine(spark, paths.quarantine).collect()) == [6, 13, 30]
    # A row that landed long before the newest one, and a repeat of an earlier row.
    late = [(1, 3, "very late", 40, at(-10)), (1, 3, "dict-addr", 13, at(0))]
    spark.createDataFrame(late, ATTRIBUTE_SCHEMA).write.mode("append").parquet(landing)
    run_incremental(spark, landing, i.mapping, store, spec, i.names, paths, **run)
    assert sorted(r.seq for r in read_quarantine(spark, paths.quarantine).collect()) == [6, 13, 30, 40]
