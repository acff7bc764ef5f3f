"""Hand-built cases for the migration rules: ordering, nulls, unknown fields,
unmatched keys, several usernames and the validation policy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tables import ATTRIBUTES, MAPPING, OVERWRITTEN, PATCHED, PROFILES, keyed, write_inputs
from widekey.jobs import reports, runs
from widekey.jobs.inputs import load_inputs
from widekey.operators.conform import MissingColumns, conform_schema
from widekey.operators.crosswalk import MappingInvalid, assert_mapping_valid
from widekey.plans.migrate import UnroutableFields
from widekey.sources.store import NullKey, keyed_upsert
from widekey.spec import TARGET_SCHEMA


@pytest.fixture
def inputs(spark, scratch):
    return write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)


def test_patch_sets_supplied_and_keeps_the_rest(spark, inputs):
    assert keyed(runs.patch_migration(spark, inputs)) == PATCHED


def test_overwrite_keeps_only_the_last_write(spark, inputs):
    assert keyed(runs.overwrite_migration(spark, inputs)) == OVERWRITTEN


def test_patch_without_writing_equals_the_written_run(spark, inputs):
    assert keyed(reports.patched_target(spark, inputs)) == PATCHED
    assert keyed(reports.overwritten_target(spark, inputs)) == OVERWRITTEN


def test_strict_refuses_before_writing(spark, inputs):
    with pytest.raises(UnroutableFields, match=r"field_id=\S+ seq=\d+"):
        runs.strict_migration(spark, inputs)
    assert runs.strict_migration_result(spark, inputs).count() == 0


def test_strict_equals_overwrite_when_all_rows_route(spark, scratch):
    clean = [r for r in ATTRIBUTES if r[1] in (2, 7, 9, 11, 5015, 5019)]
    folder = write_inputs(spark, f"{scratch}/clean", MAPPING, clean, PROFILES)
    assert keyed(runs.strict_migration_result(spark, folder)) == OVERWRITTEN


def test_strict_ignores_unroutable_rows_of_unpaired_accounts(spark, scratch):
    # Account 4 has no pair, so its unknown field does not count.
    rows = [r for r in ATTRIBUTES if r[1] in (2, 7, 9, 11, 5015, 5019)] + [(4, 9999, "n", 50, ATTRIBUTES[0][4])]
    folder = write_inputs(spark, f"{scratch}/unpaired", MAPPING, rows, PROFILES)
    assert runs.strict_migration_result(spark, folder).count() == len(PROFILES)


def test_dictionary_routing_feeds_address_from_field_3(spark, inputs):
    got = keyed(runs.dictionary_patch_migration(spark, inputs))
    assert got[("u-a", "alice")][5] == "dict-addr"
    assert got[("u-b", "bob")] == PATCHED[("u-b", "bob")]


def test_quarantine_and_progress(spark, inputs):
    q = {(r.legacy_id, r.seq, r.field_id, r.attr_name) for r in reports.unroutable_rows(spark, inputs).collect()}
    assert q == {(1, 13, 3, "address"), (1, 30, 5018, "counter"), (2, 6, None, None)}
    p = reports.progress_counts(spark, inputs).collect()[0].asDict()
    # pairs: 1->2 profiles, 2 twice->1 each, 6->2 profiles, 5->1 profile
    assert p["mapping_rows"] == 7 and p["pairs"] == 7 and p["unmatched_rows"] == 2
    # writes: legacy 1 has 4 routed rows x 2 profiles, legacy 6 has 2 x 2,
    # legacy 2 has 4 (one repeated) x 2 mapping rows
    assert p["writes"] == 4 * 2 + 2 * 2 + 4 * 2
    assert p["touched_profiles"] == 3 and p["unrouted_rows"] == 3


def test_match_status_reasons(spark, inputs):
    got = {(r.legacy_id, r.status, r.profile_count) for r in reports.mapping_match_status(spark, inputs).collect()}
    assert got == {(1, "matched", 2), (2, "matched", 1), (3, "null_new_id", 0), (4, "no_profile", 0),
                   (5, "matched", 1), (6, "matched", 2)}


def test_untouched_profiles_reasons(spark, inputs):
    got = {(r.userid, r.username, r.reason) for r in reports.untouched(spark, inputs).collect()}
    assert got == {("u-c", "carl", "no_attributes"), ("u-z", "zed", "no_mapping")}


def test_audit_message_prints_null(spark, inputs):
    rows = runs.audit_table(spark, inputs).where(F.col("seq") == 15).collect()
    assert {r.message for r in rows} == {"==fieldid:7 and value:null=="}
    assert len(rows) == 2


def test_last_write_wins_counts_repeats(spark, inputs):
    got = {(r.userid, r.username): (r.legacy_id, r.seq, r.value, r.writes) for r in reports.last_writes(spark, inputs).collect()}
    assert got[("u-b", "bob")] == (2, 4, "", 8)
    assert got[("u-a", "alice")] == (6, 5, "Spark", 6)


def test_target_scan_rejects_null_keys_and_missing_columns(spark, scratch):
    bad = [("u-x", None, None, None, None, None, None, None, "a", "b")]
    folder = write_inputs(spark, f"{scratch}/nullkey", MAPPING, ATTRIBUTES, bad)
    with pytest.raises(Exception, match="null key part"):
        reports.target_rows(spark, folder).collect()
    frame = load_inputs(spark, f"{scratch}/nullkey").profiles.drop("address")
    with pytest.raises(MissingColumns):
        conform_schema(frame)
    narrow = spark.createDataFrame(PROFILES, TARGET_SCHEMA).drop("address")
    narrow.write.parquet(f"{scratch}/narrow/work_profiles.parquet")
    with pytest.raises(ValueError, match="missing columns"):
        from widekey.sources.tables import read_target

        read_target(spark, f"{scratch}/narrow/work_profiles.parquet")


def test_keyed_upsert_replaces_whole_rows_and_rejects_null_keys(spark):
    target = spark.createDataFrame(PROFILES, TARGET_SCHEMA)
    rows = spark.createDataFrame(
        [("u-a", "alice", None, None, None, None, None, "new", "c", "d"),
         ("u-n", "nina", "D", None, None, None, None, None, "c", "d")],
        TARGET_SCHEMA,
    )
    got = keyed(keyed_upsert(target, rows))
    assert got[("u-a", "alice")] == (None, None, None, None, None, "new", "c", "d")
    assert got[("u-n", "nina")][0] == "D"
    assert got[("u-a", "Alice")] == tuple(PROFILES[1][2:])
    assert len(got) == len(PROFILES) + 1
    nulls = spark.createDataFrame([("u-q", None, None, None, None, None, None, None, "c", "d")], TARGET_SCHEMA)
    with pytest.raises(NullKey):
        keyed_upsert(target, nulls)


def test_mapping_validation_fail_fast(spark, inputs):
    issues = {(r.legacy_id, r.issue, r.copies) for r in reports.crosswalk_issues(spark, inputs).collect()}
    assert (2, "repeated_row", 2) in issues and (3, "null_new_id", 1) in issues
    assert (4, "noncanonical_new_id", 1) in issues and (5, "null_username", 1) in issues
    with pytest.raises(MappingInvalid):
        assert_mapping_valid(load_inputs(spark, inputs).mapping)


def test_clusters_link_accounts_through_shared_ids(spark, inputs):
    got = {r.legacy_id: (r.cluster_id, r.cluster_legacy_ids, r.cluster_new_ids)
           for r in reports.legacy_account_clusters(spark, inputs).collect()}
    assert got[6] == (1, 2, 1) and got[1] == (1, 2, 1)
    assert got[3] == (3, 1, 0)


def test_strict_mapping_stops_before_writing(spark, scratch, inputs):
    from widekey.plans.job import run_migration
    from widekey.sources.store import SnapshotStore
    from widekey.spec import MigrationSpec

    i = load_inputs(spark, inputs)
    store = SnapshotStore(spark, f"{scratch}/store", i.paths.profiles)
    spec = MigrationSpec(routing=i.routing, strict_mapping=True)
    with pytest.raises(MappingInvalid):
        run_migration(store, "m", i.mapping, i.attributes, spec, i.names)
    assert store.ledger.done("m") == set()
