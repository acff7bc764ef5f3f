"""New accounts: loading, recovery, documents and merge conflicts on rows worked out by hand."""

from __future__ import annotations

import random
from itertools import groupby

from tables import ATTRIBUTES, MAPPING, PATCHED, PROFILES, at, keyed, write_inputs
from widekey.jobs import reports, runs
from widekey.jobs.inputs import InputPaths
from widekey.operators.history import attribute_history
from widekey.sources.tables import FileTable
from widekey.spec import ATTRIBUTE_SCHEMA

# Ids in canonical form; letters tell them apart.
A, B, C, D = (f"{x * 8}-0000-4000-8000-000000000000" for x in "abcd")


def test_missing_profiles_are_loaded_once(spark, scratch):
    mapping = [
        (1, A, "ann"), (1, A, "ann"), (2, A, "Ann"), (3, A, None),  # three accounts and two usernames
        (4, B, "bob"),  # has a profile
        (5, C, "cleo"),  # no attributes
        (6, D.upper(), "dan"), (7, None, "dan"), (8, D + " ", "dan"), (9, D, None),  # not usable
    ]
    attributes = [
        (1, 2, "Sales", 90, at(0)), (2, 2, "Ops", 10, at(0)), (2, 7, "2001", 12, at(0)), (2, 7, "", 11, at(9)),
        (3, 9, None, 5, at(0)), (1, 9, "SQL", 91, at(0)), (1, 3, "unrouted", 92, at(0)), (4, 2, "HR", 1, at(0)),
    ]
    profiles = [(B, "Robert", "Old", *[None] * 5, "2010", "2011")]
    folder = write_inputs(spark, f"{scratch}/in", mapping, attributes, profiles)
    ann = ("Ops", "2001", None, None, None, None, None, None)
    expected = {(A, "ann"): ann, (A, "Ann"): ann, (C, "cleo"): (None,) * 8}

    # Without a name: the folder's profiles count as present.
    assert keyed(runs.load_missing_profiles(spark, folder)) == expected

    # A table of the caller's, absent at first; B is missing there.
    name = "loaded_ns.profiles"
    first = keyed(runs.load_missing_profiles(spark, folder, name))
    assert first == expected | {(B, "bob"): ("HR", *[None] * 7)}
    assert keyed(spark.table(name)) == first
    assert runs.load_missing_profiles(spark, folder, name).collect() == []
    assert keyed(spark.table(name)) == first and spark.table(name).count() == 4


def test_lost_accounts_are_found_by_either_key(spark, scratch):
    mapping = [
        (1, A, "ann"),  # matched
        (2, B.upper(), "nobody"), (2, B.upper(), "nobody"),  # by id
        (3, None, " BOB\t"),  # by username, two profiles
        (4, f" {B}\n", "bob"),  # by both
        (5, "gone", "éva"),  # an accent matters
        (6, " ", "  "), (6, None, None),  # nothing to compare
        (7, A, "x"), (7, B.upper(), "x"),  # one of its ids is matched
        (8, "gone", "ann"), (8, None, "bob"),  # several rows
    ]
    profiles = [(u, n, *[None] * 8) for u, n in [(A, "Ann"), (B, "bob"), (C, "Bob "), (C, "eva"), (D, "")]]
    folder = write_inputs(spark, f"{scratch}/in", mapping, ATTRIBUTES, profiles)
    got = {tuple(r) for r in reports.recoverable_accounts(spark, folder).collect()}
    # legacy_id, userid, username, by_id, by_username, taken, candidates
    assert got == {
        (2, B, "bob", True, False, False, 1),
        (3, B, "bob", False, True, False, 2),
        (3, C, "Bob ", False, True, False, 2),
        (4, B, "bob", True, True, False, 2),
        (4, C, "Bob ", False, True, False, 2),
        (8, A, "Ann", False, True, True, 3),
        (8, B, "bob", False, True, False, 3),
        (8, C, "Bob ", False, True, False, 3),
    }


def test_documents_hold_all_dictionary_attributes(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING + [(7, "u-new", "x")], ATTRIBUTES + [(6, 1, "Dr", 2, at(0)), (6, 5006, None, 3, at(0))], PROFILES)
    documents = runs.export_profile_documents(spark, folder, f"{scratch}/out")
    got = {r.userid: (r.legacy_ids, r.usernames, r.attributes) for r in documents.collect()}
    assert got == {
        "u-a": ([1, 6], ["alice", "Alice"], {
            "department": "Ops", "hiredate": None, "homeaddress": " home ", "address": "dict-addr",
            "counter": "7", "expertise": "Spark", "title": None,
        }),
        "u-b": ([2], ["bob"], {"company": "Acme", "jobtitle": ""}),
        "U-B": ([4], [], {"department": "X"}),
        "u-c": ([5], ["carl"], {}),
        "u-new": ([7], [], {}),
    }
    assert spark.read.parquet(f"{scratch}/out").count() == 5


def test_conflicts_tell_null_empty_and_padded_values_apart(spark, scratch):
    mapping = [(i, "u-a", None) for i in (1, 2, 3, 3)] + [(4, "u-b", None), (5, "no profile", None), (6, "no profile", None)]
    values = {2: [None, "", " "], 7: ["x", "x", "x"], 9: ["x", None, None], 11: ["old", "a", "a "]}
    attributes = [(i, f, v, 10 * f + i, at(0)) for f, own in values.items() for i, v in enumerate(own, 1)]
    attributes += [(1, 11, "a ", 999, at(0)), (2, 5015, "only one", 5, at(0)), (5, 2, "p", 1, at(0)), (6, 2, "q", 2, at(0))]
    folder = write_inputs(spark, f"{scratch}/in", mapping, attributes, PROFILES)
    got = {r.column_name: (r.userid, r.winning_legacy_id, r.winning_value, [tuple(x) for x in r.lost])
           for r in reports.merge_conflicts(spark, folder).collect()}
    assert got == {
        "department": ("u-a", 3, " ", [(1, None), (2, "")]),
        "expertise": ("u-a", 3, None, [(1, "x")]),
        "address": ("u-a", 3, "a ", [(2, "a")]),
    }


def test_history_joins_runs_across_range_borders(spark):
    rng = random.Random(4)
    rows = []
    for legacy_id, spread in ((1, 1), (1, 9), (2, 3), (3, 50)):
        field, value, seq = spread, None, 0
        for _ in range(120):
            seq += rng.randint(1, spread)
            # Values last for a few rows or for many, over several ranges.
            value = rng.choice([None, "", "a", "A", "a "]) if rng.random() < rng.choice([0.02, 0.5]) else value
            rows += [(legacy_id, field, value, seq * 10 + legacy_id, at(rng.randint(0, 9)))] * rng.choice([1, 1, 2])
    rows += [(9, 9, "x", 5, at(0)), (9, None, "x", 6, at(0))]
    expected = set()
    for key, own in groupby(sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0], r[1], r[3])), lambda r: r[:2]):
        versions = [list(v) for _, v in groupby(own, lambda r: (r[2] is None, r[2]))]
        ends = [v[0][3] for v in versions[1:]] + [None]
        expected |= {(*key, v[0][2], v[0][3], end, v[0][4], len(v)) for v, end in zip(versions, ends)}
    table = spark.createDataFrame(rng.sample(rows, len(rows)), ATTRIBUTE_SCHEMA)
    for most_rows in (4, 37, 1 << 20):
        got = [tuple(r) for r in attribute_history(table, most_rows).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_jobs_read_other_formats(spark, scratch):
    folder = write_inputs(spark, f"{scratch}/in", MAPPING, ATTRIBUTES, PROFILES)
    stored = InputPaths.in_folder(folder)
    marks = {"header": "true", "nullValue": "NULL"}
    for name, kind in (("legacy_users", "json"), ("profile_fields", "orc"), ("work_profiles", "csv")):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.write.format(kind).options(**marks if kind == "csv" else {}).save(f"{scratch}/{name}")
    paths = InputPaths(
        FileTable(f"{scratch}/legacy_users", "json"),
        FileTable(f"{scratch}/profile_fields", "orc"),
        FileTable(f"{scratch}/work_profiles", "csv", marks),
        stored.catalog,
    )
    assert keyed(runs.patch_migration(spark, paths)) == PATCHED
    assert keyed(runs.resumable_patch_migration(spark, paths)) == PATCHED
