"""Properties: the migration equals a sequential write-by-write model, a
second run changes nothing, and input order and partitioning do not matter."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from widekey.plans.migrate import migrate
from widekey.spec import ATTRIBUTE_COLUMNS, ATTRIBUTE_SCHEMA, LIVE_ROUTING, MAPPING_SCHEMA, TARGET_SCHEMA, MigrationSpec

FIELDS = [2, 7, 9, 11, 5015, 5019, 3, 5018, None]
VALUES = [None, "", "v1", "v2", " v3", "V1"]
NEW_IDS = ["a", "b", "c", "A", None]
STAMP = dt.datetime(2015, 3, 1)

mapping_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(NEW_IDS), st.sampled_from(["x", None])), max_size=6
)
attribute_rows = st.lists(
    st.tuples(st.integers(1, 5), st.sampled_from(FIELDS), st.sampled_from(VALUES)), max_size=12
)
profile_keys = st.sets(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", "Y"])), max_size=6)


def model(profiles, mapping, attributes, mode):
    """Replay every write in (legacy_id, seq) order onto a copy of the target."""
    state = {(p[0], p[1]): list(p[2:8]) for p in profiles}
    writes = []
    for legacy_id, new_id, _ in mapping:
        for key in state:
            if new_id is not None and key[0] == new_id:
                for a in attributes:
                    if a[0] == legacy_id and a[1] in LIVE_ROUTING:
                        writes.append(((legacy_id, a[3]), key, LIVE_ROUTING[a[1]], a[2]))
    for _, key, column, value in sorted(writes, key=lambda w: w[0]):
        i = ATTRIBUTE_COLUMNS.index(column)
        if mode == "overwrite":
            state[key] = [None] * 6
        state[key][i] = value
    return {k: tuple(v) for k, v in state.items()}


def build(spark, profiles, mapping, attributes, partitions=None):
    p = spark.createDataFrame(profiles, TARGET_SCHEMA)
    m = spark.createDataFrame(mapping, MAPPING_SCHEMA)
    a = spark.createDataFrame(attributes, ATTRIBUTE_SCHEMA)
    if partitions:
        p, m, a = p.repartition(partitions), m.repartition(partitions), a.repartition(partitions)
    return p, m, a


def result(df):
    return {(r.userid, r.username): tuple(r[c] for c in ATTRIBUTE_COLUMNS) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=profile_keys, mapping=mapping_rows, raw=attribute_rows, repeat=st.booleans())
def test_matches_sequential_model(spark, keys, mapping, raw, repeat):
    profiles = [(u, n, "s", None, "s", None, "s", None, "c", "l") for u, n in sorted(keys)]
    # Each source row gets its own seq; a repeated row is an exact copy.
    attributes = [(lid, fid, val, seq, STAMP) for seq, (lid, fid, val) in enumerate(raw)]
    if repeat and attributes:
        attributes = attributes + attributes[:2]
    for mode in ("patch", "overwrite"):
        spec = MigrationSpec(routing=dict(LIVE_ROUTING), mode=mode, on_unrouted="skip")
        expected = model(profiles, mapping, attributes, mode)
        got = result(migrate(*build(spark, profiles, mapping, attributes), spec))
        assert got == expected
        shuffled = result(migrate(*build(spark, profiles[::-1], mapping[::-1], attributes[::-1], 3), spec))
        assert shuffled == expected


def test_second_run_changes_nothing(spark):
    profiles = [("a", "x", "s", None, None, None, None, None, "c", "l")]
    mapping = [(1, "a", "x")]
    attributes = [(1, 2, "d", 1, STAMP), (1, 9, None, 2, STAMP)]
    for mode in ("patch", "overwrite"):
        spec = MigrationSpec(routing=dict(LIVE_ROUTING), mode=mode, on_unrouted="skip")
        p, m, a = build(spark, profiles, mapping, attributes)
        once = migrate(p, m, a, spec)
        twice = migrate(spark.createDataFrame(once.collect(), TARGET_SCHEMA), m, a, spec)
        assert result(once) == result(twice)
