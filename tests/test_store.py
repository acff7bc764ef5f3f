"""The keyed table, its clustered layout and the ledger."""

from __future__ import annotations

from pyspark.sql import functions as F

from tables import PROFILES
from widekey.operators.ordering import clustered_order
from widekey.sources.store import Ledger, ensure_table
from widekey.spec import TARGET_SCHEMA


def test_ensure_table_is_repeatable(spark, scratch):
    assert ensure_table(spark, "profiles_ns", "work", f"{scratch}/table")
    assert ensure_table(spark, "profiles_ns", "work", f"{scratch}/table")
    cols = [f.name for f in spark.table("profiles_ns.work").schema.fields]
    assert cols == TARGET_SCHEMA.fieldNames()


def test_clustered_layout_and_rank(spark, scratch):
    rows = PROFILES + [("u-a", "b", None, None, None, None, None, None, "c", "d")]
    ranked = clustered_order(spark.createDataFrame(rows, TARGET_SCHEMA))
    got = {(r.userid, r.username): r.username_rank for r in ranked.collect()}
    # Code point order: 'b' > 'alice' > 'Alice'.
    assert got[("u-a", "b")] == 1 and got[("u-a", "alice")] == 2 and got[("u-a", "Alice")] == 3
    ranked.write.parquet(f"{scratch}/clustered")
    stored = spark.read.parquet(f"{scratch}/clustered").withColumn("file", F.input_file_name())
    for f in {r.file for r in stored.select("file").distinct().collect()}:
        part = [(r.userid, r.username) for r in spark.read.parquet(f).collect()]
        assert part == sorted(part, key=lambda k: (k[0], [-ord(c) for c in k[1]] + [1]))


def test_ledger_records_in_order(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    assert ledger.last("j") is None
    ledger.record("j", 1, 20, "p1")
    ledger.record("j", 0, 10, "p0")
    ledger.record("k", 0, None, None)
    assert ledger.done("j") == {0, 1}
    assert ledger.last("j").snapshot_path == "p1"
