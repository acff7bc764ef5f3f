"""Jump hashing: a plain loop gives the same shards, and growth moves rows only to new ones."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from widekey.llm.sharding import assign_shards, jump_shard


@pytest.fixture(scope="module")
def moves(spark):
    """Shards of 4000 keys for several counts, by count."""
    counts = [1, 2, 3, 7, 16, 17, 18, 1000]
    keys = spark.range(4000).withColumn("key", F.when(F.col("id") > 0, F.concat(F.lit("k"), "id")))
    rows = keys.select("key", *[jump_shard(F.col("key"), n).alias(str(n)) for n in counts]).collect()
    return {n: {r.key: r[str(n)] for r in rows} for n in counts}


def test_new_shards_only_take_rows(moves):
    counts = sorted(moves)
    for before, after in zip(counts, counts[1:]):
        moved = {k: s for k, s in moves[after].items() if s != moves[before][k]}
        assert all(before <= s < after for s in moved.values())
        share = 1 - before / after
        assert abs(len(moved) / 4000 - share) < 0.04


def test_shards_have_like_sizes(moves):
    sizes = Counter(moves[16].values())
    assert sorted(sizes) == list(range(16))
    assert min(sizes.values()) > 180 and max(sizes.values()) < 320


def test_keys_that_move_often_follow_the_same_rule(spark):
    """Every move is tried here, one shard count after the other."""
    shards = 120
    grown = [jump_shard(F.col("id"), n).alias(f"s{n}") for n in range(1, shards + 1)]
    for row in spark.range(60).select(*grown).collect():
        for n in range(1, shards):
            assert row[n] in (row[n - 1], n)


def test_slots_have_no_gaps_whatever_the_keys(spark):
    rows = [(i, "a", i) for i in range(300)] + [(7, "hot", 0)] * 400 + [(None, None, None)] * 5
    table = spark.createDataFrame(rows, "id bigint, place string, Slot int").repartition(5)
    got = assign_shards(table, "id", 4)
    assert got.columns == ["id", "place", "shard", "slot"]
    got = got.collect()
    assert Counter((r.id, r.place) for r in got) == Counter(r[:2] for r in rows)
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append((r.slot, r.id if r.id is not None else -1))
    for own in by_shard.values():
        own.sort()
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [key for _, key in own] == sorted(key for _, key in own)
    assert len({r.shard for r in got if r.id == 7}) == 1


def test_odd_arguments(spark):
    assert assign_shards(spark.createDataFrame([], "id bigint"), "id", 3).collect() == []
    assert {r[0] for r in spark.range(9).select(jump_shard(F.col("id"), 1)).collect()} == {0}
    with pytest.raises(ValueError):
        jump_shard(F.col("id"), 0)
