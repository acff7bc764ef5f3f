"""Rows dealt to shards by jump consistent hashing.

A key's shard depends on the key and the number of shards only.  With one more
shard, just the rows that the new one takes change place, about one in its number.
There is no table of shard positions: a hash of the key tells at which shard counts
the key moves, and the last move before the present count names its shard.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widekey.operators.ordering import global_row_number
from widekey.plans.lineage import cut_lineage

_HALF = 1 << 31


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards`` - 1.

    Keys count by their text, so 7 and '7' share a shard.  All null keys share one.
    """
    if not 0 < shards < _HALF:
        raise ValueError(f"shards must lie between 1 and {_HALF - 1}, got {shards}")
    key = key.cast("string")

    def jump(state: Column, _: Column) -> Column:
        # The next move comes at (here + 1) / u for a random u of (0, 1].
        u = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        beyond = F.call_function("div", (state["next"] + 1) * _HALF, u)
        moved = F.struct(state["next"].alias("shard"), beyond.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def finish(state: Column) -> Column:
        if usual == shards:
            return state["shard"]
        rest = F.aggregate(F.sequence(F.lit(usual + 1), F.lit(shards)), state, jump, lambda s: s["shard"])
        return F.when(state["next"] < shards, rest).otherwise(state["shard"])

    # A key moves about ln(shards) times.  The few that move more often go on.
    usual = min(shards, 8 + 4 * ceil(log2(shards)))
    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, jump, finish).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with the ``shard`` of their ``key`` and their ``slot`` in it.

    Slots number each shard's rows from 0 without gaps, in the order of the key's
    value, nulls first; repeated keys have slots of their own.  A column named
    ``shard`` or ``slot`` is replaced.  Give narrow rows: they are stored, then sorted
    by ranges that may cut any shard and any key.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    dealt = rows.select(F.struct(*kept).alias("row"), F.col(f"`{key}`").alias("key"))
    dealt = dealt.withColumns({"shard": jump_shard(F.col("key"), shards), "copy": F.monotonically_increasing_id()})
    numbered = global_row_number(cut_lineage(dealt), [F.col("shard"), F.col("key"), F.col("copy")], "place")
    # One row for each shard.
    before = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(before), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
