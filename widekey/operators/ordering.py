"""Ordered numbering without funnelling rows through one partition.

A global sort range-partitions the rows on the whole sort key, so even one
hot key is spread over partitions when its rows differ in later sort columns.
Each row's position is then its partition's offset (a prefix sum over the
per-partition counts: one small row per partition) plus its place inside the
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widekey.plans.lineage import cut_lineage

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column], name: str = "position", start: int = 0) -> DataFrame:
    """``df`` with ``name`` = start + 1-based position in ``order``.

    The sorted, tagged rows are checkpointed so that the per-partition counts
    and the rows they number come from one fixed materialisation.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum runs on a table whose size is
    # bounded by the partition count, so a single-partition window is fine.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.lit(start).cast("bigint") + F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return numbered.withColumn(name, position).drop("_rid", "_part", "_offset")


def offset_skip(mapping: DataFrame, n: int) -> DataFrame:
    """Crosswalk rows after the first ``n`` in (legacy_id, new_id, username) order."""
    order = [
        F.col("legacy_id").asc(),
        F.col("new_id").asc_nulls_first(),
        F.col("username").asc_nulls_first(),
    ]
    numbered = global_row_number(mapping.select("legacy_id", "new_id", "username"), order, "position")
    return numbered.where(F.col("position") > n).select("position", "legacy_id", "new_id", "username")


def running_index(pair_rows: DataFrame, start: int = 0) -> DataFrame:
    """Pairs numbered from ``start`` + 1 by legacy_id, username desc, userid."""
    order = [F.col("legacy_id").asc(), F.col("username").desc(), F.col("userid").asc()]
    numbered = global_row_number(pair_rows.select("legacy_id", "userid", "username"), order, "pair_index", start)
    return numbered.select("pair_index", "legacy_id", "userid", "username")


def clustered_order(profiles: DataFrame) -> DataFrame:
    """Profiles grouped by userid with usernames descending, plus username_rank.

    One range shuffle on userid gives both the rank and the stored order: written
    as they are, the files hold ranges of userids, sorted inside.
    """
    within = Window.partitionBy("userid").orderBy(F.col("username").desc())
    return profiles.repartitionByRange("userid").withColumn("username_rank", F.row_number().over(within))
