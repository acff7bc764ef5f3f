"""The history of every attribute: which values it held, and when each was current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("legacy_id", "field_id")

#: Rows of one account and field that a task orders at once.
MOST_ROWS = 1 << 20


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _versions(rows: DataFrame, *keys: str) -> DataFrame:
    """Runs of rows with equal values, in the order of ``seq``, within each key.

    Copies share a ``seq`` and are counted once.  A run's ``to_seq`` is the start of the
    next run of the same key.
    """
    order = Window.partitionBy(*keys).orderBy("seq")
    before = F.lag(F.struct("seq", "value")).over(order)
    marked = rows.withColumn("_before", before).where(~_same(F.col("_before.seq"), F.col("seq")))
    starts = F.col("_before").isNull() | ~_same(F.col("_before.value"), F.col("value"))
    placed = marked.withColumns(
        {"_starts": starts, "_place": F.row_number().over(order), "_rows": F.count(F.lit(1)).over(Window.partitionBy(*keys))}
    )
    until = F.coalesce(F.lead("_place").over(order), F.col("_rows") + 1)
    return placed.where("_starts").select(
        *keys,
        "value",
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(order).alias("to_seq"),
        "loaded_at",
        (until - F.col("_place")).cast("bigint").alias("writes"),
    )


def _join_ranges(versions: DataFrame) -> DataFrame:
    """Versions found in ranges of ``seq``, joined where a value lasts across a border.

    What happens at the borders is worked out on one row for each range.
    """
    edge = F.struct("value", "from_seq", "to_seq", "writes")
    ranges = versions.groupBy(*KEYS, "range").agg(
        F.min_by(edge, "from_seq").alias("first"), F.max_by(edge, "from_seq").alias("last")
    )
    order = Window.partitionBy(*KEYS).orderBy("range")
    before = F.lag("last").over(order)
    ranges = ranges.withColumn("goes_on", before.isNotNull() & _same(before["value"], F.col("first.value")))
    carried = F.when(F.col("goes_on"), F.col("first.writes")).otherwise(0)
    ranges = ranges.withColumns(
        {
            # Writes up to here that belong to a version of an earlier range.
            "carried": F.sum(carried).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "all_carried": F.sum(carried).over(Window.partitionBy(*KEYS)),
            "starts": F.when(F.col("goes_on"), F.col("first.to_seq")).otherwise(F.col("first.from_seq")),
        }
    )
    later = Window.partitionBy(*KEYS).orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.col("starts").isNotNull(), F.struct("starts", "carried")), ignorenulls=True).over(later)
    ranges = ranges.withColumn("following", following).select(
        *KEYS,
        "range",
        F.when(F.col("goes_on"), F.col("first.from_seq")).alias("_absorbed"),
        F.col("following.starts").alias("_next"),
        (F.coalesce("following.carried", "all_carried") - F.col("carried")).alias("_more"),
    )
    last = F.col("to_seq").isNull()
    return (
        versions.join(ranges, [*KEYS, "range"])
        .where(~_same(F.col("from_seq"), F.col("_absorbed")))
        .select(
            *KEYS,
            "value",
            "from_seq",
            F.coalesce("to_seq", "_next").alias("to_seq"),
            "loaded_at",
            (F.col("writes") + F.when(last, F.col("_more")).otherwise(0)).alias("writes"),
        )
    )


def attribute_history(attributes: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Every value that each field of a legacy account has held, in the order of ``seq``.

    A version is a longest run of equal values: a value that returns later starts a new
    one.  ``from_seq`` and ``loaded_at`` are those of its first row, ``to_seq`` is the next
    version's start (null for the current one) and ``writes`` its number of rows.  Rows
    without a field id are left out.

    Fields of one account with more than ``most_rows`` rows are cut into ranges of
    ``seq`` of that length, and runs are joined across the borders, so that no task
    orders all rows of a hot account.
    """
    rows = attributes.where(F.col("field_id").isNotNull()).select(*KEYS, "value", "seq", "loaded_at")
    # At most one key for each ``most_rows`` attribute rows, so small beside the table.
    hot = F.broadcast(rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_rows).select(*KEYS))
    usual = _versions(rows.join(hot, list(KEYS), "left_anti"), *KEYS)
    ranged = rows.join(hot, list(KEYS), "left_semi").withColumn("range", F.floor(F.col("seq") / F.lit(most_rows)))
    return usual.unionByName(_join_ranges(_versions(ranged, *KEYS, "range")))
