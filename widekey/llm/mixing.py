"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws the key -ln(u) / weight, where u is a uniform number made
from its id (Efraimidis and Spirakis).  In ascending key order a source's
documents form a weighted random permutation: heavier ones tend to come first.
A source whose target is e whole epochs and a rest contributes every document
e times, then the documents at the front of the permutation up to the rest.

The running sum that finds the end of the rest never sorts a whole source.
Keys are summed by bucket first, and only the bucket in which the rest ends is
ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widekey.plans.lineage import cut_lineage

#: Relative weights of the sources in code point order, repeated from the start.
CYCLE = (5.0, 2.0, 1.0)

#: No source is taken more often than this.
MAX_EPOCHS = 3.0

#: Key buckets for each source.
BUCKETS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, cycle=CYCLE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of source sizes.

    The targets share the sum of all sizes by weight, none above ``max_epochs``
    times its source's size; what is cut off is shared again among the others.
    That is one common level L with target = min(max_epochs * size, weight * L).
    Sorted by the level at which each source fills up, L follows from running
    sums, so the sources stay in Spark however many there are.  One row per
    source goes through these windows, never a document.
    """
    numbered = sizes.withColumn("_n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    limits = numbered.withColumn("_w", F.element_at(weights, (F.col("_n") % len(cycle) + 1).cast("int"))).withColumn(
        "_cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    by_level = Window.orderBy(F.col("_cap") / F.col("_w"), "_n")
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = limits.withColumns(
        {
            "_total": F.sum("source_size").over(everything),
            "_full": F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
            "_open": F.sum("_w").over(by_level.rowsBetween(0, Window.unboundedFollowing)),
        }
    ).withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open"))
    # The level holds from the first source that does not fill up at it.
    fits = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_w"), "_n", "_level"))
    level = F.min(fits).over(everything)["_level"]
    return rest.select(
        "source", "source_size", F.least(F.col("_cap"), F.coalesce(level * F.col("_w"), F.col("_cap"))).alias("target")
    )


def mix_sources(
    rows: DataFrame, seed: int = 0, cycle=CYCLE, max_epochs: float = MAX_EPOCHS, buckets: int = BUCKETS
) -> DataFrame:
    """How often the mix takes each document.

    ``rows`` has ``doc_id``, ``source``, ``size`` (words) and ``weight``
    (quality; null or not positive counts as 1).  Adds ``source_size``,
    ``target`` and ``copies``.  The document in which the rest ends is taken if
    at least half of it lies before the end.

    A null source is a source of its own and comes last.  Repeated rows have
    equal keys and are ordered by size; they stand or fall together within half
    a document of the target.  Empty documents are taken once per whole epoch.
    An empty table gives no rows.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    # 52 bits of the hash make u lie strictly between 0 and 1.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    key = -F.log(u) / weight
    keyed = cut_lineage(
        rows.withColumn("_key", key).withColumn("_bucket", F.floor(F.col("_key") / (F.col("_key") + 1) * buckets))
    )
    by_bucket = keyed.groupBy("source", "_bucket").agg(F.sum("size").alias("_in"))
    targets = source_targets(by_bucket.groupBy("source").agg(F.sum("_in").alias("source_size")), cycle, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1)
    targets = targets.withColumn("_epochs", epochs).withColumn(
        "_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_epochs") * F.col("source_size"))
    )
    # One row per source and bucket from here on.
    upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = by_bucket.withColumn("_before", F.coalesce(F.sum("_in").over(upto), F.lit(0))).alias("b").join(
        targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))
    ).select("b.source", "_bucket", "_in", "_before", "source_size", "target", "_epochs", "_rest")
    plan = cut_lineage(plan)
    joined = keyed.alias("k").join(
        plan.alias("p"), F.col("k.source").eqNullSafe(F.col("p.source")) & (F.col("k._bucket") == F.col("p._bucket"))
    ).select("k.*", "_in", "_before", "source_size", "target", "_epochs", "_rest")
    split = (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in") > F.col("_rest"))
    whole = joined.where(~split).withColumn("_extra", F.col("_before") + F.col("_in") <= F.col("_rest"))
    inside = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id", "size")
    upto_here = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended = joined.where(split).withColumn(
        "_extra", F.col("_before") + upto_here - F.col("size") / 2 <= F.col("_rest")
    )
    taken = whole.unionByName(ended)
    extra = F.when(F.col("_extra") & (F.col("_rest") > 0) & (F.col("size") > 0), 1).otherwise(0)
    return taken.withColumn("copies", (F.col("_epochs") + extra).cast("bigint")).drop(
        "_key", "_bucket", "_in", "_before", "_epochs", "_rest", "_extra"
    )


def with_quality(documents: DataFrame, labels: DataFrame, good: float = 2.0, poor: float = 0.5) -> DataFrame:
    """``documents`` with ``weight``: ``good`` or ``poor`` by the quality label
    of their id, 1 without a label.  Of several labels of one id the best counts."""
    best = labels.groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    weight = F.when(F.col("_quality") > 0, good).when(F.col("_quality") <= 0, poor).otherwise(1.0)
    return documents.join(best, "doc_id", "left").withColumn("weight", weight).drop("_quality")
