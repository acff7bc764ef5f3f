"""Operators over *writes*: a pair plus one routed attribute row of its legacy
id.  Row-level outputs (audit, re-keyed rows) join pairs to attribute rows;
everything that only needs a winner or a count aggregates attribute rows per
legacy id first and joins pairs to those one-row-per-account summaries, so a
hot account never meets the pair join with all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widekey.functions.expressions import audit_message, with_names
from widekey.operators.attributes import distinct_rows, routed, unrouted
from widekey.spec import ATTRIBUTE_COLUMNS, CARRIED_COLUMNS


def crosswalk_join(pair_rows: DataFrame) -> DataFrame:
    return pair_rows.select("legacy_id", "new_id", "userid", "username")


def attribute_join(pair_rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every pair with every attribute row of its legacy id, routed or not."""
    p = pair_rows.select("legacy_id", "userid", "username")
    a = attributes.select("legacy_id", "seq", "field_id", "value")
    return p.join(a, "legacy_id", "inner").select("legacy_id", "userid", "username", "seq", "field_id", "value")


def writes(pair_rows: DataFrame, attributes: DataFrame, routing: dict[int, str], extra=()) -> DataFrame:
    """One row per write: userid, username, legacy_id, seq, field_id, value,
    target_col (and any ``extra`` pair columns)."""
    p = pair_rows.select("legacy_id", "userid", "username", *extra)
    r = routed(attributes, routing).select("legacy_id", "seq", "field_id", "value", "target_col")
    return p.join(r, "legacy_id", "inner")


def write_audit(pair_rows: DataFrame, attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """The audit table: one row per write with the source's printed message."""
    w = writes(pair_rows, attributes, routing)
    return w.select(
        "userid",
        "username",
        "legacy_id",
        "seq",
        "field_id",
        "value",
        "target_col",
        audit_message(F.col("field_id"), F.col("value")).alias("message"),
    )


def rekey_and_carry(pair_rows_with_dates: DataFrame, attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Each write in the target's shape: new key, carried dates, the written
    column set and the other five null."""
    w = writes(pair_rows_with_dates, attributes, routing, extra=CARRIED_COLUMNS)
    cols = [F.when(F.col("target_col") == c, F.col("value")).alias(c) for c in ATTRIBUTE_COLUMNS]
    return w.select("userid", "username", *cols, *CARRIED_COLUMNS, "legacy_id", "seq")


def paired_legacy_ids(pair_rows: DataFrame) -> DataFrame:
    return pair_rows.select("legacy_id").distinct()


def unrouted_fields(
    pair_rows: DataFrame, attributes: DataFrame, routing: dict[int, str], names: dict[int, str] | DataFrame
) -> DataFrame:
    """Unroutable rows (null, unknown or unrouted field id) of paired legacy ids,
    once per source row, with the field's dictionary name.

    One account may hold a large share of these rows.  They stream past a hash table
    of the paired ids, unsorted, and copies are looked for in rows dealt by ``seq``, so
    that no task holds all rows of an account.
    """
    paired = paired_legacy_ids(pair_rows).hint("shuffle_hash")
    bad = unrouted(attributes, routing).join(paired, "legacy_id", "left_semi").repartition("seq")
    return with_names(distinct_rows(bad), names).select(
        "legacy_id", "seq", "field_id", "value", "loaded_at", "attr_name"
    )


def legacy_summary(attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """One row per legacy id with routed rows.

    n_routed  routed rows, repeats counted
    last      struct(seq, field_id, target_col, value) of the greatest seq
    <column>  struct(seq, value) of the column's greatest seq, null if absent
    """
    r = routed(attributes, routing)
    per_column = [
        F.max_by(F.struct("seq", "value"), F.when(F.col("target_col") == c, F.col("seq"))).alias(c)
        for c in ATTRIBUTE_COLUMNS
    ]
    return r.groupBy("legacy_id").agg(
        F.count(F.lit(1)).alias("n_routed"),
        F.max_by(F.struct("seq", "field_id", "target_col", "value"), "seq").alias("last"),
        *per_column,
    )


def last_write_wins(pair_rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Per profile key with writes: its last write by (legacy_id, seq) and the
    number of writes it receives."""
    joined = pair_rows.select("legacy_id", "userid", "username").join(summary, "legacy_id")
    agg = joined.groupBy("userid", "username").agg(
        F.max_by(
            F.struct(F.col("legacy_id"), F.col("last.*")),
            F.struct(F.col("legacy_id"), F.col("last.seq")),
        ).alias("w"),
        F.sum("n_routed").alias("writes"),
    )
    return agg.select(
        "userid", "username", "w.legacy_id", "w.seq", "w.field_id", "w.target_col", "w.value", "writes"
    )


def write_counts(pair_rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Per profile key with writes: writes and distinct legacy ids writing to it."""
    joined = pair_rows.select("legacy_id", "userid", "username").join(
        summary.select("legacy_id", "n_routed"), "legacy_id"
    )
    return joined.groupBy("userid", "username").agg(
        F.sum("n_routed").alias("writes"), F.count_distinct("legacy_id").alias("legacy_ids")
    )


def top_written_profiles(pair_rows: DataFrame, summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` profile keys receiving the most writes, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its best ``k``), so only k rows per task reach the final merge.
    """
    counts = write_counts(pair_rows, summary)
    top = counts.orderBy(F.col("writes").desc(), F.col("userid").asc(), F.col("username").asc()).limit(k)
    # The window runs over at most k rows.
    rank_order = Window.orderBy(F.col("writes").desc(), F.col("userid").asc(), F.col("username").asc())
    ranked = top.withColumn("write_rank", F.row_number().over(rank_order).cast("int"))
    return ranked.select("write_rank", "userid", "username", "writes", "legacy_ids")


def field_write_volume(pair_rows: DataFrame, attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Per routed field: writes (repeats counted), distinct profile keys
    written and distinct legacy ids writing, for sizing and sign-off.

    Attribute rows are counted per (legacy_id, field_id) and pairs per
    legacy_id before they meet, so the join sees at most one row per
    account and field whatever the account's volume.
    """
    per_field = routed(attributes, routing).groupBy("legacy_id", "field_id", "target_col").agg(
        F.count(F.lit(1)).alias("rows")
    )
    p = pair_rows.select("legacy_id", "userid", "username")
    pair_counts = p.groupBy("legacy_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    volume = (
        per_field.join(pair_counts, "legacy_id")
        .groupBy("field_id", "target_col")
        .agg(
            F.sum(F.col("rows") * F.col("n_pairs")).alias("writes"),
            F.count_distinct("legacy_id").alias("legacy_ids"),
        )
    )
    profiles = (
        per_field.select("legacy_id", "field_id")
        .join(p, "legacy_id")
        .select("field_id", "userid", "username")
        .distinct()
        .groupBy("field_id")
        .agg(F.count(F.lit(1)).alias("profiles"))
    )
    return volume.join(profiles, "field_id").select(
        "field_id", "target_col", "writes", "profiles", "legacy_ids"
    )
