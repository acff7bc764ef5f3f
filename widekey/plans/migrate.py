"""The migration plan: apply legacy attributes to the wide profile table.

Plan shape (four exchanges, only the first over attribute rows, and that one
pre-aggregated map-side):

1. routed attribute rows -> one summary row per legacy id (winner per column,
   overall last write, routed row count);
2. summaries joined to the crosswalk on legacy_id (the summary side is
   already hash-partitioned on it);
3. grouped by new id: the winning (legacy_id, seq) per column and overall;
4. profiles left-joined on userid = new_id, so every stored row comes out
   once, touched or not, with every username of a userid getting the same
   writes.

Aggregating before the profile join keeps attribute rows from being
multiplied by usernames, and a hot account is one row from step 1 on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from widekey.operators.crosswalk import links
from widekey.operators.writes import legacy_summary
from widekey.spec import ATTRIBUTE_COLUMNS, CARRIED_COLUMNS, TARGET_COLUMNS, TARGET_KEYS, MigrationSpec


def account_cells(mapping: DataFrame, summary: DataFrame) -> DataFrame:
    """Per new id: for each column the winning struct(legacy_id, seq, value), the greatest
    one, null when no write reaches it, and ``_last`` = struct(legacy_id, seq, target_col,
    value) of the overall last write."""
    joined = links(mapping).join(summary, "legacy_id")
    cells = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("legacy_id", f"{c}.seq", f"{c}.value"))).alias(f"_new_{c}")
        for c in ATTRIBUTE_COLUMNS
    ]
    last = F.max(F.struct("legacy_id", "last.seq", "last.target_col", "last.value")).alias("_last")
    return joined.groupBy("new_id").agg(*cells, last)


def migration_frame(
    profiles: DataFrame,
    mapping: DataFrame,
    attributes: DataFrame,
    routing: dict[int, str],
    touched_only: bool = False,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Every stored profile row beside the writes that reach it; with
    ``touched_only``, only the rows some write reaches.  ``summary`` is
    ``legacy_summary(attributes, routing)`` when the caller already holds it."""
    if summary is None:
        summary = legacy_summary(attributes, routing)
    cells = account_cells(mapping, summary)
    how = "inner" if touched_only else "left"
    return profiles.join(cells, profiles.userid == cells.new_id, how).drop("new_id")


def patched_value(c: str) -> F.Column:
    return F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value")).otherwise(F.col(c))


def overwritten_value(c: str) -> F.Column:
    return F.when(F.col("_last").isNull(), F.col(c)).otherwise(
        F.when(F.col("_last.target_col") == c, F.col("_last.value"))
    )


def patched(frame: DataFrame) -> DataFrame:
    """Each column takes its last write if any, else keeps the stored value."""
    cols = {c: patched_value(c) for c in ATTRIBUTE_COLUMNS}
    return frame.select(*TARGET_KEYS, *[cols[c].alias(c) for c in ATTRIBUTE_COLUMNS], *CARRIED_COLUMNS)


def overwritten(frame: DataFrame) -> DataFrame:
    """A touched profile keeps only its last write; the other five are null."""
    cols = {c: overwritten_value(c) for c in ATTRIBUTE_COLUMNS}
    return frame.select(*TARGET_KEYS, *[cols[c].alias(c) for c in ATTRIBUTE_COLUMNS], *CARRIED_COLUMNS)


def migrate(
    profiles: DataFrame,
    mapping: DataFrame,
    attributes: DataFrame,
    spec: MigrationSpec,
    touched_only: bool = False,
    summary: DataFrame | None = None,
    touched: Observation | None = None,
) -> DataFrame:
    """The migrated target in ``spec.mode``; validation is the caller's step.
    With ``touched_only`` just the rows some write reaches, as a delta.  ``touched``
    learns the number ``touched_profiles`` of such rows when the result is written."""
    frame = migration_frame(profiles, mapping, attributes, spec.routing, touched_only, summary)
    if touched is not None:
        frame = frame.observe(touched, F.count("_last").alias("touched_profiles"))
    result = patched(frame) if spec.mode == "patch" else overwritten(frame)
    return result.select(*TARGET_COLUMNS)


class UnroutableFields(RuntimeError):
    """A paired legacy id has attribute rows that cannot be routed."""


def assert_routable(offending: DataFrame) -> None:
    """Raise, naming a field id and seq, when any offending row exists."""
    hit = offending.select("field_id", "seq").limit(1).collect()
    if hit:
        raise UnroutableFields(f"unroutable attribute row: field_id={hit[0].field_id} seq={hit[0].seq}")


def _unpivot(frame: DataFrame, pairs_by_column: dict[str, tuple[F.Column, F.Column]], names=("a", "b")) -> DataFrame:
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), a.alias(names[0]), b.alias(names[1]))
            for c, (a, b) in pairs_by_column.items()
        ]
    )
    return frame.select(*TARGET_KEYS, F.inline(entries))


def patch_cell_changes(frame: DataFrame) -> DataFrame:
    """Attribute cells whose value the patch changes (null-aware)."""
    cells = _unpivot(frame, {c: (F.col(c), patched_value(c)) for c in ATTRIBUTE_COLUMNS}, ("old_value", "new_value"))
    return cells.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def overwrite_data_loss(frame: DataFrame) -> DataFrame:
    """Cells overwrite leaves null that patch keeps filled."""
    both = frame.select(
        *TARGET_KEYS,
        *[
            F.struct(
                patched_value(c).alias("patch_value"),
                overwritten_value(c).alias("over_value"),
                F.col(c).alias("stored_value"),
            ).alias(c)
            for c in ATTRIBUTE_COLUMNS
        ],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}.patch_value").alias("patch_value"),
                F.col(f"{c}.over_value").alias("over_value"),
                F.col(f"{c}.stored_value").alias("stored_value"),
            )
            for c in ATTRIBUTE_COLUMNS
        ]
    )
    cells = both.select(*TARGET_KEYS, F.inline(entries))
    return cells.where(F.col("over_value").isNull() & F.col("patch_value").isNotNull()).select(
        *TARGET_KEYS, "column_name", "patch_value", "stored_value"
    )


def patch_delta(frame: DataFrame) -> DataFrame:
    """Rows the patch changes, as after the patch."""
    changed = None
    for c in ATTRIBUTE_COLUMNS:
        diff = ~F.col(c).eqNullSafe(patched_value(c))
        changed = diff if changed is None else (changed | diff)
    return patched(frame.where(changed)).select(*TARGET_COLUMNS)


def profile_completeness(frame: DataFrame) -> DataFrame:
    """Filled cells per column before, after patch, after overwrite, and cells changed."""
    sums = []
    for c in ATTRIBUTE_COLUMNS:
        sums += [
            F.count(F.col(c)).alias(f"{c}__before"),
            F.count(patched_value(c)).alias(f"{c}__after_patch"),
            F.count(overwritten_value(c)).alias(f"{c}__after_overwrite"),
            F.count_if(~F.col(c).eqNullSafe(patched_value(c))).alias(f"{c}__changed_by_patch"),
        ]
    totals = frame.agg(*sums)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__before").alias("before"),
                F.col(f"{c}__after_patch").alias("after_patch"),
                F.col(f"{c}__after_overwrite").alias("after_overwrite"),
                F.col(f"{c}__changed_by_patch").alias("changed_by_patch"),
            )
            for c in ATTRIBUTE_COLUMNS
        ]
    )
    return totals.select(F.inline(entries))


def untouched_profiles(profiles: DataFrame, mapping: DataFrame, attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Profiles no write reaches, with the reason.

    Per legacy id: any attribute row, any routed row.  Per new id: whether a
    crosswalk row reaches it and whether any of its legacy ids has attribute
    rows or routed rows.  All joins are on one-row-per-key summaries.
    """
    ids = sorted(routing)
    per_account = attributes.groupBy("legacy_id").agg(
        F.count_if(F.col("field_id").isin(ids)).alias("routed_rows")
    )
    reach = (
        links(mapping)
        .join(per_account, "legacy_id", "left")
        .groupBy("new_id")
        .agg(
            F.max(F.col("routed_rows").isNotNull()).alias("has_rows"),
            F.max(F.coalesce(F.col("routed_rows"), F.lit(0)) > 0).alias("has_routed"),
        )
    )
    joined = profiles.select(*TARGET_KEYS).join(reach, profiles.userid == reach.new_id, "left")
    reason = (
        F.when(F.col("new_id").isNull(), F.lit("no_mapping"))
        .when(~F.col("has_rows"), F.lit("no_attributes"))
        .otherwise(F.lit("unrouted_only"))
    )
    return joined.where(F.col("new_id").isNull() | ~F.col("has_routed")).select(
        *TARGET_KEYS, reason.alias("reason")
    )


def migration_progress(
    mapping: DataFrame,
    pair_rows: DataFrame,
    summary: DataFrame,
    unrouted_rows: DataFrame,
) -> DataFrame:
    """One row of counts: crosswalk rows, pairs, unmatched rows, writes,
    touched profiles and unroutable rows.

    Three passes, each an uncorrelated scalar subquery returning a struct:
    the crosswalk against its matched new ids, the pairs against the
    one-row-per-account summary, and the unroutable rows."""
    matched = pair_rows.select("new_id").distinct().withColumn("_matched", F.lit(True))
    crosswalk = mapping.join(matched, "new_id", "left").select(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_matched").isNull()).alias("unmatched"),
        )
    )
    per_pair = pair_rows.select("legacy_id", "userid", "username").join(
        summary.select("legacy_id", "n_routed"), "legacy_id", "left"
    )
    touched_key = F.when(F.col("n_routed") > 0, F.struct("userid", "username"))
    writes_ = per_pair.select(
        F.struct(
            F.count(F.lit(1)).alias("pairs"),
            F.coalesce(F.sum("n_routed"), F.lit(0)).alias("writes"),
            F.count_distinct(touched_key).alias("touched"),
        )
    )
    c = crosswalk.scalar()
    w = writes_.scalar()
    return mapping.sparkSession.range(1).select(
        c["rows"].cast("bigint").alias("mapping_rows"),
        w["pairs"].cast("bigint").alias("pairs"),
        c["unmatched"].cast("bigint").alias("unmatched_rows"),
        w["writes"].cast("bigint").alias("writes"),
        w["touched"].cast("bigint").alias("touched_profiles"),
        unrouted_rows.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("unrouted_rows"),
    )
