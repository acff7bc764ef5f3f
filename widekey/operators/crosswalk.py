"""Operators over the id crosswalk and its pairing with the target profiles.

A *pair* is a crosswalk row joined to a profile whose userid equals its
new_id exactly; a null new_id matches nothing and a repeated crosswalk row
repeats its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.functions.expressions import is_canonical_id, loose_text
from widekey.operators.components import connected_components
from widekey.plans.lineage import cut_lineage


def pairs(mapping: DataFrame, profiles: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """legacy_id, new_id, userid, username and the profile columns ``extra`` for
    every pair (inner equi-join)."""
    m = mapping.where(F.col("new_id").isNotNull()).select("legacy_id", "new_id")
    p = profiles.select("userid", "username", *extra)
    return m.join(p, m.new_id == p.userid, "inner").select("legacy_id", "new_id", "userid", "username", *extra)


def links(mapping: DataFrame) -> DataFrame:
    """Crosswalk rows that can pair at all: legacy_id with a non-null new_id."""
    return mapping.where(F.col("new_id").isNotNull()).select("legacy_id", "new_id")


def profile_counts(profiles: DataFrame) -> DataFrame:
    """Number of stored profiles per userid."""
    return profiles.groupBy("userid").agg(F.count(F.lit(1)).alias("profile_count"))


def match_status(mapping: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every crosswalk row with its profile count and matched / unmatched status."""
    counts = profile_counts(profiles)
    joined = mapping.join(counts, mapping.new_id == counts.userid, "left")
    n = F.coalesce(F.col("profile_count"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("new_id").isNull(), F.lit("null_new_id"))
        .when(n > 0, F.lit("matched"))
        .otherwise(F.lit("no_profile"))
    )
    return joined.select(
        mapping.legacy_id, mapping.new_id, mapping.username, status.alias("status"), n.alias("profile_count")
    )


def crosswalk_conflicts(mapping: DataFrame, profiles: DataFrame) -> DataFrame:
    """Legacy ids mapped to two or more distinct non-null new ids."""
    distinct_links = links(mapping).distinct()
    userids = profiles.select("userid").distinct()
    marked = distinct_links.join(userids, distinct_links.new_id == userids.userid, "left").select(
        "legacy_id", "new_id", F.col("userid").isNotNull().alias("matched")
    )
    return (
        marked.groupBy("legacy_id")
        .agg(
            F.array_sort(F.collect_list("new_id")).alias("new_ids"),
            F.count(F.lit(1)).alias("n_new_ids"),
            F.count_if(F.col("matched")).alias("matched_new_ids"),
        )
        .where(F.col("n_new_ids") >= 2)
    )


def shared_new_ids(mapping: DataFrame, profiles: DataFrame) -> DataFrame:
    """New ids that two or more distinct legacy ids map to."""
    grouped = (
        links(mapping)
        .distinct()
        .groupBy("new_id")
        .agg(F.array_sort(F.collect_list("legacy_id")).alias("legacy_ids"), F.count(F.lit(1)).alias("n_legacy_ids"))
        .where(F.col("n_legacy_ids") >= 2)
    )
    counts = profile_counts(profiles)
    return grouped.join(counts, grouped.new_id == counts.userid, "left").select(
        "new_id",
        "legacy_ids",
        "n_legacy_ids",
        F.coalesce(F.col("profile_count"), F.lit(0)).cast("bigint").alias("profile_count"),
    )


MAPPING_ISSUES = ("null_new_id", "noncanonical_new_id", "repeated_row", "conflicting_new_id", "null_username")


def mapping_validation(mapping: DataFrame) -> DataFrame:
    """One row per distinct crosswalk row and each issue that applies to it."""
    rows = mapping.groupBy("legacy_id", "new_id", "username").agg(F.count(F.lit(1)).alias("copies"))
    conflicted = (
        links(mapping)
        .groupBy("legacy_id")
        .agg(F.count_distinct("new_id").alias("n"))
        .where(F.col("n") >= 2)
        .select("legacy_id", F.lit(True).alias("conflict"))
    )
    flagged = rows.join(conflicted, "legacy_id", "left")
    issues = F.array(
        F.when(F.col("new_id").isNull(), F.lit("null_new_id")),
        F.when(F.col("new_id").isNotNull() & ~is_canonical_id(F.col("new_id")), F.lit("noncanonical_new_id")),
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(F.col("conflict").isNotNull(), F.lit("conflicting_new_id")),
        F.when(F.col("username").isNull(), F.lit("null_username")),
    )
    return (
        flagged.select("legacy_id", "new_id", "username", "copies", F.explode(issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .select("legacy_id", "new_id", "username", "issue", "copies")
    )


class MappingInvalid(RuntimeError):
    """The crosswalk has problems that stop a migration."""


def assert_mapping_valid(mapping: DataFrame, tolerated=("repeated_row",)) -> None:
    """Fail-fast check: raise when any issue other than ``tolerated`` exists."""
    bad = mapping_validation(mapping).where(~F.col("issue").isin(*tolerated)).limit(1).collect()
    if bad:
        r = bad[0]
        raise MappingInvalid(f"crosswalk issue {r.issue} at legacy_id={r.legacy_id} new_id={r.new_id!r}")


def username_mismatch(mapping: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs whose crosswalk username is null or differs from the profile's."""
    m = mapping.where(F.col("new_id").isNotNull()).select(
        "legacy_id", "new_id", F.col("username").alias("mapping_username")
    )
    p = profiles.select("userid", F.col("username").alias("profile_username"))
    joined = m.join(p, m.new_id == p.userid, "inner")
    differs = F.col("mapping_username").isNull() | (F.col("mapping_username") != F.col("profile_username"))
    loose = F.when(F.col("mapping_username").isNull(), F.lit(None).cast("boolean")).otherwise(
        loose_text(F.col("mapping_username")) == loose_text(F.col("profile_username"))
    )
    return (
        joined.where(differs)
        .select("legacy_id", "userid", "mapping_username", "profile_username")
        .distinct()
        .withColumn("loose_equal", loose)
    )


def account_clusters(mapping: DataFrame) -> DataFrame:
    """Connected components of legacy ids linked through shared new ids.

    Each legacy id is linked to the least legacy id of every new id it maps
    to, which connects the same accounts as linking all sharers pairwise.
    """
    edges = cut_lineage(links(mapping).distinct())
    least = edges.groupBy("new_id").agg(F.min("legacy_id").alias("least_id"))
    found = connected_components(edges.join(least, "new_id"), "legacy_id", "least_id")
    labels = cut_lineage(
        mapping.select("legacy_id")
        .distinct()
        .join(found.withColumnRenamed("node", "legacy_id"), "legacy_id", "left")
        .select("legacy_id", F.coalesce("component", "legacy_id").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_legacy_ids"))
    new_counts = (
        edges.join(labels, "legacy_id")
        .select("label", "new_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("cluster_new_ids"))
    )
    return (
        labels.join(sizes, "label")
        .join(new_counts, "label", "left")
        .select(
            "legacy_id",
            F.col("label").alias("cluster_id"),
            "cluster_legacy_ids",
            F.coalesce(F.col("cluster_new_ids"), F.lit(0)).cast("bigint").alias("cluster_new_ids"),
        )
    )
