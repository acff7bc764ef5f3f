"""Operators over new accounts: profiles to create, profiles to propose, whole
documents, and what is lost where legacy accounts merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widekey.functions.expressions import PAD_CHARACTERS, is_canonical_id
from widekey.operators.attributes import latest_by_name
from widekey.operators.crosswalk import links
from widekey.operators.writes import legacy_summary
from widekey.plans.lineage import cut_lineage
from widekey.plans.migrate import account_cells
from widekey.spec import ATTRIBUTE_COLUMNS, CARRIED_COLUMNS, TARGET_COLUMNS


def missing_profiles(
    profiles: DataFrame, mapping: DataFrame, attributes: DataFrame, routing: dict[int, str], stamp: str | None = None
) -> DataFrame:
    """A profile for every new account of the crosswalk that has none.

    A crosswalk row counts if it has a username and a new id in canonical form that
    no profile has.  Each of its distinct (new id, username) gets a profile with the
    last write to each column by any account of that new id.  ``stamp`` fills both
    dates.
    """
    usable = mapping.where(F.col("username").isNotNull() & is_canonical_id(F.col("new_id")))
    keys = usable.join(profiles, usable.new_id == profiles.userid, "left_anti").select("new_id", "username").distinct()
    reached = links(mapping).join(keys.select("new_id"), "new_id", "left_semi")
    cells = account_cells(reached, legacy_summary(attributes, routing))
    return keys.join(cells, "new_id", "left").select(
        F.col("new_id").alias("userid"),
        "username",
        *[F.col(f"_new_{c}.value").alias(c) for c in ATTRIBUTE_COLUMNS],
        *[F.lit(stamp).cast("string").alias(c) for c in CARRIED_COLUMNS],
    ).select(*TARGET_COLUMNS)


def loose_key(c: Column) -> Column:
    """Text without outer spaces, tabs and line breaks, in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.btrim(c, F.lit(PAD_CHARACTERS))), F.lit(""))


def recover_unmatched_accounts(mapping: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles that unmatched legacy accounts may belong to.

    An account is unmatched if none of its new ids has a profile.  A profile is
    proposed if its userid or its username agrees with one of the account's once case
    and outer white space are ignored.  Each of the two ways is an equi-join of its own,
    and the hits are merged.  ``taken`` tells that another account feeds the userid
    already; ``candidates`` counts the userids proposed for the account.
    """
    known = links(mapping).distinct()
    matched = known.join(profiles, known.new_id == profiles.userid, "left_semi").select("legacy_id")
    lost = mapping.join(matched, "legacy_id", "left_anti")
    fed = known.select("new_id").distinct()
    targets = profiles.join(fed, profiles.userid == fed.new_id, "left").select(
        "userid", profiles.username, F.col("new_id").isNotNull().alias("taken")
    )

    def hits(own: str, theirs: str, way: str) -> DataFrame:
        asked = lost.select("legacy_id", loose_key(F.col(own)).alias("_key")).where("_key IS NOT NULL").distinct()
        found = asked.join(targets.withColumn("_key", loose_key(F.col(theirs))), "_key")
        ways = [F.lit(way == w).alias(w) for w in ("by_id", "by_username")]
        return found.select("legacy_id", "userid", "username", *ways, "taken")

    proposals = (
        hits("new_id", "userid", "by_id")
        .union(hits("username", "username", "by_username"))
        .groupBy("legacy_id", "userid", "username")
        .agg(*[F.max(c).alias(c) for c in ("by_id", "by_username", "taken")])
    )
    # The greatest dense rank is the number of distinct userids.
    place = F.dense_rank().over(Window.partitionBy("legacy_id").orderBy("userid"))
    count = F.max("_place").over(Window.partitionBy("legacy_id")).cast("bigint")
    return proposals.withColumn("_place", place).withColumn("candidates", count).drop("_place")


def profile_documents(mapping: DataFrame, attributes: DataFrame, profiles: DataFrame, names: dict[int, str]) -> DataFrame:
    """Each new account as one document: its legacy ids, its usernames and all its
    dictionary attributes by name, each with the last value that any account wrote.

    Attribute rows are reduced to one per account and name before they meet the
    crosswalk.  New accounts without profiles or attributes have empty lists.
    """
    known = links(mapping).distinct()
    accounts = known.groupBy("new_id").agg(F.sort_array(F.collect_list("legacy_id")).alias("legacy_ids"))
    usernames = profiles.groupBy(F.col("userid").alias("new_id")).agg(
        F.sort_array(F.collect_set("username"), asc=False).alias("usernames")
    )
    values = (
        latest_by_name(attributes, names)
        .join(known, "legacy_id")
        .groupBy("new_id", "attr_name")
        .agg(F.max_by("value", "legacy_id").alias("value"))
        .groupBy("new_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("attr_name", "value"))).alias("attributes"))
    )
    return accounts.join(usernames, "new_id", "left").join(values, "new_id", "left").select(
        F.col("new_id").alias("userid"),
        "legacy_ids",
        F.coalesce("usernames", F.array().cast("array<string>")).alias("usernames"),
        F.coalesce("attributes", F.create_map().cast("map<string,string>")).alias("attributes"),
    )


def merge_value_conflicts(
    mapping: DataFrame, attributes: DataFrame, profiles: DataFrame, routing: dict[int, str]
) -> DataFrame:
    """Target columns for which accounts that merge supply different latest values.

    Null, empty and padded values all differ.  The greatest legacy id wins; ``lost``
    lists the other accounts whose value differs from the winner's.  Only new ids with
    several accounts are looked at, and only conflicts gather values in a list.
    """
    known = links(mapping).distinct()
    merged = known.groupBy("new_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    merged = merged.join(profiles, merged.new_id == profiles.userid, "left_semi")
    feeding = known.join(merged.select("new_id"), "new_id")
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.value").alias("value"), F.col(c).isNotNull().alias("supplied"))
        for c in ATTRIBUTE_COLUMNS
    ]
    supplied = cut_lineage(
        feeding.join(legacy_summary(attributes, routing), "legacy_id")
        .select(F.col("new_id").alias("userid"), "legacy_id", F.inline(F.array(*cells)))
        .where("supplied")
        .drop("supplied")
    )
    # A struct keeps null apart from having no value.
    value = F.struct("value")
    winners = (
        supplied.groupBy("userid", "column_name")
        .agg(
            F.max("legacy_id").alias("winning_legacy_id"),
            F.max_by("value", "legacy_id").alias("winning_value"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .where("least != most")
        .drop("least", "most")
    )
    return (
        supplied.join(winners, ["userid", "column_name"])
        .where(~F.col("value").eqNullSafe(F.col("winning_value")))
        .groupBy("userid", "column_name", "winning_legacy_id", "winning_value")
        .agg(F.sort_array(F.collect_list(F.struct("legacy_id", "value"))).alias("lost"))
    )
