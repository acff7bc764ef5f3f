"""Read-only jobs: scans, joins, validations and profiles of the inputs.

Every function takes (spark, folder), where ``folder`` holds the four input
tables (see ``InputPaths``), and returns a lazy DataFrame; nothing is
written.  The jobs that write (migrations, upserts, audit and clustered
tables) live in ``widekey.jobs.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widekey.jobs.inputs import InputPaths, load_inputs
from widekey.operators import accounts
from widekey.operators import attributes as attr
from widekey.operators import crosswalk as xw
from widekey.operators import ordering, writes
from widekey.operators.conform import conform_schema
from widekey.operators.history import attribute_history
from widekey.plans import migrate as mig
from widekey.sources.tables import key_guard, read_target_raw
from widekey.spec import TARGET_COLUMNS

# The service account whose rows ``user_attributes`` fetches by default.
DEFAULT_LEGACY_ID = 1000

# The new account id whose profiles ``user_profiles`` fetches by default.
DEFAULT_USERID = "3f9c0e2a-7b14-4d6e-9a01-5c2b8e7d4f10"

# Crosswalk rows a restart skips in ``skipped_mapping`` by default.
DEFAULT_OFFSET = 1000


# ---- scans ---------------------------------------------------------------


def attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The EAV attribute source under its declared schema, rows verbatim."""
    return load_inputs(spark, folder).attributes


def mapping_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk as legacy_id, new_id as text, username; repeats kept."""
    return load_inputs(spark, folder).mapping


def target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The profile target under its fixed schema; a null key part fails."""
    return load_inputs(spark, folder).profiles.select(*TARGET_COLUMNS)


def skipped_mapping(spark: SparkSession, folder: str, n: int = DEFAULT_OFFSET) -> DataFrame:
    """Crosswalk rows after the first ``n`` in legacy id order, numbered."""
    return ordering.offset_skip(load_inputs(spark, folder).mapping, n)


def user_attributes(spark: SparkSession, folder: str, legacy_id: int = DEFAULT_LEGACY_ID) -> DataFrame:
    """Every attribute row of one legacy account."""
    return attr.filter_user_attributes(load_inputs(spark, folder).attributes, legacy_id)


def user_profiles(spark: SparkSession, folder: str, userid: str = DEFAULT_USERID) -> DataFrame:
    """Every stored profile of one new account id (exact string equality)."""
    raw = read_target_raw(spark, InputPaths.in_folder(folder).profiles)
    # Filter before the null-key guard so that the equality reaches the scan.
    return key_guard(raw.where(F.col("userid") == F.lit(userid))).select(*TARGET_COLUMNS)


def conformed_target(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profiles bound by name to the record's column order."""
    return conform_schema(load_inputs(spark, folder).profiles)


# ---- the crosswalk -------------------------------------------------------


def crosswalk_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every crosswalk row paired with every profile of its new id."""
    i = load_inputs(spark, folder)
    return writes.crosswalk_join(xw.pairs(i.mapping, i.profiles))


def paired_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair with every attribute row of its legacy id, routed or not."""
    i = load_inputs(spark, folder)
    return writes.attribute_join(xw.pairs(i.mapping, i.profiles), i.attributes)


def mapping_match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk rows marked matched, no_profile or null_new_id."""
    i = load_inputs(spark, folder)
    return xw.match_status(i.mapping, i.profiles)


def conflicting_crosswalk_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy ids mapped to two or more new ids."""
    i = load_inputs(spark, folder)
    return xw.crosswalk_conflicts(i.mapping, i.profiles)


def shared_new_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """New ids reached from two or more legacy ids."""
    i = load_inputs(spark, folder)
    return xw.shared_new_ids(i.mapping, i.profiles)


def crosswalk_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Problem rows of the crosswalk, one row per row and issue."""
    return xw.mapping_validation(load_inputs(spark, folder).mapping)


def username_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose crosswalk username differs from the profile's."""
    i = load_inputs(spark, folder)
    return xw.username_mismatch(i.mapping, i.profiles)


def legacy_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of legacy ids linked through shared new ids."""
    return xw.account_clusters(load_inputs(spark, folder).mapping)


def numbered_pairs(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Pairs numbered consecutively from ``start`` + 1."""
    i = load_inputs(spark, folder)
    return ordering.running_index(xw.pairs(i.mapping, i.profiles), start)


# ---- the attribute source ------------------------------------------------


def decoded_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute row with its dictionary name."""
    i = load_inputs(spark, folder)
    return attr.decode_fields(i.attributes, i.names)


def account_attribute_maps(spark: SparkSession, folder: str) -> DataFrame:
    """One name -> latest value map per legacy account."""
    i = load_inputs(spark, folder)
    return attr.attribute_map(i.attributes, i.names)


def dictionary_export(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per legacy account with a column per dictionary name."""
    i = load_inputs(spark, folder)
    return attr.pivot_dictionary_fields(i.attributes, i.names)


def distinct_attribute_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute source with re-delivered copies removed."""
    return attr.distinct_rows(load_inputs(spark, folder).attributes)


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every field of every legacy account."""
    return attr.current_attribute_values(load_inputs(spark, folder).attributes)


def frequent_field_values(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each field."""
    return attr.top_field_values(load_inputs(spark, folder).attributes, k)


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, accounts, null, empty and padded values per field id."""
    i = load_inputs(spark, folder)
    return attr.field_usage_stats(i.attributes, i.fields)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that landed after a later-ordered row of the same account."""
    return attr.out_of_order_arrivals(load_inputs(spark, folder).attributes)


def unmapped_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with attribute rows but no crosswalk row."""
    i = load_inputs(spark, folder)
    return attr.orphan_attributes(i.attributes, i.mapping, i.routing)


def field_cardinality_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts and values per field id."""
    return attr.approx_field_cardinality(load_inputs(spark, folder).attributes)


def value_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate value length quantiles per target column."""
    i = load_inputs(spark, folder)
    return attr.approx_value_length_quantiles(i.attributes, i.routing)


def routed_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each routable attribute row as a sparse wide row."""
    i = load_inputs(spark, folder)
    return attr.route_fields(i.attributes, i.routing)


def account_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per legacy account with its latest routed values."""
    i = load_inputs(spark, folder)
    return attr.pivot_attributes(i.attributes, i.routing)


# ---- writes of the migration ---------------------------------------------


def rekeyed_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Every write in the target's shape, with carried dates."""
    i = load_inputs(spark, folder)
    pair_rows = xw.pairs(i.mapping, i.profiles, ("creationdate", "lastupdated"))
    return writes.rekey_and_carry(pair_rows, i.attributes, i.routing)


def unroutable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unroutable attribute rows of paired legacy accounts, once each."""
    i = load_inputs(spark, folder)
    return writes.unrouted_fields(xw.pairs(i.mapping, i.profiles), i.attributes, i.routing, i.names)


def last_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile key, the last write it receives and its write count."""
    i = load_inputs(spark, folder)
    return writes.last_write_wins(xw.pairs(i.mapping, i.profiles), writes.legacy_summary(i.attributes, i.routing))


def most_written_profiles(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` profile keys receiving the most writes."""
    i = load_inputs(spark, folder)
    summary = writes.legacy_summary(i.attributes, i.routing)
    return writes.top_written_profiles(xw.pairs(i.mapping, i.profiles), summary, k)


def progress_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row of migration counts."""
    i = load_inputs(spark, folder)
    pair_rows = xw.pairs(i.mapping, i.profiles)
    summary = writes.legacy_summary(i.attributes, i.routing)
    offending = writes.unrouted_fields(pair_rows, i.attributes, i.routing, i.names)
    return mig.migration_progress(i.mapping, pair_rows, summary, offending)


# ---- what the migration would change -------------------------------------


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return mig.migration_frame(i.profiles, i.mapping, i.attributes, i.routing)


def patched_target(spark: SparkSession, folder: str) -> DataFrame:
    """The target as the patch migration leaves it, computed without writing."""
    return mig.patched(_frame(spark, folder)).select(*TARGET_COLUMNS)


def overwritten_target(spark: SparkSession, folder: str) -> DataFrame:
    """The target as the overwrite migration leaves it, computed without writing."""
    return mig.overwritten(_frame(spark, folder)).select(*TARGET_COLUMNS)


def changed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute cell the patch changes, with old and new values."""
    return mig.patch_cell_changes(_frame(spark, folder))


def erased_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells the overwrite behaviour erases that the patch keeps."""
    return mig.overwrite_data_loss(_frame(spark, folder))


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Only the target rows the patch changes, as after the patch."""
    return mig.patch_delta(_frame(spark, folder))


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Filled cells per attribute column before and after each mode."""
    return mig.profile_completeness(_frame(spark, folder))


def untouched(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles no write reaches, with the reason."""
    i = load_inputs(spark, folder)
    return mig.untouched_profiles(i.profiles, i.mapping, i.attributes, i.routing)



def write_volume_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Writes, profiles written and legacy accounts writing, per routed field."""
    i = load_inputs(spark, folder)
    return writes.field_write_volume(xw.pairs(i.mapping, i.profiles), i.attributes, i.routing)


def loose_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per field, values that differ only by surrounding white space or case."""
    return attr.loose_value_variants(load_inputs(spark, folder).attributes)


def value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each field of a legacy account has held, and the span in which
    it was current."""
    return attribute_history(load_inputs(spark, folder).attributes)


def recoverable_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles that legacy accounts without a match may belong to, by new id or
    username once case and outer white space are ignored."""
    i = load_inputs(spark, folder)
    return accounts.recover_unmatched_accounts(i.mapping, i.profiles)


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Target columns for which accounts that merge supply different latest values,
    with the winner and what is lost."""
    i = load_inputs(spark, folder)
    return accounts.merge_value_conflicts(i.mapping, i.attributes, i.profiles, i.routing)
