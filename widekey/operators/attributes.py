"""Operators over the EAV attribute rows: routing, decoding, pivots and
profiling of the source.

Every aggregation here groups by keys that Spark pre-aggregates map-side, so a
legacy id holding a large share of all rows is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widekey.functions.expressions import is_padded, lookup, loose_text, with_names
from widekey.spec import ATTRIBUTE_COLUMNS


def distinct_rows(attributes: DataFrame) -> DataFrame:
    """One row per source row number: re-delivered copies share a seq and are
    equal in every column.  Filter and narrow the rows first, but keep ``seq``."""
    return attributes.distinct()


def filter_user_attributes(attributes: DataFrame, legacy_id: int) -> DataFrame:
    """Every attribute row of one legacy account (pushed down to the scan)."""
    return attributes.where(F.col("legacy_id") == F.lit(legacy_id).cast("bigint"))


def routed(attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Rows whose field id is routed, with their target column.

    The membership test is a literal IN list, which the Parquet scan applies.
    """
    ids = sorted(routing)
    return attributes.where(F.col("field_id").isin(ids)).withColumn(
        "target_col", lookup(routing, F.col("field_id"))
    )


def unrouted(attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Rows whose field id is null or not routed."""
    ids = sorted(routing)
    return attributes.where(F.col("field_id").isNull() | ~F.col("field_id").isin(ids))


def decode_fields(attributes: DataFrame, names: dict[int, str] | DataFrame) -> DataFrame:
    """Every row with its dictionary name; unknown and null ids decode to null."""
    return with_names(attributes, names).select("legacy_id", "seq", "field_id", "value", "attr_name")


def route_fields(attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Each routed row as a sparse wide row: its value in its column, the rest null."""
    r = routed(attributes, routing)
    cols = [F.when(F.col("target_col") == c, F.col("value")).alias(c) for c in ATTRIBUTE_COLUMNS]
    return r.select("legacy_id", "seq", "field_id", *cols)


def pivot_attributes(attributes: DataFrame, routing: dict[int, str]) -> DataFrame:
    """One wide row per legacy id: the latest routed value of each column, and
    the sorted list of columns supplied (so a supplied null differs from an
    absent attribute)."""
    r = routed(attributes, routing)
    latest = [
        F.max_by(F.struct(F.col("value")), F.when(F.col("target_col") == c, F.col("seq"))).alias(c)
        for c in ATTRIBUTE_COLUMNS
    ]
    agg = r.groupBy("legacy_id").agg(*latest, F.array_sort(F.collect_set("target_col")).alias("supplied"))
    return agg.select("legacy_id", *[F.col(f"{c}.value").alias(c) for c in ATTRIBUTE_COLUMNS], "supplied")


def latest_by_name(attributes: DataFrame, names: dict[int, str] | DataFrame) -> DataFrame:
    """legacy_id, attr_name, value of the greatest seq among rows of that name."""
    known = with_names(attributes, names, known=True)
    return known.groupBy("legacy_id", "attr_name").agg(F.max_by("value", "seq").alias("value"))


def attribute_map(attributes: DataFrame, names: dict[int, str] | DataFrame) -> DataFrame:
    """One name -> latest value map per legacy id over its dictionary fields."""
    latest = latest_by_name(attributes, names)
    return latest.groupBy("legacy_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("attr_name", "value")))).alias("attributes")
    )


def dictionary_columns(names: dict[int, str]) -> list[str]:
    """Distinct dictionary names, ordered by the least field id bearing each."""
    first: dict[str, int] = {}
    for fid, name in names.items():
        first[name] = min(fid, first.get(name, fid))
    return sorted(first, key=lambda n: first[n])


def pivot_dictionary_fields(attributes: DataFrame, names: dict[int, str] | DataFrame, columns=None) -> DataFrame:
    """One wide row per legacy id with a column per dictionary name, or for each
    of ``columns``, which a catalog too large for a dictionary needs."""
    if columns is None and isinstance(names, DataFrame):
        raise ValueError("the field catalog has too many names for a column each; choose the columns")
    columns = list(columns or dictionary_columns(names))
    known = with_names(attributes, names, known=True)
    latest = [
        F.max_by(F.struct(F.col("value")), F.when(F.col("attr_name") == n, F.col("seq"))).alias(n) for n in columns
    ]
    agg = known.groupBy("legacy_id").agg(*latest)
    return agg.select("legacy_id", *[F.col(f"`{n}`.value").alias(n) for n in columns])


def current_attribute_values(attributes: DataFrame) -> DataFrame:
    """Latest value of each (legacy_id, field_id), with version counts."""
    rows = distinct_rows(attributes.where(F.col("field_id").isNotNull()))
    agg = rows.groupBy("legacy_id", "field_id").agg(
        F.max_by(F.struct("value", "seq", "loaded_at"), "seq").alias("last"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return agg.select(
        "legacy_id", "field_id", "last.value", "last.seq", "last.loaded_at", "versions", "distinct_values"
    )


def top_field_values(attributes: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The ``k`` most frequent values of each field id.

    Counts are exact.  Ranking runs in two steps so that no task holds all
    distinct values of a field: first the top ``k`` within ``spread`` hash
    buckets of each field, then the top ``k`` of those candidates.  The order
    (count desc, value asc) is total, so the result is exact.
    """
    known = attributes.where(F.col("field_id").isNotNull() & F.col("value").isNotNull())
    rows = distinct_rows(known.select("field_id", "value", "seq"))
    counts = rows.groupBy("field_id", "value").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(spread))
    local = Window.partitionBy("field_id", "bucket").orderBy(*order)
    candidates = (
        counts.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(local))
        .where(F.col("r") <= k)
        .drop("r", "bucket")
    )
    final = Window.partitionBy("field_id").orderBy(*order)
    return (
        candidates.withColumn("value_rank", F.row_number().over(final))
        .where(F.col("value_rank") <= k)
        .select("field_id", F.col("value_rank").cast("int").alias("value_rank"), "value", "row_count")
    )


def field_usage_stats(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Volume, accounts, null, empty and padded values and longest value per
    field id (null ids form one row), with the field's name and routing."""
    v = F.col("value")
    measures = [v.isNull().alias("absent"), F.length(v).alias("length"), is_padded(v).alias("padded")]
    agg = distinct_rows(attributes.select("field_id", "legacy_id", "seq", *measures)).groupBy("field_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("legacy_id").alias("legacy_ids"),
        F.count_if("absent").alias("null_values"),
        F.count_if(F.col("length") == 0).alias("empty_values"),
        F.count_if("padded").alias("padded_values"),
        F.max("length").cast("int").alias("max_length"),
    )
    return agg.join(catalog.select("field_id", "attr_name", "target_col"), "field_id", "left").select(
        "field_id",
        "attr_name",
        "target_col",
        "row_count",
        "legacy_ids",
        "null_values",
        "empty_values",
        "padded_values",
        "max_length",
    )


def approx_field_cardinality(attributes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per field id: exact row count and HyperLogLog++ estimates of distinct
    accounts and distinct non-null values."""
    return (
        attributes.where(F.col("field_id").isNotNull())
        .groupBy("field_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("legacy_id", rsd).alias("approx_legacy_ids"),
            F.approx_count_distinct("value", rsd).alias("approx_values"),
        )
    )


def approx_value_length_quantiles(
    attributes: DataFrame, routing: dict[int, str], quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50 / p90 / p99 value length (code points) per target column."""
    lengths = routed(attributes, routing).where(F.col("value").isNotNull())
    rows = distinct_rows(lengths.select("target_col", "seq", F.length("value").alias("length")))
    agg = rows.groupBy("target_col").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("length", list(quantiles), accuracy).alias("q"),
    )
    return agg.select(
        "target_col",
        "n_values",
        *[F.col("q")[i].cast("int").alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)],
    )


def out_of_order_arrivals(attributes: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Rows that landed after a row of the same account with a greater seq.

    A row r is out of order when min(loaded_at) over the account's rows with
    seq > r.seq is earlier than r.loaded_at.  To keep a hot account from
    landing in one task, seq is cut into ranges of ``chunk``: the suffix
    minimum inside r's range comes from a window over (legacy_id, range), and
    the minimum over later ranges from a window over per-range minima, which
    are ``chunk`` times fewer rows.
    """
    narrow = attributes.select("legacy_id", "field_id", "seq", "loaded_at")
    rows = distinct_rows(narrow).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk)))
    within = Window.partitionBy("legacy_id", "chunk").orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_chunk = rows.groupBy("legacy_id", "chunk").agg(F.min("loaded_at").alias("chunk_min"))
    later = Window.partitionBy("legacy_id").orderBy(F.col("chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_min = per_chunk.withColumn("later_min", F.min("chunk_min").over(later)).select(
        "legacy_id", "chunk", "later_min"
    )
    scored = rows.withColumn("within_min", F.min("loaded_at").over(within)).join(
        later_min, ["legacy_id", "chunk"], "left"
    )
    earliest_after = F.least(F.col("within_min"), F.col("later_min"))
    return scored.where(earliest_after < F.col("loaded_at")).select("legacy_id", "field_id", "seq", "loaded_at")


def orphan_attributes(attributes: DataFrame, mapping: DataFrame, routing: dict[int, str]) -> DataFrame:
    """Legacy ids with attribute rows but no crosswalk row.

    Rows are aggregated per legacy id before the anti-join, so the join sees
    one row per account whatever its volume.
    """
    ids = sorted(routing)
    per_account = (
        distinct_rows(attributes.select("legacy_id", "field_id", "seq", "loaded_at"))
        .groupBy("legacy_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("field_id").isin(ids)).alias("routed_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    known = mapping.select("legacy_id")
    return per_account.join(known, "legacy_id", "left_anti")


def loose_value_variants(attributes: DataFrame) -> DataFrame:
    """Per field id: distinct values, distinct values once surrounding white
    space is removed and case is folded, and how many of those loose values
    are spelt in more than one exact way.

    The migration carries values verbatim, so this measures how much
    near-duplicate text it carries.  Over distinct seq and non-null values.
    Three aggregations, each keyed more coarsely than the last, so a hot
    field is reduced map-side at every step.
    """
    known = attributes.where(F.col("field_id").isNotNull() & F.col("value").isNotNull())
    rows = distinct_rows(known.select("field_id", "value", "seq"))
    spellings = rows.groupBy("field_id", loose_text(F.col("value")).alias("loose"), "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_loose = spellings.groupBy("field_id", "loose").agg(F.count(F.lit(1)).alias("spellings"))
    return per_loose.groupBy("field_id").agg(
        F.sum("spellings").cast("bigint").alias("distinct_values"),
        F.count(F.lit(1)).alias("loose_values"),
        F.count_if(F.col("spellings") > 1).alias("variant_groups"),
    )
