"""Readers for the four inputs under their declared schemas.

Each reader takes the path of a Parquet table, a ``FileTable`` of another format,
or a ``JdbcTable`` naming a relational table.  File tables are split by bytes;
JDBC tables are read in parallel ranges of a numeric key column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widekey.spec import (
    ATTRIBUTE_SCHEMA,
    CATALOG_SCHEMA,
    MAPPING_SCHEMA,
    TARGET_KEYS,
    TARGET_SCHEMA,
)


@dataclass(frozen=True)
class JdbcTable:
    """A relational table reachable over JDBC.

    ``options`` carries driver, user, password and the like; they are passed
    through untouched.  ``partition_column`` with ``bounds`` and
    ``num_partitions`` splits the read into parallel ranges.  ``text_type`` is the
    database's text type without a length limit (``CLOB`` in some).
    """

    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    bounds: tuple[int, int] | None = None
    num_partitions: int = 1
    text_type: str = "TEXT"


@dataclass(frozen=True)
class FileTable:
    """A table of files in any format that Spark reads, with its reader options."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


#: Where an input table is found.
Source = str | FileTable | JdbcTable


def _files(spark: SparkSession, source: str | FileTable, schema=None) -> DataFrame:
    table = source if isinstance(source, FileTable) else FileTable(source)
    reader = spark.read.format(table.format).options(**table.options)
    return (reader.schema(schema) if schema else reader).load(table.path)


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def jdbc_read_options(source: JdbcTable, dbtable: str | None = None, schema=None) -> dict[str, str]:
    """Reader options for ``spark.read.format("jdbc")``.

    ``dbtable`` may be a parenthesised subquery so that projection and casts
    run in the database.  With a partition column the read is split into
    ``num_partitions`` ranges between the bounds.
    """
    opts = dict(source.options)
    opts["url"] = source.url
    opts["dbtable"] = dbtable or source.table
    if schema is not None:
        opts["customSchema"] = _ddl(schema)
    if source.partition_column and source.num_partitions > 1:
        if source.bounds is None:
            raise ValueError("a partitioned JDBC read needs bounds for its partition column")
        lo, hi = source.bounds
        opts.update(
            partitionColumn=source.partition_column,
            lowerBound=str(lo),
            upperBound=str(hi),
            numPartitions=str(source.num_partitions),
        )
    return opts


def _read(spark: SparkSession, source, schema, dbtable: str | None = None) -> DataFrame:
    if isinstance(source, JdbcTable):
        return spark.read.format("jdbc").options(**jdbc_read_options(source, dbtable, schema)).load()
    return _files(spark, source, schema)


def _require_columns(spark: SparkSession, source, names) -> None:
    """Fail when a file table lacks a column; a schema-on-read would fill nulls.

    JSON files are exempt: each row names its own columns.
    """
    if isinstance(source, JdbcTable) or isinstance(source, FileTable) and source.format == "json":
        return
    present = set(_files(spark, source).schema.fieldNames())
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{source}: missing columns {missing}")


def read_attributes(spark: SparkSession, source) -> DataFrame:
    """EAV attribute rows: legacy_id, field_id, value, seq, loaded_at, verbatim."""
    _require_columns(spark, source, ATTRIBUTE_SCHEMA.fieldNames())
    return _read(spark, source, ATTRIBUTE_SCHEMA)


def mapping_subquery(table: str, text_type: str = "TEXT") -> str:
    """Projection and cast of the crosswalk, for the database to evaluate.

    ``text_type`` names the database's text type of unlimited length, so that no
    id is cut.
    """
    return (
        f"(SELECT legacy_id, CAST(new_id AS {text_type}) AS new_id, username FROM {table}) crosswalk"
    )


def read_mapping(spark: SparkSession, source) -> DataFrame:
    """The id crosswalk as legacy_id, new_id as text, username; repeats kept."""
    if isinstance(source, JdbcTable):
        return _read(spark, source, MAPPING_SCHEMA, dbtable=mapping_subquery(source.table, source.text_type))
    raw = _files(spark, source)
    return raw.select(
        F.col("legacy_id").cast("bigint").alias("legacy_id"),
        F.col("new_id").cast("string").alias("new_id"),
        F.col("username").cast("string").alias("username"),
    )


def read_catalog(spark: SparkSession, source) -> DataFrame:
    _require_columns(spark, source, CATALOG_SCHEMA.fieldNames())
    return _read(spark, source, CATALOG_SCHEMA)


def key_guard(df: DataFrame, keys=TARGET_KEYS) -> DataFrame:
    """Make any null key part fail the job when the rows are computed.

    Applied after filters so that predicates on the keys still reach the scan.
    """
    guarded: dict[str, Column] = {
        k: F.when(F.col(k).isNull(), F.raise_error(F.lit(f"null key part in column {k}"))).otherwise(
            F.col(k)
        )
        for k in keys
    }
    return df.withColumns(guarded)


def read_target_raw(spark: SparkSession, source) -> DataFrame:
    """The profile table under its fixed schema, failing on a missing column."""
    _require_columns(spark, source, TARGET_SCHEMA.fieldNames())
    return _read(spark, source, TARGET_SCHEMA)


def read_target(spark: SparkSession, source) -> DataFrame:
    """The profile table with its key checked: a null key part fails the job."""
    return key_guard(read_target_raw(spark, source))
