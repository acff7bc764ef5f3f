"""Binding rows to the profile table's columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widekey.spec import RECORD_COLUMNS


class MissingColumns(ValueError):
    """Input rows lack columns the target declares."""


def conform_schema(df: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """``df``'s columns matched by exact name to ``columns`` and emitted in
    that order as text; extra input columns are dropped.

    A missing name fails here instead of being filled with nulls, which a
    later whole-row upsert would turn into erased cells.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumns(f"input lacks target columns {missing}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
