"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field catalog of up to this many rows is held as literals in the plans; a larger
# one is joined as a table.
MAX_CATALOG_ROWS = 10_000

# A canonical new account id: 8-4-4-4-12 lower-case hexadecimal digits.
CANONICAL_ID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Characters that make a value "padded" when they open or close it.
PAD_CHARACTERS = " \t\r\n"


def load_catalog(catalog: DataFrame, max_rows: int = MAX_CATALOG_ROWS) -> list[tuple[int, str, str | None]] | None:
    """The field dictionary as (field_id, attr_name, target_col) tuples, or None
    if it has more than ``max_rows`` rows.  Field ids must be unique and not null."""
    rows = catalog.select("field_id", "attr_name", "target_col").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        wrong = not catalog.groupBy("field_id").count().where("field_id IS NULL OR count > 1").isEmpty()
    else:
        ids = [r.field_id for r in rows]
        wrong = len(set(ids)) != len(ids) or None in ids
    if wrong:
        raise ValueError("field catalog ids must be unique and not null")
    return [tuple(r) for r in rows] if len(rows) <= max_rows else None


def literal_map(mapping: dict) -> Column:
    """A literal MAP column; an empty mapping gives an empty map."""
    if not mapping:
        return F.create_map().cast("map<int,string>")
    parts: list[Column] = []
    for key in sorted(mapping):
        parts.extend([F.lit(key), F.lit(mapping[key])])
    return F.create_map(*parts)


def lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]``, null for a null or absent key."""
    return F.try_element_at(literal_map(mapping), key)


def with_names(rows: DataFrame, names: dict[int, str] | DataFrame, known: bool = False) -> DataFrame:
    """``rows`` with the name of their field in ``attr_name``, null for a null or
    unknown id; with ``known`` such rows go.

    ``names`` is a dictionary, or a table (field_id, attr_name) where it is too
    large for one.
    """
    if isinstance(names, DataFrame):
        return rows.join(names.select("field_id", "attr_name"), "field_id", "inner" if known else "left")
    if known:
        rows = rows.where(F.col("field_id").isin(sorted(names)))
    return rows.withColumn("attr_name", lookup(names, F.col("field_id")))


def is_canonical_id(c: Column) -> Column:
    """True when the id is exactly the canonical lower-case hex form."""
    return (F.length(c) == 36) & c.rlike(CANONICAL_ID_PATTERN)


def is_padded(c: Column) -> Column:
    """Non-empty text whose first or last character is white space."""
    first = F.substring(c, 1, 1)
    last = F.substring(c, -1, 1)
    pads = [F.lit(ch) for ch in PAD_CHARACTERS]
    return (F.length(c) > 0) & (first.isin(*pads) | last.isin(*pads))


def audit_message(field_id: Column, value: Column) -> Column:
    """The line the source job prints for each write; a null value prints as null."""
    return F.concat(
        F.lit("==fieldid:"),
        field_id.cast("string"),
        F.lit(" and value:"),
        F.coalesce(value, F.lit("null")),
        F.lit("=="),
    )


def loose_text(c: Column) -> Column:
    """Text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
