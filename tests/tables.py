"""Small hand-built input folders for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from widekey.spec import ATTRIBUTE_SCHEMA, CATALOG_SCHEMA, DICTIONARY, LIVE_ROUTING, MAPPING_SCHEMA, TARGET_SCHEMA

DAY = dt.datetime(2015, 3, 1)


def at(day: int, hour: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, hours=hour)


def catalog_rows() -> list[tuple]:
    return [(fid, name, LIVE_ROUTING.get(fid)) for fid, name in sorted(DICTIONARY.items())]


def write_inputs(spark: SparkSession, folder: str, mapping, attributes, profiles, catalog=None) -> str:
    """Write the four tables under ``folder`` with the names the jobs expect."""
    spark.createDataFrame(mapping, MAPPING_SCHEMA).write.parquet(f"{folder}/legacy_users.parquet")
    spark.createDataFrame(attributes, ATTRIBUTE_SCHEMA).write.parquet(f"{folder}/profile_fields.parquet")
    spark.createDataFrame(profiles, TARGET_SCHEMA).write.parquet(f"{folder}/work_profiles.parquet")
    spark.createDataFrame(catalog or catalog_rows(), CATALOG_SCHEMA).write.parquet(f"{folder}/field_catalog.parquet")
    return folder


# A crosswalk with a repeated row, a null new id, a case-variant new id that
# matches nothing, an account with no attributes and two legacy accounts
# sharing one new id.
MAPPING = [
    (1, "u-a", "alice"),
    (2, "u-b", "bob"),
    (2, "u-b", "bob"),
    (3, None, "carol"),
    (4, "U-B", "bob2"),
    (5, "u-c", None),
    (6, "u-a", "alice-old"),
]

# (userid, username, department, hiredate, expertise, company, jobtitle,
#  address, creationdate, lastupdated)
PROFILES = [
    ("u-a", "alice", "D0", "H0", None, "C0", "J0", "A0", "2010-01-01", "2011-01-01"),
    ("u-a", "Alice", "D0", "H0", None, "C0", "J0", "A0", "2010-01-02", ""),
    ("u-b", "bob", None, None, None, None, None, None, "2012", "2013"),
    ("u-c", "carl", "D9", None, None, None, None, None, "x", "y"),
    ("u-z", "zed", "Dz", None, None, None, None, None, "x", "y"),
]

# (legacy_id, field_id, value, seq, loaded_at)
ATTRIBUTES = [
    (1, 2, "Sales", 10, at(0)),
    (1, 2, "Marketing", 20, at(1)),
    (1, 7, None, 15, at(1)),
    (1, 11, " home ", 12, at(0)),
    (1, 3, "dict-addr", 13, at(0)),
    (1, 5018, "7", 30, at(2)),
    (6, 9, "Spark", 5, at(0)),
    (6, 2, "Ops", 1, at(0)),
    (2, 5015, "Acme", 3, at(0)),
    (2, 5015, "Acme", 3, at(0)),
    (2, 5019, "", 4, at(0)),
    (2, 5015, "Old", 2, at(5)),
    (2, None, "q", 6, at(0)),
    (4, 2, "X", 7, at(0)),
    (3, 2, "Y", 8, at(0)),
    (99, 2, "Z", 9, at(0)),
]

PATCHED = {
    ("u-a", "alice"): ("Ops", None, "Spark", "C0", "J0", " home ", "2010-01-01", "2011-01-01"),
    ("u-a", "Alice"): ("Ops", None, "Spark", "C0", "J0", " home ", "2010-01-02", ""),
    ("u-b", "bob"): (None, None, None, "Acme", "", None, "2012", "2013"),
    ("u-c", "carl"): ("D9", None, None, None, None, None, "x", "y"),
    ("u-z", "zed"): ("Dz", None, None, None, None, None, "x", "y"),
}

OVERWRITTEN = {
    ("u-a", "alice"): (None, None, "Spark", None, None, None, "2010-01-01", "2011-01-01"),
    ("u-a", "Alice"): (None, None, "Spark", None, None, None, "2010-01-02", ""),
    ("u-b", "bob"): (None, None, None, None, "", None, "2012", "2013"),
    ("u-c", "carl"): ("D9", None, None, None, None, None, "x", "y"),
    ("u-z", "zed"): ("Dz", None, None, None, None, None, "x", "y"),
}


def keyed(df) -> dict:
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}
