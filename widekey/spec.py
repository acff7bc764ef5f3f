"""Schemas, key lists, routing presets and the migration spec.

Everything here is plain data: the target table's fixed shape, the declared
schemas of the sources, and the field-id routing that decides which EAV
attribute lands in which wide column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The six attribute columns of the wide profile table, in table order.
ATTRIBUTE_COLUMNS: tuple[str, ...] = (
    "department",
    "hiredate",
    "expertise",
    "company",
    "jobtitle",
    "address",
)

# Primary key of the wide profile table: partition key, then clustering key.
TARGET_KEYS: tuple[str, ...] = ("userid", "username")

# Columns copied from the stored profile on every write and never refreshed.
CARRIED_COLUMNS: tuple[str, ...] = ("creationdate", "lastupdated")

# Stored column order of the profile table.
TARGET_COLUMNS: tuple[str, ...] = TARGET_KEYS + ATTRIBUTE_COLUMNS + CARRIED_COLUMNS

# Field order of the profile record, which binds to the table by name.
RECORD_COLUMNS: tuple[str, ...] = (
    "department",
    "hiredate",
    "userid",
    "username",
    "expertise",
    "company",
    "jobtitle",
    "address",
    "creationdate",
    "lastupdated",
)

TARGET_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TARGET_COLUMNS])

ATTRIBUTE_SCHEMA = T.StructType(
    [
        T.StructField("legacy_id", T.LongType(), True),
        T.StructField("field_id", T.IntegerType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("legacy_id", T.LongType(), True),
        T.StructField("new_id", T.StringType(), True),
        T.StructField("username", T.StringType(), True),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("field_id", T.IntegerType(), True),
        T.StructField("attr_name", T.StringType(), True),
        T.StructField("target_col", T.StringType(), True),
    ]
)

# Live routing of the source job: field id -> wide column it is written to.
LIVE_ROUTING: dict[int, str] = {
    2: "department",
    7: "hiredate",
    9: "expertise",
    11: "address",
    5015: "company",
    5019: "jobtitle",
}

# The source's field dictionary: field id -> attribute name.  Ids 1 and 5006
# share "title"; id 3 is "address" while id 11 is "homeaddress".
DICTIONARY: dict[int, str] = {
    1: "title",
    5006: "title",
    8: "biography",
    5001: "gender",
    5009: "country",
    5012: "relationshipstatus",
    5002: "birthdate",
    3: "address",
    4: "phonenumber",
    5: "homephonenumber",
    6: "mobile",
    7: "hiredate",
    9: "expertise",
    10: "alternateemail",
    11: "homeaddress",
    12: "location",
    2: "department",
    5015: "company",
    5018: "counter",
    5010: "hobbies_interest",
    5019: "jobtitle",
    5020: "education",
}

MODES = ("patch", "overwrite")
UNROUTED_POLICIES = ("error", "skip", "quarantine")


@dataclass(frozen=True)
class MigrationSpec:
    """What a migration run does.

    routing      field id -> attribute column; ids not listed are unrouted.
    mode         "patch" sets every supplied attribute and keeps the rest;
                 "overwrite" replays whole-row saves, so a touched profile keeps
                 only its last attribute.
    on_unrouted  "error" aborts before writing when a paired legacy id has an
                 unroutable row; "skip" ignores such rows; "quarantine" ignores
                 them and also writes them to a quarantine table.
    strict_mapping  stop before writing when the crosswalk has any problem
                 other than repeated rows (null or malformed new ids,
                 conflicting new ids, missing usernames).
    """

    routing: dict[int, str] = field(default_factory=lambda: dict(LIVE_ROUTING))
    mode: str = "patch"
    on_unrouted: str = "quarantine"
    strict_mapping: bool = False

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        if self.on_unrouted not in UNROUTED_POLICIES:
            raise ValueError(f"on_unrouted must be one of {UNROUTED_POLICIES}, got {self.on_unrouted!r}")
        bad = sorted(set(self.routing.values()) - set(ATTRIBUTE_COLUMNS))
        if bad:
            raise ValueError(f"routing names unknown attribute columns: {bad}")
