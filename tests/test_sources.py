"""Reader options for relational sources and the declared schemas of file
sources."""

from __future__ import annotations

import pytest

from widekey.jobs.inputs import load_inputs
from widekey.sources.tables import JdbcTable, jdbc_read_options, mapping_subquery
from widekey.spec import ATTRIBUTE_SCHEMA, MAPPING_SCHEMA, TARGET_SCHEMA


def test_partitioned_jdbc_read_options():
    # A made-up connection for the test; nothing connects to it.
    src = JdbcTable("jdbc:postgresql://db.example/profiles", "profile_fields", {"user": "reader"},
                    partition_column="legacy_id", bounds=(1, 1_000_000), num_partitions=16)
    opts = jdbc_read_options(src, schema=ATTRIBUTE_SCHEMA)
    assert opts["dbtable"] == "profile_fields" and opts["user"] == "reader"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "legacy_id", "1", "1000000", "16")
    assert opts["customSchema"].startswith("legacy_id BIGINT, field_id INT, value STRING")


def test_partitioned_read_needs_bounds():
    src = JdbcTable("jdbc:x", "t", partition_column="legacy_id", num_partitions=4)
    with pytest.raises(ValueError):
        jdbc_read_options(src)


def test_crosswalk_projection_runs_in_the_database():
    sub = mapping_subquery("crosswalk")
    assert sub.startswith("(SELECT legacy_id, CAST(new_id AS TEXT) AS new_id, username FROM crosswalk)")
    src = JdbcTable("jdbc:x", "crosswalk")
    assert jdbc_read_options(src, dbtable=sub, schema=MAPPING_SCHEMA)["dbtable"] == sub


def test_file_sources_keep_declared_types(spark, data_dir):
    i = load_inputs(spark, f"{data_dir}/sf0.001")
    assert i.attributes.schema == ATTRIBUTE_SCHEMA
    assert [f.dataType for f in i.mapping.schema.fields] == [f.dataType for f in MAPPING_SCHEMA.fields]
    assert [f.name for f in i.profiles.schema.fields] == TARGET_SCHEMA.fieldNames()
    assert len(i.routing) == 6 and i.names[11] == "homeaddress" and i.names[3] == "address"
