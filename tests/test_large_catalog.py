"""A field catalog too large for literals gives the results of a small one."""

from __future__ import annotations

import dataclasses

import pytest
from compare import spark_rows

from widekey.functions.expressions import load_catalog
from widekey.jobs.inputs import load_inputs
from widekey.operators import attributes as attr
from widekey.operators.crosswalk import pairs
from widekey.operators.writes import unrouted_fields


def test_a_catalog_joined_as_a_table_gives_the_same_rows(spark, data_dir):
    small = load_inputs(spark, f"{data_dir}/sf0.001")
    large = dataclasses.replace(small, catalog=load_catalog(small.fields, max_rows=2))
    assert large.catalog is None and large.routing == small.routing
    jobs = [
        lambda i: attr.decode_fields(i.attributes, i.names),
        lambda i: attr.attribute_map(i.attributes, i.names),
        lambda i: attr.pivot_dictionary_fields(i.attributes, i.names, columns=["address"]),
        lambda i: unrouted_fields(pairs(i.mapping, i.profiles), i.attributes, i.routing, i.names),
    ]
    for job in jobs:
        assert spark_rows(job(large)) == spark_rows(job(small))
    with pytest.raises(ValueError, match="choose the columns"):
        attr.pivot_dictionary_fields(large.attributes, large.names)


@pytest.mark.parametrize("odd", [None, 3])
@pytest.mark.parametrize("max_rows", [1, 100])
def test_null_and_repeated_field_ids_are_refused(spark, odd, max_rows):
    rows = [(3, "address", None), (4, "city", "city"), (odd, "other", None)]
    with pytest.raises(ValueError, match="unique"):
        load_catalog(spark.createDataFrame(rows, "field_id bigint, attr_name string, target_col string"), max_rows)
