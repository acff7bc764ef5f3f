"""The approximate profiles against exact counts and ranks computed here."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from widekey.jobs import reports
from widekey.jobs.inputs import load_inputs


def test_cardinality_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.field_id: r for r in reports.field_cardinality_estimates(spark, folder).collect()}
    a = load_inputs(spark, folder).attributes.where(F.col("field_id").isNotNull())
    exact = a.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("legacy_id").alias("ids"),
        F.count_distinct("value").alias("vals"),
    ).collect()
    assert set(got) == {r.field_id for r in exact}
    for r in exact:
        g = got[r.field_id]
        assert g.row_count == r.n
        assert abs(g.approx_legacy_ids - r.ids) <= 0.05 * r.ids
        assert abs(g.approx_values - r.vals) <= 0.05 * r.vals


def test_length_quantiles_meet_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    i = load_inputs(spark, folder)
    got = {r.target_col: r for r in reports.value_length_quantiles(spark, folder).collect()}
    rows = (
        i.attributes.dropDuplicates(["seq"])
        .where(F.col("field_id").isin(sorted(i.routing)) & F.col("value").isNotNull())
        .select("field_id", F.length("value").alias("n"))
        .collect()
    )
    lengths: dict[str, list[int]] = {}
    for r in rows:
        lengths.setdefault(i.routing[r.field_id], []).append(r.n)
    assert set(got) == set(lengths)
    for col, values in lengths.items():
        values.sort()
        total = len(values)
        assert got[col].n_values == total
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            length = getattr(got[col], name)
            at_most = bisect.bisect_right(values, length) / total
            below = bisect.bisect_left(values, length) / total
            assert at_most >= q - 0.01 and below <= q + 0.01, (col, name, length)
