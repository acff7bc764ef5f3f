"""Shape of the physical plans: pushdown, no Python, no cartesian product,
attributes reduced per account before the joins."""

from __future__ import annotations

import pytest

from widekey.jobs import reports
from widekey.operators.ordering import clustered_order


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    "job",
    [reports.patched_target, reports.overwritten_target, reports.changed_rows, reports.unroutable_rows,
     reports.last_writes, reports.progress_counts, reports.untouched, reports.numbered_pairs],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_cartesian(spark, sf, job):
    text = plan_text(job(spark, sf))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_routing_reaches_the_scan(spark, sf):
    text = plan_text(reports.patched_target(spark, sf))
    assert "PushedFilters: [In(field_id" in text


def test_attribute_rows_are_reduced_before_the_joins(spark, sf):
    text = plan_text(reports.patched_target(spark, sf))
    # Partial aggregation by legacy id sits directly above the attribute scan.
    assert "partial_max_by" in text
    scan = text.index("profile_fields.parquet")
    assert text.rfind("partial_max_by", 0, scan) != -1


def test_single_account_filter_is_pushed(spark, sf):
    text = plan_text(reports.user_attributes(spark, sf))
    assert "EqualTo(legacy_id,1000)" in text
    text = plan_text(reports.user_profiles(spark, sf))
    assert "EqualTo(userid," in text


def test_numbering_keeps_rows_out_of_a_single_partition(spark, sf):
    text = plan_text(reports.numbered_pairs(spark, sf))
    # The only single-partition exchange carries one count per partition and
    # feeds the broadcast prefix offsets; the numbered rows never pass it.
    assert text.count("Exchange SinglePartition") == 1
    broadcast = text.index("BroadcastExchange")
    assert text.index("Exchange SinglePartition") > broadcast
    assert "partial_count" in text[broadcast:]


def test_a_key_holding_a_third_of_the_rows_is_split(spark):
    from pyspark.sql import functions as F

    from widekey.operators.writes import attribute_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256KB",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000 + 1).cast("bigint")
        attrs = spark.range(600_000).select(
            hot.alias("legacy_id"), F.lit(5018).alias("field_id"), F.repeat(F.lit("x"), 40).alias("value"),
            F.col("id").alias("seq"),
        )
        pairs = spark.range(1, 5001).select(
            F.col("id").alias("legacy_id"), F.lit("u").alias("userid"), F.col("id").cast("string").alias("username")
        ).union(spark.createDataFrame([(0, "svc", "svc")], "legacy_id bigint, userid string, username string"))
        joined = attribute_join(pairs, attrs)
        rows = joined.collect()
        assert len(rows) == 600_000
        assert "SortMergeJoin(skew=true)" in plan_text(joined)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_unroutable_rows_of_one_account_are_dealt_to_many_tasks(spark):
    from pyspark.sql import functions as F

    from widekey.operators.writes import unrouted_fields

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(7).cast("bigint")
        attrs = spark.range(2000).select(
            hot.alias("legacy_id"), F.lit(5018).alias("field_id"), F.lit("x").alias("value"),
            F.col("id").alias("seq"), F.lit("2020-01-01").cast("timestamp").alias("loaded_at"),
        )
        pairs = spark.createDataFrame([(7, "u", "a"), (7, "u", "b")], "legacy_id bigint, userid string, username string")
        found = unrouted_fields(pairs, attrs.union(attrs), {2: "department"}, {5018: "counter"})
        per_task = found.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in per_task) == 1900
        assert max(r["count"] for r in per_task) < 1900
        assert "Sort [legacy_id" not in plan_text(found)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_rows_are_dealt_to_batch_folders_without_a_sort(spark):
    from widekey.plans.job import unsorted_folders

    spark.sql("CREATE TABLE dealt_rows (id BIGINT, batch INT) USING parquet PARTITIONED BY (batch)")
    insert = "EXPLAIN INSERT INTO dealt_rows SELECT id, CAST(id % 4 AS INT) FROM range(100)"
    try:
        before = spark.sql(insert).first()[0]
        with unsorted_folders(spark):
            inside = spark.sql(insert).first()[0]
        assert "Sort [" in before and "Sort [" not in inside
        assert spark.sql(insert).first()[0].count("Sort [") == before.count("Sort [")
    finally:
        spark.sql("DROP TABLE dealt_rows")


def test_lengths_are_filtered_and_narrowed_before_repeats_go(spark, sf):
    text = plan_text(reports.value_length_quantiles(spark, sf))
    assert "PushedFilters: [In(field_id" in text
    for job in (reports.value_length_quantiles, reports.field_profile):
        # The first shuffle carries lengths and flags instead of values.
        aggregate = plan_text(job(spark, sf)).split("HashAggregate(keys=[")[-1].split("]")[0]
        assert "length" in aggregate and "value#" not in aggregate


def test_clustered_order_shuffles_once_and_writes_join_the_target_once(spark, sf):
    profiles = spark.read.parquet(f"{sf}/work_profiles.parquet")
    assert plan_text(clustered_order(profiles)).count("Exchange") == 1
    assert plan_text(reports.rekeyed_writes(spark, sf)).count("work_profiles.parquet") == 1
