"""Tests for skew handling: a hot key with a third of all rows must be spread across tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from metercast.operators.skew import (
    prefilter_by_keys,
    skew_aware_join,
    with_distributed_row_number,
)
from metercast.session import get_shared_dir
from tests.comparing import to_sorted_pandas


@pytest.fixture
def facts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")


def max_hot_key_share(df) -> float:
    counts = (
        to_sorted_pandas(df.withColumn("task", spark_partition_id()), "id")
        .query("key == 0")
        .task.value_counts()
    )
    return counts.max() / counts.sum()


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("10MB", True), ("100", False), ("-1", False)]
)
def test_skew_aware_join_broadcasts_only_below_threshold(
    spark, facts, configure, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    joined_df = skew_aware_join(
        facts,
        spark.range(40).selectExpr("id AS key", "id + 1 AS value"),
        ["key"],
        ["id"],
        "left",
    )
    result_pdf = to_sorted_pandas(joined_df, "id")
    assert list(result_pdf.id) == list(range(3000))
    assert result_pdf.value.equals((result_pdf.key + 1).where(result_pdf.key < 40))
    assert (
        "SortMergeJoin" not in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert max_hot_key_share(joined_df) < 0.4


@pytest.mark.parametrize(("limit", "is_broadcast"), [("20000", True), ("9000", False)])
def test_size_estimate_accounts_for_nested_types(
    spark, facts, configure, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    struct_expr = "struct(array_repeat(id, 1000) AS `a.b`, map('k', repeat('x', 1000)) AS c, CAST(NULL AS binary) AS d)"
    joined_df = skew_aware_join(
        facts,
        spark.range(1).selectExpr("id AS key", f"{struct_expr} AS value"),
        ["key"],
        ["id"],
        "left",
    )
    assert (
        "_salt" not in joined_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_skew_aware_join_salts_only_hot_key(spark, facts, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = skew_aware_join(
        facts, spark.range(50).toDF("key"), ["key"], ["id"]
    ).withColumn("task", spark_partition_id())
    partitions_per_key = to_sorted_pandas(joined_df, "id").groupby("key").task.nunique()
    assert partitions_per_key[0] > 3 and set(partitions_per_key.drop(0)) == {1}


@pytest.mark.parametrize("groups", [["key"], []])
def test_distributed_row_number_matches_window_and_splits_large_groups(facts, groups):
    numbered_df = with_distributed_row_number(
        facts.withColumn("order", xxhash64("id")), groups, ["order"], "place"
    )
    result_pdf = to_sorted_pandas(numbered_df, "order")
    assert list(result_pdf.place) == list(
        result_pdf.groupby(groups or (lambda _: 0)).cumcount() + 1
    )
    assert max_hot_key_share(numbered_df) < 0.8


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    facts_df = spark.range(20_000).selectExpr("string(id) AS key", "id")
    keys_df = spark.range(0, 20_000, 50).selectExpr("string(id) AS key")
    filtered_df = prefilter_by_keys(
        facts_df.withColumn("task", spark_partition_id()), keys_df
    )
    result_pdf = to_sorted_pandas(
        filtered_df.where(col("task") == spark_partition_id()), "id"
    )
    assert set(range(0, 20_000, 50)) <= set(result_pdf.id) and len(result_pdf) < 1000
