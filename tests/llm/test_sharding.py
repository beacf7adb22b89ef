"""Tests for jump consistent hashing against the published algorithm, and for shard and slot invariants."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from metercast.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sort_rows,
    documents,
    edge_case_documents,
    collect_dicts,
    with_clashing_columns,
)


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(random.Random(seed).getrandbits(64) - 2**63 for seed in range(300)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = dict(keys_df.select("key", jump_hash(col("key"), shards)).collect())
    assert actual == {key: plain.jump_hash(key % 2**64, shards) for key in keys}


def test_adding_shard_moves_keys_only_to_new_shard_and_stays_balanced(spark):
    pairs = (
        spark.range(20_000)
        .select(shard_for_key(col("id"), 9), shard_for_key(col("id"), 10))
        .collect()
    )
    assert {after for before, after in pairs if after != before} == {9}
    assert all(
        1850 < size < 2150 for size in Counter(after for _, after in pairs).values()
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_input_order(spark):
    actual = collect_dicts(
        assign_shards(
            with_clashing_columns(
                documents(spark, edge_case_documents()), "shard", "slot"
            ),
            3,
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(
        edge_case_documents()
    )
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(
        {row["doc_id"] for row in actual}
    )
    for shard, size in Counter(row["shard"] for row in actual).items():
        assert sorted(row["slot"] for row in actual if row["shard"] == shard) == list(
            range(size)
        )
    assert_extra_columns_preserved(actual)
    reordered_df = with_clashing_columns(
        documents(spark, edge_case_documents()[::-1], 5)
    )
    assert sort_rows(collect_dicts(assign_shards(reordered_df, 3))) == sort_rows(actual)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(documents(spark, edge_case_documents()), str(tmp_path / "shards"), 2)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    assert sort_rows(map(tuple, written_df.collect())) == sort_rows(
        edge_case_documents()
    )


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
