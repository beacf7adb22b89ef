"""Test pigeonhole search, connected components and near-duplicate grouping against brute force."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from metercast.llm.components import connected_components
from metercast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from metercast.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_similar_fingerprints,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sort_rows,
    documents,
    edge_case_documents,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)
from tests.llm.test_fingerprints import clustered_fingerprints


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    for query_costs, thresholds in zip(
        costs.transpose(1, 0, 2), allocate_thresholds(costs).T
    ):
        valid_allocations = [
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert thresholds.sum() == 4 - 3 + 1
        assert query_costs[range(3), thresholds + 1].sum() == pytest.approx(
            min(
                query_costs[range(3), allocation].sum()
                for allocation in valid_allocations
            )
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (4000, 64))
    bits[:, 1::4] = bits[:, [1]]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert list(range(1, 64, 4)) in [sorted(group) for group in groups]


@pytest.mark.parametrize(
    ("radius", "partitions", "tile_members"), [(4, 3, 512), (2, 5, 8)]
)
def test_finds_all_pairs_within_hamming_radius(spark, radius, partitions, tile_members):
    values = set(clustered_fingerprints(500))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    actual = collect_dicts(
        find_similar_fingerprints(fingerprints_df, radius, partitions, tile_members)
    )
    edges = {
        (row["node"], neighbour) for row in actual for neighbour in row["neighbours"]
    }
    assert edges == {
        (a, b)
        for a in values
        for b in values
        if b < a and plain.hamming_distance(a, b) <= radius
    }


def test_connected_components_resolve_long_chains_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 90)
    chains = [nodes[:70], nodes[70:]]
    edges = [(left, [right]) for chain in chains for left, right in pairwise(chain)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, neighbours array<long>").repartition(4)
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sort_rows(map(tuple, components_df.collect())) == sort_rows(expected)


def test_groups_match_brute_force(spark):
    fingerprints = {row: plain.shingle_simhash(row[1]) for row in edge_case_documents()}
    expected = []
    for (doc_id, _), fingerprint in fingerprints.items():
        group = plain.find_connected_component(
            fingerprint, set(fingerprints.values()), 4
        )
        member_ids = [
            other_id
            for (other_id, _), value in fingerprints.items()
            if value in group and other_id is not None
        ]
        expected.append((doc_id, fingerprint, min(member_ids, default=None)))
    actual = collect_dicts(
        find_near_duplicate_groups(
            with_clashing_columns(documents(spark, edge_case_documents()))
        )
    )
    assert sort_rows(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in actual
    ) == sort_rows(expected)
    assert {row["component_id"] for row in actual if row["doc_id"] in (3, 7, 9)} == {3}


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    base_text = generate_text(1, 900)
    duplicate_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    rows = [
        (5, base_text),
        (2, base_text + " fin"),
        (None, base_text),
        (8, duplicate_text),
        (8, duplicate_text),
        (None, unique_text),
        (6, None),
        (7, ""),
    ]
    actual = collect_dicts(
        drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(
        [rows[1], rows[3], rows[5], rows[6]]
    )
    assert_extra_columns_preserved(actual)


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
