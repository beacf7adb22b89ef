"""Test induced suffix sorting against naive sorting, and passage deduplication against a lookup of all windows."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metercast.llm.repeated_passages import remove_repeated_passages
from metercast.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sort_rows,
    documents,
    edge_case_documents,
    collect_dicts,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"aab", b"\xff", b"banana" * 4]), min_size=1
)


def outcome(rows: list[dict]) -> list[tuple]:
    return sort_rows(
        (
            row["doc_id"],
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept"],
        )
        for row in rows
    )


@settings(deadline=None, max_examples=200, database=None)
@given(st.binary(min_size=1) | REPETITIVE_BYTES.map(b"".join))
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[previous:], text[current:]]))
        for previous, current in pairwise(suffix_array)
    ]
    assert list(build_permuted_lcp(data, suffix_array)[suffix_array]) == [
        0,
        *expected_lcp,
    ]


def test_edge_cases_match_brute_force(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()), "kept", "n_bytes"
    )
    actual = collect_dicts(remove_repeated_passages(docs_df))
    assert outcome(actual) == sort_rows(
        plain.without_repeats(edge_case_documents(), 50)
    )
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowded_anchor"),
    [(50, 3000, 4), (8, 5000, 1000), (33, 10**6, 1)],
)
def test_sharding_and_anchor_skew_do_not_change_result(
    spark, length, block_bytes, crowded_anchor
):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé\0", k=rng.randint(1, 40))) for _ in range(25)]
    rows = [
        (rng.randrange(150), "".join(rng.choices(phrases, k=rng.randint(0, 12))))
        for _ in range(200)
    ]
    actual = collect_dicts(
        remove_repeated_passages(
            documents(spark, rows), length, block_bytes, crowded_anchor
        )
    )
    assert outcome(actual) == sort_rows(plain.without_repeats(rows, length))


def test_multi_stage_shuffle_does_not_change_result(spark):
    rng = random.Random(1)
    phrases = ["".join(rng.choices("abcé", k=rng.randint(20, 70))) for _ in range(60)]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(0, 6))))
        for doc_id in range(100)
    ]
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, rows), block_bytes=2500, fan_out=4)
    )
    assert sum(row["n_bytes"] for row in actual) > 4 * 2500
    assert outcome(actual) == sort_rows(plain.without_repeats(rows, 50))


def test_deduplicates_long_uniform_texts_across_chunks(spark):
    rows = [(1, "z" * 300_000), (2, "y" + "z" * 200_000 + "y"), (3, "z" * 49)]
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, rows, partitions=1))
    )
    assert outcome(actual) == [
        (1, [], b"z" * 300_000),
        (2, [(1, 200_001)], b"yy"),
        (3, [], b"z" * 49),
    ]


def test_passages_do_not_cross_document_boundaries(spark):
    left = "abcdefghijklmnopqrstuvwxyz0123"
    right = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    docs_df = documents(spark, [(1, left), (2, right), (3, left + right)], partitions=1)
    actual = collect_dicts(remove_repeated_passages(docs_df))
    assert not any(row["removed_spans"] for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert outcome(
        collect_dicts(remove_repeated_passages(documents(spark, rows)))
    ) == plain.without_repeats(rows, 50)
