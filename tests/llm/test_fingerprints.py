"""Test SimHash fingerprints and block-table Hamming search against reference implementations."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from metercast.llm.fingerprints import (
    fingerprint_to_hex,
    choose_block_count,
    fingerprint_texts,
    find_hamming_neighbours,
    simhash_similarity,
    with_neighbour_counts,
)
from metercast.llm.pigeonhole import choose_partition_count
from metercast.llm.revisions import compare_revisions
from tests.llm import plain
from tests.llm.corpus import (
    sort_rows,
    documents,
    edge_case_documents,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)


def weighted_simhash(text: str | None) -> int:
    counts = Counter(map(" ".join, plain.runs(plain.words((text or "").lower()), 3)))
    return plain.simhash(
        {term: count * min(len(term.encode()), 32) for term, count in counts.items()}
    )


def clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, including duplicates, within a few bits of one of three cluster centres."""
    rng = random.Random(0)
    centres = [0, rng.getrandbits(64), 2**64 - 1]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(count)
    ]
    return [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]


def test_fingerprints_match_weighted_simhash(spark):
    docs_df = with_clashing_columns(documents(spark, edge_case_documents())).withColumn(
        "term", col("text")
    )
    actual = collect_dicts(
        fingerprint_texts(docs_df, ["doc_id", "term"]).withColumn(
            "fingerprint", fingerprint_to_hex(col("fingerprint"))
        )
    )
    expected = [
        (doc_id, text, f"{weighted_simhash(text):016x}")
        for doc_id, text in set(edge_case_documents())
    ]
    assert sort_rows(tuple(row.values()) for row in actual) == sort_rows(expected)


def test_similarity_decreases_with_less_text_overlap(spark):
    original_words = generate_text(1, 1000).split()
    other_words = generate_text(2, 1000).split()
    rows = [
        (n_shared, " ".join(original_words[:n_shared] + other_words[n_shared:]))
        for n_shared in (1000, 980, 600, 0)
    ]
    original_fingerprint = lit((weighted_simhash(rows[0][1]) + 2**63) % 2**64 - 2**63)
    fingerprints_df = fingerprint_texts(documents(spark, rows))
    similarities = dict(
        fingerprints_df.select(
            "doc_id", simhash_similarity(col("fingerprint"), original_fingerprint)
        ).collect()
    )
    assert (
        1
        == similarities[1000]
        >= similarities[980]
        > similarities[600]
        > similarities[0]
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_members"), [(3, 5, 512), (3, 4, 16), (0, 1, 512)]
)
def test_hamming_search_returns_each_neighbour_once(
    spark, radius, blocks, tile_members
):
    values = clustered_fingerprints(400)
    counts = Counter(values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    actual = collect_dicts(
        find_hamming_neighbours(fingerprints_df, radius, blocks, tile_members)
    )
    neighbour_rows = [
        (row["fingerprint"], *neighbour.values())
        for row in actual
        for neighbour in row["neighbours"]
    ]
    assert sort_rows(neighbour_rows) == sort_rows(
        (a, b, counts[b])
        for a in counts
        for b in counts
        if plain.hamming_distance(a, b) <= radius
    )
    assert max(len(row["neighbours"]) for row in actual) <= 2 * tile_members


def test_neighbour_counts_include_duplicates_and_preserve_other_columns(spark):
    fingerprints_df = spark.createDataFrame(
        [(0, 1), (0, 1), (7, 2), (15, 3), (None, 4)], "fingerprint long, key int"
    )
    counts_df = with_neighbour_counts(
        fingerprints_df.withColumn("n_near", lit("extra"))
    )
    assert sort_rows(map(tuple, counts_df.collect())) == sort_rows(
        [(0, 1, 2), (0, 1, 2), (7, 2, 3), (15, 3, 1), (None, 4, None)]
    )


def test_empty_table_has_no_fingerprints(spark):
    assert with_neighbour_counts(fingerprint_texts(documents(spark, []))).count() == 0


def test_rejects_too_few_blocks(spark):
    with pytest.raises(ValueError, match="blocks"):
        find_hamming_neighbours(spark.range(1).toDF("fingerprint"), radius=3, blocks=3)


def test_key_width_increases_with_corpus_size():
    corpus_sizes = (10**5, 5 * 10**8, 5 * 10**10)
    assert [choose_block_count(size, 3) for size in corpus_sizes] == [4, 5, 6]
    assert [choose_partition_count(size, 4) for size in corpus_sizes] == [3, 3, 2]


def test_compares_all_revisions_including_duplicates_and_null_ids(spark):
    docs = edge_case_documents()
    schema = "doc_id long, text string, edited_text string, next_text string"
    rows = [
        (doc_id, text, text and text[: len(text) // 2], next_text)
        for (doc_id, text), (_, next_text) in zip(docs, docs[::-1])
    ]
    revisions_df = with_clashing_columns(
        spark.createDataFrame(rows, schema), "n_chars", "is_edited"
    )
    hashes = {text: weighted_simhash(text) for row in rows for text in row[1:3]}
    expected = []
    for doc_id, text, edited, next_text in rows:
        similarities = [
            1 - plain.hamming_distance(hashes[text], hashes[other]) / 64
            for other in (edited, next_text)
        ]
        n_near = (
            sum(
                plain.hamming_distance(hashes[text], hashes[row[1]]) <= 3
                for row in rows
            )
            - 1
        )
        digests = (
            sha256((edited or "").encode()).hexdigest(),
            f"{hashes[text]:016x}",
            f"{hashes[edited]:016x}",
        )
        expected.append((doc_id, len(text or ""), *digests, *similarities, n_near))
    assert sort_rows(
        tuple(row.values()) for row in collect_dicts(compare_revisions(revisions_df))
    ) == sort_rows(expected)
