"""Test the Bloom filter's one-sided error, and check unigram and n-gram scores against exact counts."""

import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from metercast.llm import bloom
from metercast.llm.ngram_model import train_ngram_model, with_ngram_scores
from metercast.llm.unigrams import count_tokens, compute_unigram_scores
from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sort_rows,
    documents,
    edge_case_documents,
    collect_dicts,
    with_clashing_columns,
)


def generate_sentences(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate synthetic texts from a Markov chain in which each word has three possible successors."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = [rng.randrange(40)]
        while len(words) < 60:
            words.append((words[-1] * 7 + rng.randrange(3)) % 40)
        rows.append((doc_id, " ".join(f"w{word}" for word in words)))
    return rows


def test_bloom_filter_has_no_false_negatives_and_rarely_overestimates():
    keys = bloom.mix64(np.arange(1, 40_001, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.7, 20_000)
    page = bloom.build_page(keys[:20_000], counts)
    estimates = bloom.dequantize_counts(
        bloom.LogFrequencyFilter(page, np.array([0, len(page)])).levels(keys)
    )
    assert (estimates[:20_000] > 0.8 * counts).all()
    assert (
        (estimates[:20_000] > 1.25 * counts).mean()
        < 0.02
        > (estimates[20_000:] > 0).mean()
    )


@pytest.mark.parametrize("broadcast_words", [10**5, 30, 0])
def test_unigram_scores_are_exact(spark, broadcast_words):
    training = edge_case_documents()[:8] * 2
    counts = Counter(token for _, text in training for token in plain.tokenize(text))
    docs_df = with_clashing_columns(documents(spark, edge_case_documents()), "n_known")
    docs_df = docs_df.withColumn("copy", docs_df["text"])
    actual = collect_dicts(
        compute_unigram_scores(
            docs_df, count_tokens(documents(spark, training)), broadcast_words
        )
    )
    assert sort_rows((row["doc_id"], row["copy"]) for row in actual) == sort_rows(
        edge_case_documents()
    )
    for row in actual:
        expected = plain.unigram_score(row["copy"], counts)
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected, rel=1e-10
        )
    assert_extra_columns_preserved(actual)


def test_held_out_scores_approximate_exact_model_and_beat_unigram_baseline(spark):
    training = generate_sentences(0, 300)
    held_out = generate_sentences(1, 20)
    unigrams = Counter(token for _, text in training for token in plain.tokenize(text))
    bigrams = Counter(
        pair
        for _, text in training
        for pair in pairwise([" end ", *plain.tokenize(text)])
    )
    total = unigrams.total() + 0.5 * (len(unigrams) + 1)

    model = train_ngram_model(documents(spark, training))
    for row in collect_dicts(
        with_ngram_scores(documents(spark, held_out), model, prior_weight=20)
    ):
        pairs = pairwise([" end ", *plain.tokenize(row["text"])])
        exact_score = sum(
            log10(
                (bigrams[a, b] + 20 * (unigrams[b] + 0.5) / total) / (unigrams[a] + 20)
            )
            for a, b in pairs
        )
        assert row["score"] == pytest.approx(exact_score, rel=0.1)
        assert row["score"] > plain.unigram_score(row["text"], unigrams)[2] / 2


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_when_filter_is_too_large_to_broadcast(spark, monkeypatch, order):
    monkeypatch.setattr("metercast.llm.ngram_model._NGRAMS_PER_PAGE", 500)
    model = train_ngram_model(documents(spark, edge_case_documents()[:10]), order)
    docs_df = with_clashing_columns(documents(spark, edge_case_documents()), "score")
    broadcast_rows = collect_dicts(with_ngram_scores(docs_df, model))
    assert model.n_pages > 3
    assert sort_rows(
        collect_dicts(
            with_ngram_scores(docs_df.repartition(2), model, broadcast_bytes=0)
        )
    ) == sort_rows(broadcast_rows)
    assert sort_rows(
        (row["doc_id"], row["text"]) for row in broadcast_rows
    ) == sort_rows(edge_case_documents())
    assert all(row["score"] < 0 for row in broadcast_rows)
    assert_extra_columns_preserved(broadcast_rows)


def test_multi_stage_shuffle_does_not_change_filter_or_scores(spark, monkeypatch):
    monkeypatch.setattr("metercast.llm.ngram_model._NGRAMS_PER_PAGE", 500)
    monkeypatch.setattr("metercast.llm.blocks.BLOCK_BYTES", 1500)
    docs_df = documents(spark, generate_sentences(0, 40))
    direct_model = train_ngram_model(docs_df)
    multi_stage_model = train_ngram_model(docs_df, fan_out=4)
    assert direct_model.n_pages > 4 and sorted(
        multi_stage_model.pages.collect()
    ) == sorted(direct_model.pages.collect())
    actual = collect_dicts(
        with_ngram_scores(docs_df, multi_stage_model, broadcast_bytes=0, fan_out=4)
    )
    assert sort_rows(actual) == sort_rows(
        collect_dicts(with_ngram_scores(docs_df, direct_model))
    )


def test_empty_tables(spark):
    model = train_ngram_model(documents(spark, []))
    assert (
        compute_unigram_scores(
            with_ngram_scores(documents(spark, []), model), model.vocabulary
        ).count()
        == 0
    )
    scored_df = compute_unigram_scores(
        with_ngram_scores(documents(spark, [(1, "a b")]), model), model.vocabulary
    )
    assert collect_dicts(scored_df) == [
        {
            "doc_id": 1,
            "score": 0,
            "n_tokens": 3,
            "n_known": 0,
            "base_score": pytest.approx(0),
        }
    ]
