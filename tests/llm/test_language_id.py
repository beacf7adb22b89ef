"""Test CRF forward-backward against exhaustive enumeration, and held-out accuracy on synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from metercast.llm.crf import LinearChainCRF, SequenceBatch
from metercast.llm.language_id import (
    WORD_BYTE_PATTERN,
    _build_sequences,
    filter_by_language_confidence,
    train_language_model,
    with_languages,
)
from metercast.llm.words import split_words
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sort_rows,
    documents,
    edge_case_documents,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ka lo mi an su er in",
    "bb": "sch ung ei an ßo er in",
    "cc": "eau oi que an vé er in",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    edge_cases = [(None, "unlabelled"), ("dd", None), ("ee", "123"), rows[0]]
    return with_clashing_columns(
        spark.createDataFrame(rows + edge_cases, "lang string, text string"),
        "draw",
        "rank",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, docs_per_language=40)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 5, 1, 4])
    codes = rng.integers(0, 4, lengths.sum())
    marginals = np.zeros((len(codes), 3))
    transitions = np.zeros((3, 3))
    for positions in np.split(np.arange(len(codes)), lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        words = codes[positions]
        potentials = np.exp(
            [
                crf.weights[p, words].sum() + crf.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, potentials / potentials.sum()):
            marginals[positions, path] += probability
            for pair in pairwise(path):
                transitions[pair] += probability
    actual = crf.forward_backward(
        SequenceBatch(codes, lengths, np.arange(4), np.arange(4))
    )
    np.testing.assert_allclose(actual[0], marginals, atol=1e-5)
    np.testing.assert_allclose(actual[1], transitions, atol=1e-5)


def reference_marginals(crf: LinearChainCRF, sequence: SequenceBatch) -> np.ndarray:
    """Compute the marginals of one sequence by running forward-backward word by word in log space."""
    scores = np.stack(
        [
            np.bincount(sequence.words, weights[sequence.features])
            for weights in crf.weights
        ]
    ).T[sequence.codes]
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for pos in range(1, len(scores)):
        forward[pos] += np.logaddexp.reduce(
            forward[pos - 1, :, None] + crf.transitions, axis=0
        )
        backward[-pos - 1] = np.logaddexp.reduce(
            crf.transitions + scores[-pos] + backward[-pos], axis=1
        )
    return np.exp(forward + backward - np.logaddexp.reduce(forward[-1]))


def test_evidence_propagates_through_long_sequence_with_strong_self_transitions():
    crf = LinearChainCRF(np.array([[0.0, 3], [0, 0]]), np.array([[0.0, -9], [-9, 0]]))
    sequence = SequenceBatch(
        np.eye(1, 3000, 1000, dtype=int)[0],
        np.array([3000]),
        np.arange(2),
        np.arange(2),
    )
    expected = reference_marginals(crf, sequence)
    assert min(expected[0, 0], expected[-1, 0]) > 0.7
    np.testing.assert_allclose(crf.forward_backward(sequence)[0], expected, atol=1e-4)


def test_scores_match_full_sequence_forward_backward(spark, model):
    ambiguous_text = " an er in" * 170
    rows = [
        (
            n,
            generate_text(n, 9, syllables)
            + ambiguous_text
            + generate_text(n, 300, "ka sch oi"),
        )
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    for row in collect_dicts(with_languages(documents(spark, rows, 1), model)):
        sequence = _build_sequences(
            split_words(pa.array([row["text"]]), WORD_BYTE_PATTERN), model.lexicon
        )
        mean_marginals = reference_marginals(model.field, sequence).mean(axis=0)
        assert row["lang_pred"] == model.languages[mean_marginals.argmax()]
        assert row["lang_score"] == pytest.approx(mean_marginals.max(), abs=1e-6)


def test_classifies_held_out_texts_correctly(spark, model):
    languages = list(SYLLABLES) * 40
    rows = [
        (n, generate_text(1000 + n, 15, SYLLABLES[lang]))
        for n, lang in enumerate(languages)
    ]
    actual = collect_dicts(with_languages(documents(spark, rows), model))
    assert model.languages == list(SYLLABLES)
    assert all(
        row["lang_pred"] == languages[row["doc_id"]] and 0.8 < row["lang_score"] <= 1
        for row in actual
    )


def test_locates_language_switch(spark, model):
    text = f"{generate_text(500, 400, SYLLABLES['bb'])} {generate_text(501, 100, SYLLABLES['aa'])}"
    [actual] = collect_dicts(with_languages(documents(spark, [(1, text)]), model))
    assert [run["lang"] for run in actual["lang_runs"]] == ["bb", "aa"]
    assert [run["n_words"] for run in actual["lang_runs"]] == pytest.approx(
        [400, 100], abs=3
    )
    assert (actual["lang_pred"], actual["lang_score"]) == (
        "bb",
        pytest.approx(0.8, abs=0.02),
    )


def test_training_is_independent_of_row_order(labelled, model):
    retrained_model = train_language_model(
        labelled.orderBy(desc("text")).repartition(5), docs_per_language=40
    )
    np.testing.assert_array_equal(retrained_model.field.weights, model.field.weights)


def test_edge_cases_are_undetermined_only_when_text_has_no_letters(spark, model):
    rows = [*edge_case_documents(), (30, "12 + 3 — ½ 😀")]
    actual = collect_dicts(
        with_languages(
            with_clashing_columns(documents(spark, rows), "lang_pred"), model
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(rows)
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in SYLLABLES, row["lang_score"] > 0) == (
            has_letter,
            has_letter,
        )
    assert_extra_columns_preserved(actual)


def test_predictions_on_sliced_batch_match_standalone_batch(model):
    texts = [
        generate_text(700, 300, SYLLABLES["aa"]),
        "½",
        None,
        generate_text(701, 30, SYLLABLES["cc"]),
    ]
    assert model.predict(pa.array(texts)[1:]) == model.predict(pa.array(texts[1:]))
    assert model.predict(pa.array(texts)[3:]).field("lang_pred").to_pylist() == ["cc"]


def test_filter_keeps_only_texts_in_one_or_two_known_languages(spark, model):
    parts = [generate_text(600, 50, syllables) for syllables in SYLLABLES.values()]
    rows = [
        (1, parts[0]),
        (2, " ".join(parts[:2])),
        (3, " ".join(parts)),
        (4, None),
        (5, "404"),
    ]
    gibberish = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz    ", k=400)
    )
    rows += [(6, "это просто русский текст"), (7, "这是一段中文"), (8, gibberish)]
    assert sorted(
        row["doc_id"]
        for row in collect_dicts(
            filter_by_language_confidence(documents(spark, rows), model)
        )
    ) == [1, 2]


def test_empty_tables(spark, labelled, model):
    assert collect_dicts(with_languages(documents(spark, []), model)) == []
    [actual] = collect_dicts(
        with_languages(
            documents(spark, [(1, "word")]), train_language_model(labelled.limit(0))
        )
    )
    assert (actual["lang_pred"], actual["lang_score"], actual["lang_runs"]) == (
        "und",
        0,
        [],
    )
