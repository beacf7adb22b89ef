"""Test detection of periodic word runs against a brute-force search over every period."""

import random

import pyarrow as pa
import pytest

from metercast.llm.periodic_runs import RunFinder, summarize_runs, with_periodic_runs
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


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_nested_repeats(rng: random.Random, size: int) -> list[str]:
    """Generate nested repeats over a small vocabulary, often just below the minimum run length."""
    if size < 4:
        return rng.choices("abc", k=size + 1)
    unit = generate_nested_repeats(rng, size // rng.randint(3, 6))
    length = rng.randint(3, 5) * len(unit) + rng.randint(-1, 1)
    return (
        rng.choices("abcd", k=rng.randint(0, 4))
        + (unit * 6)[:length]
        + rng.choices("ab", k=rng.randint(0, 2))
    )


def collect_runs(
    finder: RunFinder, texts: list[list[str]]
) -> list[tuple[list, list[str]]]:
    results = finder.find(pa.array([" ".join(words) for words in texts])).to_pylist()
    return [
        (
            [tuple(run.values()) for run in row["runs"]],
            split(row["collapsed"]) if row["runs"] else words,
        )
        for row, words in zip(results, texts)
    ]


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (3, 3), (5, 40)])
def test_runs_match_brute_force(min_repeats, min_words):
    rng = random.Random(min_repeats)
    texts = [
        generate_nested_repeats(rng, rng.choice([5, 30, 100, 400])) for _ in range(80)
    ]
    expected = [
        plain.find_periodic_runs(words, min_repeats, min_words) for words in texts
    ]
    assert max(period for runs in expected for _, _, period in runs) > 128
    actual = collect_runs(RunFinder(min_repeats, min_words), texts)
    assert actual == [
        (runs, plain.collapse_runs(words, runs)) for words, runs in zip(texts, expected)
    ]


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_minimum_run_length_boundary_for_each_period(min_repeats):
    for period in [*range(2, 140), 511, 512, 513]:
        run = [str(word) for word in range(period)] * min_repeats
        actual = collect_runs(
            RunFinder(min_repeats), [run, run[1:], ["x", *run, "y"], run[:-1]]
        )
        assert [runs for runs, _ in actual] == [
            [(0, len(run), period)],
            [],
            [(1, len(run), period)],
            [],
        ]


def test_finds_run_in_input_prone_to_hash_collisions():
    thue_morse = ["ab"[pos.bit_count() % 2] for pos in range(8192)]
    assert collect_runs(RunFinder(), [thue_morse * 4])[0] == (
        [(0, 4 * 8192, 8192)],
        thue_morse,
    )


def test_searches_very_long_texts_without_truncation():
    unit = [str(word) for word in range(70_001)]
    actual = collect_runs(
        RunFinder(), [["a"] * 300_000, ["start", *unit * 4, *unit[:5]]]
    )
    assert actual == [
        ([(0, 300_000, 1)], ["a"]),
        ([(1, 280_009, 70_001)], ["start", *unit]),
    ]


def test_collapsing_preserves_whitespace_and_texts_without_runs(spark):
    repetitive_doc = (
        30,
        " Intro.\n\nla  li la li\tla li la li la\nOutro é é é é é é\n",
    )
    rows = [
        *edge_case_documents(),
        repetitive_doc,
        repetitive_doc,
        (31, "a a a"),
        (32, "a a a"),
        (33, "A a A a a A"),
    ]
    actual = collect_dicts(
        with_periodic_runs(with_clashing_columns(documents(spark, rows, 1), "runs"))
    )
    expected = [
        (
            doc_id,
            len(split(text)),
            " Intro.\n\nla  li\nOutro é\n" if doc_id == 30 else text,
        )
        for doc_id, text in rows
    ]
    assert sort_rows(
        (row["doc_id"], row["n_words"], row["collapsed"]) for row in actual
    ) == sort_rows(expected)
    assert_extra_columns_preserved(actual)


def test_summary_reports_earliest_longest_run(spark):
    rows = [row for row in edge_case_documents() if row[0] != 16]
    rows += [
        (30, "x " + "a b " * 4 + "c " * 8),
        (31, f"{generate_text(1, 9)} " * 7 + "end"),
        (None, "é " * 6),
    ]
    actual = [
        tuple(row.values())
        for row in collect_dicts(
            summarize_runs(with_clashing_columns(documents(spark, rows)))
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *plain.run_summary(split(text))) for doc_id, text in rows
    )
    assert (30, 2, 1, 8, 2, 4000) in [row[:6] for row in actual]
    assert collect_dicts(summarize_runs(documents(spark, []))) == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunFinder(min_repeats=2)
