"""Test positional index search against brute-force matching of every window at every position."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from metercast.llm.decontamination import measure_contamination, drop_contaminated
from metercast.llm.positional_index import build_index, read_index, search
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

# Synthetic benchmark: a passage from the edge-case documents, short, empty and duplicate items, and a null ID.
BENCHMARK_ITEMS = [
    (10, generate_text(2, 25)),
    (9, "two, words!"),
    (9, "two, words!"),
    (3, None),
    (4, "?!"),
    (None, "one"),
    (5, generate_text(99, 30)),
]


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_report(
    rows: list[tuple], items: list[tuple], window: int, slop: int
) -> list[tuple]:
    report = []
    for doc_id, text in rows:
        n_words, n_hit, item_ids = plain.contamination(text, items, window, 0)
        report.append(
            (
                doc_id,
                n_words,
                n_hit,
                plain.contamination(text, items, window, slop)[1],
                item_ids,
            )
        )
    return sort_rows(report)


def test_edge_cases_match_brute_force(spark):
    index = build_index(with_clashing_columns(documents(spark, edge_case_documents())))
    actual = collect_dicts(
        measure_contamination(
            index, with_clashing_columns(make_benchmark_df(spark, BENCHMARK_ITEMS))
        )
    )
    assert sort_rows(tuple(row.values()) for row in actual) == expected_report(
        edge_case_documents(), BENCHMARK_ITEMS, 10, 2
    )
    assert {row["doc_id"] for row in actual if row["n_hit"]} == {4, -5, 14, 15}


def test_dense_hits_across_many_segments_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randint(0, 40))))
        for n in range(150)
    ]
    items = [(n, "-".join(rng.choices("ABCD", k=rng.randint(3, 9)))) for n in range(12)]
    index = build_index(documents(spark, rows), segment_bytes=700)
    report_df = measure_contamination(
        index, make_benchmark_df(spark, items), window=5, slop=1
    )
    assert sort_rows(
        tuple(row.values()) for row in collect_dicts(report_df)
    ) == expected_report(rows, items, 5, 1)


def test_persisted_index_finds_slop_matches_across_query_blocks(spark, tmp_path):
    rows = [
        (1, "x a b c d y"),
        (2, "a b inserted c d"),
        (3, "a b"),
        (4, "c d"),
        (5, "p q r s"),
    ]
    build_index(documents(spark, rows, partitions=1), str(tmp_path / "index"))
    benchmark_df = make_benchmark_df(
        spark, [(1, "a b c d"), (2, "p q r s"), (3, "d c b a")]
    )
    matches_df = search(
        read_index(spark, str(tmp_path / "index")),
        benchmark_df,
        window=4,
        slop=1,
        query_block_bytes=25,
    )
    assert sort_rows(map(tuple, matches_df.drop("text_key").collect())) == [
        (1, "1", 1, 5, False),
        (1, "1", 1, 5, True),
        (2, "1", 0, 5, False),
        (5, "2", 0, 4, False),
        (5, "2", 0, 4, True),
    ]


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "two words"),
        (1, "clean"),
        (None, "one"),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    actual = collect_dicts(
        drop_contaminated(
            with_clashing_columns(documents(spark, rows)),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(
        [rows[1], *rows[3:]]
    )
    assert_extra_columns_preserved(actual)


def test_empty_tables(spark):
    assert (
        measure_contamination(
            build_index(documents(spark, [])), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    report_df = measure_contamination(
        build_index(documents(spark, [(1, "one"), (2, None)])),
        make_benchmark_df(spark, []),
    )
    assert report_df.agg(count("*"), F.sum("n_words"), F.sum("n_near")).first() == (
        2,
        1,
        0,
    )
