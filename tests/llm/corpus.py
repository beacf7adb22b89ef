"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = (
    "row",
    "words",
    "term",
    "hash",
    "key",
    "table",
    "block",
    "address",
    "document",
    "text_key",
    "fingerprint",
    "number",
    "part",
    "found",
    "position",
    "piece",
    "count",
    "tie",
    "place",
    "_id",
    "_range",
    "_salt",
    "a.b",
    "a`b",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ter an su vé ßo 語 Ra"
) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return documents that cover edge cases.

    Includes exact and near duplicates, shared passages, nulls, empty and long texts, and duplicate rows and IDs.
    """
    base_text = generate_text(1, 400)
    passage = generate_text(2, 60)
    return [
        (7, base_text),
        (3, base_text),
        (9, base_text + " fin"),
        (4, f"{generate_text(3, 50)}\n{passage}\t{generate_text(4, 30)}"),
        (-5, f"{generate_text(5, 20)} {passage.upper()} {passage}"),
        (11, None),
        (12, ""),
        (13, " \n\t "),
        (14, "one"),
        (15, "Two  WORDS\x0b"),
        (16, generate_text(6, 30_000)),
        (17, "a" * 3000),
        (18, "a" * 70 + "ab" * 200),
        (19, generate_text(7, 40)),
        (19, generate_text(7, 40)),
        (20, generate_text(8, 40)),
        (20, generate_text(9, 40)),
        (None, generate_text(10, 40)),
        (None, base_text),
        (None, None),
        (2**62, "İstanbul K 😀 é x y \x00 \x1c end."),
    ]


def documents(
    spark: SparkSession, rows: list[Document], partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame from the given rows."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names could collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the columns added by :func:`with_clashing_columns` are unchanged."""
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"extra"}


def sort_rows(rows) -> list:
    """Sort rows deterministically for comparison, preserving duplicates."""
    return sorted(rows, key=repr)
