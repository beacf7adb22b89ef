"""Detect and drop documents contaminated with benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from metercast.llm.documents import DOCUMENT_KEY, drop_documents
from metercast.llm.positional_index import build_index, indexed_documents, search

WINDOW_WORDS = 10
SLOP = 2


def _count_covered_words(condition: Column) -> Column:
    """Count the words in a document covered by at least one match that satisfies ``condition``."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    spans = sort_array(collect_set(when(condition, struct("start", "end"))))
    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["words"]


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, n_near, item_ids)`` for each row indexed by :func:`build_index`.

    ``n_hit`` counts the words covered by exact matches of ``window`` consecutive words from a benchmark item,
    or of the whole item if it is shorter. ``item_ids`` lists the ids of those items as sorted strings. ``n_near``
    also counts the words in near matches with up to ``slop`` inserted words.

    Null or empty text in either table has no words and matches nothing. Duplicate documents each get a row, with or
    without an id. Duplicate items count once, and an item with a null id can match but is not listed.
    Other columns are ignored. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    doc_key = struct(*DOCUMENT_KEY).alias("document")
    matches = search(index, benchmark, window, slop)
    match_stats = matches.groupBy(doc_key).agg(
        _count_covered_words(col("is_exact")).alias("n_hit"),
        _count_covered_words(lit(True)).alias("n_near"),
        sort_array(collect_set(when(col("is_exact"), col("item_id")))).alias(
            "item_ids"
        ),
    )
    report = (
        indexed_documents(index)
        .select(doc_key, "n_words")
        .join(match_stats, "document", "left")
        .fillna(0)
    )
    item_ids = coalesce("item_ids", array().cast("array<string>")).alias("item_ids")
    return report.select("document.doc_id", "n_words", "n_hit", "n_near", item_ids)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that :func:`measure_contamination` matches within ``slop``. Keep the rest as is, including duplicates."""
    return drop_documents(docs, search(build_index(docs), benchmark, window, slop))
