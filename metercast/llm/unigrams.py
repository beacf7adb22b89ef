"""Exact corpus token counts, and unigram scores used as a baseline for higher-order models."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
)

from metercast.llm.documents import pack_other_columns
from metercast.llm.memory import release_memory
from metercast.llm.ragged import to_list_array, sizes_to_offsets, to_struct_array
from metercast.llm.words import (
    TokenizedTexts,
    get_most_frequent_words,
    apply_text_udf,
    split_words,
    iter_text_chunks,
)
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize_wide

WORD_BYTE_PATTERN = rb"[^\x20\x09-\x0D]"
END_TOKEN = ""
PSEUDO_COUNT = 0.5
MAX_BROADCAST_WORDS = 1 << 18

_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score")
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<string>"
)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace, lowercase ASCII letters and append one ``END_TOKEN``."""
    words = split_words(texts, WORD_BYTE_PATTERN)
    codes = np.insert(words.codes, np.cumsum(words.sizes), len(words.distinct))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        codes,
        words.sizes + 1,
    )


def sum_by_text(values: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    """Sum per-token values within each text."""
    return np.add.reduceat(values, sizes_to_offsets(tokens.sizes)[:-1])


@dataclass(frozen=True)
class Vocabulary:
    """The ``(word, count)`` table of a corpus, with its total and distinct token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> float:
        """The total token count after additive smoothing, including one entry for all out-of-vocabulary words."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)


def count_tokens(docs: DataFrame) -> Vocabulary:
    """Count all tokens in the ``text`` column. Null texts are treated as empty, and duplicate rows are each counted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                tokens = tokenize(batch["text"][chunk])
                yield pa.record_batch(
                    {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
                )
        release_memory()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    counts = materialize_wide(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return Vocabulary(counts, n_tokens or 0, n_distinct)


def compute_unigram_scores(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability).

    Up to ``max_broadcast_words`` frequent words are looked up in a broadcast table, and the rest through a join.
    Returns one row per input row. A null or empty text contains only the end token. Other columns pass through
    unless they share a name with an output column.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        get_most_frequent_words(vocabulary.counts, max_broadcast_words).toArrow()
    )

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        lookup = broadcast_counts.value
        counts = (
            lookup["count"]
            .take(pc.index_in(tokens.distinct, lookup["word"]))
            .fill_null(0)
            .to_numpy()
        )
        is_rare = (counts == 0)[tokens.codes]
        n_rare = sum_by_text(is_rare, tokens)
        return to_struct_array(
            n_tokens=tokens.sizes,
            n_known=tokens.sizes - n_rare,
            log_counts=sum_by_text(
                np.log10(counts + PSEUDO_COUNT)[tokens.codes], tokens
            ),
            rare=to_list_array(tokens.distinct.take(tokens.codes[is_rare]), n_rare),
        )

    partial_score = apply_text_udf(
        score_frequent_words, _PARTIAL_SCORE_SCHEMA, may_merge=True
    ).alias("part")
    scored = docs.select(
        pack_other_columns(docs, ["text", *_SCORE_COLUMNS]), partial_score
    )
    scored = materialize_wide(
        scored.select("row", "part.*", monotonically_increasing_id().alias("number"))
    )

    # Rare words were scored as out-of-vocabulary. Correct the score for those found in the full vocabulary.
    rare_words = scored.select("number", explode("rare").alias("word"))
    correction = F.sum(F.log10(col("count") / PSEUDO_COUNT + 1)).alias("gain")
    matched_words = skew_aware_join(rare_words, vocabulary.counts, ["word"], ["number"])
    corrections = matched_words.groupBy("number").agg(
        correction, count("*").alias("found")
    )
    log_counts = col("log_counts") + coalesce("gain", lit(0))
    return scored.join(corrections, "number", "left").select(
        "row.*",
        "n_tokens",
        (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log10(vocabulary.smoothed_total)).alias(
            "base_score"
        ),
    )
