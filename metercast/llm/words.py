"""Batch text tokenization, and selection of the most frequent words for broadcasting."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, desc, octet_length
from xxhash import xxh64_intdigest

from metercast.llm.memory import release_memory
from metercast.llm.ragged import flatten_strings, chunk_slices

CHUNK_BYTES = 4 << 20
MAX_BROADCAST_WORD_BYTES = 64
# Fixed per-row overhead, so that a chunk of empty texts is bounded too.
ROW_BYTES = 16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index into ``distinct``, and ``sizes`` holds each text's word count."""

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array, byte_pattern: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize the texts into maximal runs of bytes that match ``byte_pattern``.

    The pattern must match every byte above 127, so that multi-byte characters are never split.
    """
    lowercase_table = bytes(range(256)).lower()
    match_table = bytes(
        re.fullmatch(byte_pattern, bytes([byte])) is not None
        for byte in lowercase_table
    )
    data, offsets = flatten_strings(texts)
    raw_bytes = data.tobytes()

    is_word_byte = np.frombuffer(raw_bytes.translate(match_table), bool)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]

    word_bytes = raw_bytes.translate(
        lowercase_table, bytes(byte for byte in range(256) if not match_table[byte])
    )
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    encoded = words.dictionary_encode()
    word_counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), word_counts
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    return np.fromiter(
        map(xxh64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, to bound task memory regardless of batch contents."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    may_merge: bool = False,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and the extra columns in ``beside``, one chunk at a time.

    The UDF is marked nondeterministic, so that a filter on its result never evaluates it twice. With
    ``may_merge`` it stays deterministic, which lets the optimizer run adjacent UDFs in one Python process.
    """

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0], CHUNK_BYTES // 2)
        results = pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        release_memory()
        return results

    text_udf = arrow_udf(compute_batch, return_type)
    return (text_udf if may_merge else text_udf.asNondeterministic())("text", *beside)


def get_most_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return ``(word, count)`` for up to ``limit`` of the most frequent short words, to bound the broadcast size."""
    short_words = word_counts.filter(octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    # A histogram finds the count threshold without sorting the vocabulary. N occurrences give at most sqrt(2 N) bins.
    histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    return short_words.filter(col("count") > int(excluded_counts.max(initial=0)))
