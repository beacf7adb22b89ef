"""Detect and collapse periodic runs (consecutive word repeats), as found in degenerate generated text and spam.

Short periods are detected by comparing each text with a shifted copy of itself. Longer periods are detected scale by
scale, doubling the maximum period each time. Two windows one period apart inside a run contain the same words, so
they select equal minimizers (Roberts et al. 2004) exactly one period apart. No equal minimizer lies between them,
because a minimizer spans at least a full period. Every run therefore yields a seed, a pair of consecutive equal
minimizers, and extending that seed word by word gives the run's exact boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from metercast.kernels.trees import scramble
from metercast.llm.documents import pack_other_columns
from metercast.llm.ragged import (
    flatten_strings,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    to_string_array,
    to_struct_array,
)
from metercast.llm.words import apply_text_udf

WHITESPACE = " \t\n\x0b\x0c\r"

_WORD_BYTE_TABLE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_MAX_SCANNED_PERIOD = 8
_COMPARISON_BATCH_SIZE = 1 << 20
_POSITION_BITS = 32
_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


class _PeriodicSpans(NamedTuple):
    """Word spans in which each word repeats one period later."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray

    def take(self, selector: np.ndarray) -> Self:
        return self._make(values[selector] for values in self)


def _encode_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return each word's code and end byte offset."""
    raw = data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(_WORD_BYTE_TABLE), bool)
    continues_word = np.append(is_word_byte, False)
    continues_word[offsets] = False
    is_word_end = is_word_byte & ~continues_word[1:]
    words = to_string_array(
        raw.translate(None, WHITESPACE.encode()),
        np.append(0, np.flatnonzero(is_word_end[is_word_byte]) + 1),
    )
    return words.dictionary_encode().indices.to_numpy(), np.flatnonzero(is_word_end) + 1


def _scan_period(codes: np.ndarray, period: int) -> _PeriodicSpans:
    """Return all maximal spans with the given period."""
    edges = np.flatnonzero(
        np.diff(codes[:-period] == codes[period:], prepend=False, append=False)
    )
    return _PeriodicSpans(
        edges[::2], edges[1::2] - edges[::2] + period, np.full(len(edges) // 2, period)
    )


def _find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each window's leftmost minimum hash, using blockwise prefix and suffix minima."""
    keys = np.full(
        -(-len(hashes) // window) * window, np.iinfo(np.uint64).max, np.uint64
    )
    keys[: len(hashes)] = hashes << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    blocks = keys.reshape(-1, window)
    suffix_minima = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    np.minimum.accumulate(blocks, axis=1, out=blocks)
    positions = np.minimum(
        suffix_minima[: len(hashes) - window + 1], keys[window - 1 : len(hashes)]
    ).astype(np.uint32)
    return positions[np.append(True, positions[1:] != positions[:-1])].astype(np.int64)


def _find_seeds(
    hashes: np.ndarray, span: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and distances of consecutive equal minimizers whose distance is in ``(span // 2, span]``."""
    positions = _find_minimizers(hashes, window)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    periods = np.diff(positions)
    pair_indices = np.flatnonzero(
        (np.diff(hashes[positions]) == 0) & (periods > span // 2) & (periods <= span)
    )
    pair_indices = pair_indices[
        np.lexsort((positions[pair_indices], periods[pair_indices]))
    ]
    positions = positions[pair_indices]
    periods = periods[pair_indices]
    # Overlapping seeds with the same period belong to the same periodic span, so only the first is extended.
    is_first = (np.diff(periods, prepend=0) != 0) | (
        np.diff(positions, prepend=0) > span
    )
    return positions[is_first], periods[is_first]


def _match_lengths(
    codes: np.ndarray, positions: np.ndarray, periods: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive words, from each position in ``direction``, that equal the word one period later."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    stride = 8
    while len(active):
        stride = max(min(2 * stride, _COMPARISON_BATCH_SIZE // len(active)), 1)
        indices = positions[active, None] + direction * (
            lengths[active, None] + np.arange(stride)
        )
        mismatches = codes.take(indices, mode="clip") != codes.take(
            indices + periods[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return lengths


@dataclass(frozen=True)
class RunFinder:
    """Finds runs of at least ``min_words`` words that repeat their shortest period at least ``min_repeats`` times."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("A run must repeat its period at least three times.")

    def _long_enough(self, spans: _PeriodicSpans) -> _PeriodicSpans:
        return spans.take(
            spans.lengths
            >= np.maximum(self.min_words, self.min_repeats * spans.periods)
        )

    def _seeded(
        self, codes: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[_PeriodicSpans]:
        """Yield the periodic spans at each scale. ``word_counts`` maps each position to its text's word count."""
        hashes = scramble(codes, 0)
        positions = np.arange(len(codes), dtype=np.int32)
        span = 1
        while True:
            min_run_length = self.min_repeats * (max(span, _MAX_SCANNED_PERIOD) + 1)
            if not (can_fit_run := word_counts >= min_run_length).any():
                return
            if not can_fit_run.all():
                hashes = hashes[can_fit_run]
                positions = positions[can_fit_run]
                word_counts = word_counts[can_fit_run]
            hashes[:-span], span = scramble(hashes[:-span], hashes[span:]), 2 * span
            if span > _MAX_SCANNED_PERIOD:
                # Use the widest window such that two windows one period apart fit in every run at this scale.
                seeds, periods = _find_seeds(
                    hashes, span, min(min_run_length - span // 2 - span, span)
                )
                backward = _match_lengths(codes, positions[seeds] - 1, periods, -1)
                forward = _match_lengths(codes, positions[seeds], periods, 1)
                yield _PeriodicSpans(
                    positions[seeds] - backward, backward + forward + periods, periods
                )

    def _runs(
        self, codes: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, _PeriodicSpans]:
        """Return each run's text index and the runs, sorted by start and period, with batch-relative word positions."""
        # Surround each text with unique sentinels so that no run crosses a text boundary.
        padded_codes = np.insert(codes, word_offsets, -1 - np.arange(len(word_offsets)))
        sentinel_positions = word_offsets + np.arange(len(word_offsets))
        sizes = np.append(np.diff(word_offsets), 0)
        scanned = (
            _scan_period(padded_codes, period)
            for period in range(1, _MAX_SCANNED_PERIOD + 1)
        )
        seeded = self._seeded(
            padded_codes, np.repeat(sizes.astype(np.int32), sizes + 1)
        )
        parts = [
            self._long_enough(part)
            for candidates in (scanned, seeded)
            for part in candidates
        ]
        runs = _PeriodicSpans(*map(np.concatenate, zip(*parts)))

        # A run also matches at multiples of its period, so deduplicate by span and keep the shortest period.
        runs = runs.take(np.lexsort((runs.periods, runs.starts)))
        runs = runs.take(
            np.sort(
                np.unique(
                    runs.starts << _POSITION_BITS | runs.lengths, return_index=True
                )[1]
            )
        )
        text_indices = sentinel_positions.searchsorted(runs.starts) - 1
        return text_indices, runs._replace(starts=runs.starts - text_indices - 1)

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the fields described in :func:`with_periodic_runs`; ``collapsed`` is null for texts with no runs."""
        data, offsets = flatten_strings(texts)
        codes, word_ends = _encode_words(data, offsets)
        word_offsets = word_ends.searchsorted(offsets, "right")
        text_indices, (starts, lengths, periods) = self._runs(codes, word_offsets)
        n_runs = np.bincount(text_indices, minlength=len(texts))

        cut_starts = word_ends[starts + periods - 1]
        cut_ends = word_ends[starts + lengths - 1]
        first_indices, cut_sizes = merge_spans(cut_starts, cut_ends)
        bounds = np.column_stack(
            [cut_starts[first_indices], cut_starts[first_indices] + cut_sizes]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        collapsed = to_string_array(
            data[keep_mask],
            offsets
            - sizes_to_offsets(cut_sizes)[
                cut_starts[first_indices].searchsorted(offsets)
            ],
        )
        return to_struct_array(
            n_words=np.diff(word_offsets),
            runs=to_list_array(
                to_struct_array(
                    start=starts - word_offsets[text_indices],
                    length=lengths,
                    period=periods,
                ),
                n_runs,
            ),
            collapsed=pc.if_else(n_runs > 0, collapsed, None),
        )


def with_periodic_runs(docs: DataFrame, finder: RunFinder = RunFinder()) -> DataFrame:
    """Add or replace ``n_words``, ``runs`` and ``collapsed``, computed from the full ``text`` without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists ``(start, length,
    period)`` for every maximal run, sorted by start and then period; runs may overlap or nest.
    ``collapsed`` is the text with each run's words after its first period removed, along with their preceding
    whitespace. Texts with no runs, including nulls, are unchanged.

    Null and empty texts have no words. Each input row, including duplicates, yields one output row, and empty input
    yields none. All other columns pass through, preserving nulls. Period length is unbounded; each text is searched
    in full, using about twenty times its size in memory.
    """
    row = pack_other_columns(docs, ["n_words", "runs", "collapsed"])
    return docs.select(
        row, apply_text_udf(finder.find, _RESULT_SCHEMA).alias("found")
    ).select(
        "row.*",
        "found.n_words",
        "found.runs",
        coalesce("found.collapsed", "row.text").alias("collapsed"),
    )


def summarize_runs(docs: DataFrame, finder: RunFinder = RunFinder()) -> DataFrame:
    """Return each row's ``n_runs``, its longest run, and checksums of all its runs and of its collapsed words.

    Ties for the longest run are broken by earliest start, then shortest period; its four columns are null if the
    text has no runs. ``exponent_milli`` is its repeat count in thousandths.
    """

    def build_sort_key(run: Column) -> Column:
        return struct((-run["length"]).alias("shortness"), run.alias("run"))

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    # Most separators are already a single space, so skip those to avoid needless replacements.
    whitespace_pattern = f"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))"
    normalized_text = trim(
        regexp_replace(coalesce("collapsed", lit("")), whitespace_pattern, " ")
    )
    runs_df = with_periodic_runs(docs.select("doc_id", "text"), finder)
    return runs_df.withColumn(
        "longest", array_min(transform("runs", build_sort_key))["run"]
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )
