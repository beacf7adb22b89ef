"""Per-shard suffix arrays using SA-IS (Nong, Zhang and Chan 2009), and permuted longest common prefix (PLCP) arrays."""

import numpy as np

from metercast.llm.ragged import sliding_uint64

_EMPTY = -1
# Suffix 0 has no predecessor, so its index also marks slots that induce nothing.
_IDLE = 0
_MIN_LOOKAHEAD = 512


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, those smaller than the next suffix. The trailing sentinel is S-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _append_to_buckets(
    slots: np.ndarray, suffixes: np.ndarray, text: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Append each suffix to the bucket for its first symbol, preserving order and advancing ``bucket_heads``."""
    buckets = text.take(suffixes)
    order = buckets.argsort(kind="stable")
    buckets = buckets.take(order).astype(np.intp)
    indices = np.arange(len(order))
    # Buckets are ordered and never overflow, so a running maximum propagates each bucket's offset across its run.
    positions = np.maximum.accumulate(bucket_heads.take(buckets) - indices) + indices
    slots[positions] = suffixes.take(order)
    bucket_heads[buckets] = positions + 1


def _scan(
    slots: np.ndarray,
    text: np.ndarray,
    is_induced: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Run one induction pass, inserting each suffix's predecessor if it is marked in ``is_induced``.

    All slots before the next empty one are final, so they are processed as one batch.
    """
    induces_predecessor = np.concatenate([[False], is_induced[:-1]])
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(slots):
        window = slots[cursor : cursor + lookahead]
        min_index = window.argmin()
        batch = window[:min_index] if window[min_index] == _EMPTY else window
        cursor = cursor + len(batch)
        lookahead = max(2 * len(batch), _MIN_LOOKAHEAD)
        _append_to_buckets(
            slots,
            batch.compress(induces_predecessor.take(batch)) - 1,
            text,
            bucket_heads,
        )


def _induced_sort(typed_text: np.ndarray, sorted_lms: np.ndarray) -> np.ndarray:
    """From the sorted leftmost S-type (LMS) suffixes, induce L-type suffixes forwards, then S-type suffixes backwards.

    ``typed_text`` encodes each symbol as ``2 * symbol``, plus 1 if its suffix is S-type.
    """
    max_code = int(typed_text.max())
    text = (typed_text >> 1).astype(np.min_scalar_type(max_code >> 1))
    is_s_type = typed_text & 1 == 1
    bucket_sizes = np.bincount(typed_text, minlength=(max_code | 1) + 1)
    bucket_ends = np.cumsum(bucket_sizes)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    slots = np.where(is_s_slot, _IDLE, _EMPTY)
    _append_to_buckets(slots, sorted_lms, text, bucket_ends[::2].copy())
    _scan(slots, text, ~is_s_type, bucket_ends[::2] - bucket_sizes[::2])
    slots[1:][is_s_slot[1:]] = _EMPTY
    _scan(slots[::-1], text.max() - text, is_s_type, len(text) - bucket_ends[::-2])
    return slots


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element of a sorted array, the index of the first occurrence of its value."""
    return np.maximum.accumulate(
        np.arange(len(values)) * (np.diff(values, prepend=-1) != 0)
    )


def _rank_lms_substrings(typed_text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the dense rank of each LMS substring, which runs from one start to the next, inclusive.

    LMS substrings are only a few symbols long, so each pass sorts by as many symbols as fit in one integer key.
    """
    ends = np.append(starts[1:], starts[-1])
    ranks = np.zeros(len(starts), np.int64)
    symbol_bits = int(typed_text.max()).bit_length()
    pending = np.arange(len(starts))
    offset = 0
    while len(pending):
        keys = ranks.take(pending)
        pending_starts = starts.take(pending)
        pending_ends = ends.take(pending)
        for _ in range((63 - int(keys.max()).bit_length()) // symbol_bits):
            keys = keys << symbol_bits | typed_text.take(
                np.minimum(pending_starts + offset, pending_ends)
            )
            offset = offset + 1
        order = keys.argsort()
        sorted_indices = pending.take(order)
        ranks[sorted_indices] += _run_starts(keys.take(order)) - _run_starts(
            ranks.take(sorted_indices)
        )
        pending = pending.compress(pending_starts + offset <= pending_ends)
    return np.cumsum(np.bincount(ranks) > 0).take(ranks) - 1


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel.

    LMS suffixes are ordered by recursively sorting the suffixes of the reduced string of LMS substring ranks.
    """
    if np.bincount(text).max() == 1:
        return np.argsort(text)
    is_s_type = _classify_suffixes(text)
    typed_text = 2 * text + is_s_type
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    return _induced_sort(
        typed_text,
        lms_starts.take(_sort_suffixes(_rank_lms_substrings(typed_text, lms_starts))),
    )


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the preceding one in the suffix array.

    Most values equal the previous value minus 1. Only the remaining, irreducible values are computed by comparing
    bytes (Kärkkäinen, Manzini and Puglisi 2009).
    """
    size, chunks = len(data), sliding_uint64(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )

    match_ends = np.zeros(size, np.int64)
    positions = np.flatnonzero(~is_reducible)
    offset = 0
    while len(positions):
        current = positions + offset
        previous = predecessors[positions] + offset
        diff_bits = chunks[current] ^ chunks[previous]
        match_lengths = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8,
            size - np.maximum(current, previous),
        )
        match_ends[positions] = current + match_lengths
        positions = positions[match_lengths == 8]
        offset = offset + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
