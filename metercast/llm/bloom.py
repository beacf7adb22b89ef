"""A log-frequency Bloom filter (Talbot and Osborne 2007), partitioned into independently built pages.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for each level up to that
one. A lookup probes successive levels until the first miss. False positives can only overestimate a level.
"""

from dataclasses import dataclass

import numpy as np

from metercast.llm.ragged import local_indices

BITS_PER_ENTRY = 12
# All bits of an entry share one 64-bit word, so a probe costs one memory access. The false positive rate is about 1%.
_NUM_HASHES = 5
# Minimum count for each level, starting at level 1: 1, 2, 3, 4, 6, 8, 12, 18 and so on.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(100)))
_LEVEL_MIDPOINTS = np.concatenate(
    [
        [0],
        (_LEVEL_LOWER_BOUNDS[:-1] + _LEVEL_LOWER_BOUNDS[1:] - 1) / 2,
        _LEVEL_LOWER_BOUNDS[-1:],
    ]
)
# SplitMix64 generator constants.
_STEP, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finalizer."""
    keys = (keys ^ keys >> 30) * _FIRST_MIXER
    keys = (keys ^ keys >> 27) * _SECOND_MIXER
    return keys ^ keys >> 31


def page_index(keys: np.ndarray, num_pages: int) -> np.ndarray:
    """Return the page index of each key, using range partitioning."""
    return ((keys >> 32) * num_pages >> 32).astype(np.int64)


def _bit_locations(
    keys: np.ndarray, levels: np.ndarray, page_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the page and the bitmask for each key at its zero-based level."""
    hashes = mix64(keys + levels.astype(np.uint64) * _STEP)
    masks = np.zeros_like(hashes)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 33).astype(np.int64) * page_words >> 31, masks


def build_page(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY
) -> np.ndarray:
    """Build a page of 64-bit words from distinct keys and their counts, sized to fit the entries."""
    levels = np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")
    page = np.zeros(levels.sum() * bits_per_entry // 64 + 1, np.uint64)
    np.bitwise_or.at(
        page, *_bit_locations(np.repeat(keys, levels), local_indices(levels), len(page))
    )
    return page


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return _LEVEL_MIDPOINTS[levels]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Bloom filter pages concatenated in ``words`` and delimited by ``offsets``. Every page has at least one word."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key by repeated membership probes, returning 0 for absent keys."""
        pages = page_index(keys, len(self.offsets) - 1)
        page_starts = self.offsets[pages]
        page_sizes = np.diff(self.offsets)[pages]
        levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        while len(active) and levels[active[0]] < len(_LEVEL_LOWER_BOUNDS):
            word_indices, masks = _bit_locations(
                keys[active], levels[active], page_sizes[active]
            )
            active = active[
                self.words[page_starts[active] + word_indices] & masks == masks
            ]
            levels[active] += 1
        return levels
