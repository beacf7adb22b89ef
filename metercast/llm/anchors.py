"""Minimizers (Roberts et al. 2004): identical byte windows select identical anchors, regardless of position."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from metercast.llm.ragged import sliding_uint64, local_indices

# An odd number with well mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SIZE = 1 << 15
# More candidates yield fewer but shorter anchors, which are more likely to match by chance.
_MAX_ANCHOR_CANDIDATES = 23


class Runs(NamedTuple):
    """Runs of consecutive windows, each with a start offset, window count and partition key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Runs":
        """Return the selected runs."""
        return Runs(*(field[selection] for field in self))


@dataclass(frozen=True)
class AnchorPartitioner:
    """Partitions windows of ``length`` bytes into ``shards``. A key stores the shard index above its low 32 bits."""

    length: int
    shards: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions per window, which is also the maximum window count of a run."""
        return min(_MAX_ANCHOR_CANDIDATES, self.length - 7)

    def _keys(self, words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return (hashes % (self.shards << 32)).astype(np.int64)

    def _choose(self, words: np.ndarray) -> np.ndarray:
        """Return each window's anchor: the position of the 8-byte word with the lowest hash, leftmost on ties."""
        anchors = np.empty(len(words), np.int32)
        positions = np.arange(_CHUNK_SIZE + self.choices, dtype=np.uint32)
        for start in range(0, len(words), _CHUNK_SIZE):
            chunk = words[start : start + _CHUNK_SIZE + self.choices - 1]
            minima = (chunk * _HASH_MULTIPLIER >> 48).astype(
                np.uint32
            ) << 16 | positions[: len(chunk)]
            span = 1
            while span < self.choices:
                step = min(span, self.choices - span)
                minima = np.minimum(minima[:-step], minima[step:])
                span = span + step
            anchors[start : start + len(minima)] = start + (minima & 0xFFFF)
        return anchors

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Runs:
        """Group all windows that lie within a single text into runs that share an anchor, keyed by its hash."""
        words = sliding_uint64(data)
        anchors = self._choose(words)
        tail_lengths = np.minimum(np.diff(offsets), self.length - 1)
        anchors[
            np.repeat(offsets[1:] - tail_lengths, tail_lengths)
            + local_indices(tail_lengths)
        ] = anchors[-1] = -1

        bounds = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        is_run = anchors[bounds[:-1]] >= 0
        starts = bounds[:-1][is_run]
        return Runs(
            starts,
            np.diff(bounds)[is_run],
            self._keys(words, anchors[starts], self.length - self.choices + 1),
        )

    def single_windows(self, data: np.ndarray, runs: Runs) -> Runs:
        """Explode runs into single windows keyed by a hash of all their bytes, to reduce skew from frequent anchors."""
        starts = np.repeat(runs.starts, runs.windows) + local_indices(runs.windows)
        return Runs(
            starts,
            np.ones_like(starts),
            self._keys(sliding_uint64(data), starts, self.length),
        )
