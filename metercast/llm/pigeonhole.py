"""Exact Hamming distance search using the generalised pigeonhole principle (Qin et al. 2018).

Split the bits into m partitions and assign thresholds of at least -1 that sum to ``radius - m + 1``. Any
fingerprint within the radius is then within the threshold in at least one partition. Every such allocation
finds all neighbours, so each fingerprint uses the one with the fewest expected candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from metercast.llm.buckets import (
    BUCKET_KEYS,
    MAX_TILE_MEMBERS,
    hamming_distance,
    probe_buckets,
)
from metercast.llm.fingerprints import FINGERPRINT_BITS
from metercast.llm.ragged import chunk_slices

_HISTOGRAM_BITS = 11
_PROBE_BATCH_SIZE = 1 << 19
# Shuffling a probe costs about as much as checking this many candidates.
_PROBE_COST = 20


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints[:, None] >> np.arange(FINGERPRINT_BITS) & 1


def _bitmask(bits) -> int:
    return int(np.bitwise_or.reduce(1 << np.asarray(bits, np.int64)))


def _extract_bit_values(bits: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into a small integer."""
    return bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))


def _split_histogram_bits(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // _HISTOGRAM_BITS))


def _sum_bit_counts(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to each batch's unpacked bits and sum the resulting vectors of length ``size``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (
                count_fn(_unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            ),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sums = (
        fingerprints.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Group correlated bits into partitions of nearly equal size.

    ``cooccurrence`` holds the fraction of fingerprints with each pair of bits set. Each partition greedily adds
    the bit most correlated with it. This concentrates skew in a few partitions, which fingerprints in dense
    regions can skip, while the others stay selective.
    """
    mean = np.diag(cooccurrence)
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return optimal thresholds ``[partition, fingerprint]``, given ``costs[partition, fingerprint, threshold + 1]``.

    The last axis covers thresholds up to the radius. Dynamic programming allocates ``radius + 1`` units across the
    partitions at minimum cost.
    """
    n_fingerprints, n_levels = costs.shape[1:]
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = np.full((n_levels, n_fingerprints, n_levels), np.inf)
        for units in range(n_levels):
            options[units, :, units:] = (
                min_costs[:, : n_levels - units] + cost[:, [units]]
            )
        min_costs = options.min(axis=0)
        backpointers.append(options.argmin(axis=0))
    remaining = np.full(n_fingerprints, n_levels - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(n_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _distance_distribution(
    frequencies: np.ndarray, width: int, radius: int
) -> np.ndarray:
    """Return, for each ``width``-bit value, the total relative frequency of values at each exact Hamming distance."""
    values = np.arange(1 << width)
    distribution = np.pad(frequencies[values, None], [(0, 0), (0, radius)])
    for bit in range(width):
        distribution[:, 1:] += distribution[values ^ 1 << bit, :-1]
    return distribution


@dataclass(frozen=True)
class _BitPartition:
    """A subset of fingerprint bits, with histograms over its subpartitions for estimating candidate counts."""

    bits: np.ndarray
    histograms: list[np.ndarray]

    def costs(self, bits: np.ndarray, n_fingerprints: int, radius: int) -> np.ndarray:
        """Return the probe count plus the expected candidate count for each fingerprint and threshold from -1 up."""
        distribution = np.eye(1, radius + 1)
        for part, histogram in zip(_split_histogram_bits(self.bits), self.histograms):
            part_distribution = histogram[_extract_bit_values(bits, part)]
            convolved = [
                (distribution[:, : end + 1] * part_distribution[:, end::-1]).sum(axis=1)
                for end in range(radius + 1)
            ]
            distribution = np.column_stack(convolved)
        probe_counts = [
            comb(len(self.bits), distance) for distance in range(radius + 1)
        ]
        return np.pad(
            np.cumsum(n_fingerprints * distribution + probe_counts, axis=1),
            [(0, 0), (1, 0)],
        )

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of the partition's bits."""
        return np.array(
            [
                _bitmask(bits)
                for count in range(threshold + 1)
                for bits in combinations(self.bits, count)
            ]
        )


def _fit_partitions(
    fingerprints: DataFrame, n_fingerprints: int, n_partitions: int, radius: int
) -> list[_BitPartition]:
    cooccurrence = (
        _sum_bit_counts(
            fingerprints,
            lambda bits: (bits.T.astype(float) @ bits).ravel(),
            FINGERPRINT_BITS * FINGERPRINT_BITS,
        )
        / n_fingerprints
    )
    groups = group_correlated_bits(
        cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS), n_partitions
    )
    parts = [part for group in groups for part in _split_histogram_bits(group)]
    n_bins = 1 << _HISTOGRAM_BITS

    def count_values(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bit_values(bits, part), minlength=n_bins)
                for part in parts
            ]
        )

    frequencies = iter(
        _sum_bit_counts(fingerprints, count_values, len(parts) * n_bins).reshape(
            -1, n_bins
        )
        / n_fingerprints
    )
    return [
        _BitPartition(
            group,
            [
                _distance_distribution(next(frequencies), len(part), radius)
                for part in _split_histogram_bits(group)
            ],
        )
        for group in groups
    ]


def estimate_search_cost(
    n_fingerprints: int, radius: int, n_partitions: int
) -> tuple[int, float]:
    """Estimate the probe and candidate counts per fingerprint, assuming uniformly distributed fingerprints."""
    widths, allocations = (
        map(len, np.array_split(range(units), n_partitions))
        for units in (FINGERPRINT_BITS, radius + 1)
    )
    probe_counts = [
        (sum(comb(width, flips) for flips in range(allocation)), width)
        for width, allocation in zip(widths, allocations)
    ]
    return sum(count for count, _ in probe_counts), sum(
        count * n_fingerprints / 2**width for count, width in probe_counts
    )


def choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the cheapest bit partition count: three, or fewer and wider partitions once buckets grow too large."""
    return min(
        (3, 2, 1),
        key=lambda n_partitions: np.dot(
            estimate_search_cost(n_fingerprints, radius, n_partitions), (_PROBE_COST, 1)
        ),
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    n_partitions: int | None = None,
    max_tile_members: int = MAX_TILE_MEMBERS,
) -> DataFrame:
    """Return ``(node, neighbours)`` rows linking each fingerprint to all smaller ones within ``radius`` bits.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Edges may be duplicated.
    A lower ``n_partitions`` means more probes into smaller buckets, but yields the same edges. By default it is
    chosen from the fingerprint count.
    """
    if radius < 0 or (
        n_partitions is not None and not 1 <= n_partitions <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"The radius must not be negative, and there must be 1 to {FINGERPRINT_BITS} partitions."
        )
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = max(fingerprints.count(), 1)
    bit_partitions = _fit_partitions(
        fingerprints,
        n_fingerprints,
        n_partitions or choose_partition_count(n_fingerprints, radius),
        radius,
    )

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            bits = _unpack_bits(values)
            thresholds = allocate_thresholds(
                np.array(
                    [
                        partition.costs(bits, n_fingerprints, radius)
                        for partition in bit_partitions
                    ]
                )
            )
            for table_id, (partition, partition_thresholds) in enumerate(
                zip(bit_partitions, thresholds)
            ):
                for threshold in np.unique(
                    partition_thresholds[partition_thresholds >= 0]
                ):
                    yield from _generate_probes(
                        table_id,
                        partition,
                        values[partition_thresholds == threshold],
                        threshold,
                    )

    probes = fingerprints.mapInArrow(
        generate_probe_batches, "table int, key long, fingerprint long"
    )
    keys = [
        col("fingerprint").bitwiseAND(lit(_bitmask(partition.bits)))
        for partition in bit_partitions
    ]
    index = fingerprints.select(
        posexplode(array(*keys)).alias(*BUCKET_KEYS), col("fingerprint").alias("member")
    )

    query = col("fingerprint")
    neighbours = F.filter(
        "members",
        lambda member: (member < query) & (hamming_distance(member, query) <= radius),
    )
    matches = probe_buckets(probes, index, max_tile_members).select(
        query.alias("node"), neighbours.alias("neighbours")
    )
    return matches.filter(F.size("neighbours") > 0)


def _generate_probes(
    table_id: int, partition: _BitPartition, values: np.ndarray, threshold: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = partition.flips(threshold)
    for rows in chunk_slices(np.full(len(values), len(flip_masks)), _PROBE_BATCH_SIZE):
        keys = ((values[rows, None] & _bitmask(partition.bits)) ^ flip_masks).ravel()
        table_ids = np.full(len(keys), table_id, np.int32)
        yield pa.record_batch(
            {
                "table": table_ids,
                "key": keys,
                "fingerprint": np.repeat(values[rows], len(flip_masks)),
            }
        )
