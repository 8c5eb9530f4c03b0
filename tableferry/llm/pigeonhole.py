"""Plan Hamming distance searches using the general pigeonhole principle (Qin et al., 2018).

Split 64 bits into m partitions, and give each a threshold of -1 or more so that the thresholds
sum to distance - m + 1. Two fingerprints within the distance are then within the threshold of
at least one partition, regardless of how the thresholds are allocated. Each fingerprint can
therefore use its own minimum-cost allocation, and the search remains exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tableferry.llm.batches import sum_counters

BITS = 64
_HISTOGRAM_BITS = 11
_CANDIDATES_PER_PROBE = (
    100  # Shuffling one probe costs about as much as verifying this many candidates
)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def bit_mask(bits: tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


@lru_cache(maxsize=64)
def flips(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    """Return all XOR masks that flip at most `threshold` of the given bits."""
    subsets = (
        subset for count in range(threshold + 1) for subset in combinations(bits, count)
    )
    return np.fromiter(map(bit_mask, subsets), np.int64)


def partition_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[tuple[int, ...]]:
    """Greedily group correlated bits, seeding each partition with the most correlated unassigned bit.

    This concentrates redundancy in a few partitions, which a search can then give a low threshold.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        selected = []
        for _ in range(math.ceil(len(unassigned) / remaining_partitions)):
            scores = abs_correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(scores.argmax()))
        partitions.append(tuple(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, given costs[fingerprint, partition, threshold + 1].

    The last axis runs up to distance + 1, the required sum of threshold + 1 over all partitions.
    """
    num_rows, num_partitions, num_choices = costs.shape
    min_costs = costs[:, 0]
    backpointers = [np.broadcast_to(np.arange(num_choices), (num_rows, num_choices))]
    for partition in range(1, num_partitions):
        total_costs = np.full((num_rows, num_choices, num_choices), np.inf)
        for choice in range(num_choices):
            total_costs[:, choice:, choice] = (
                min_costs[:, : num_choices - choice] + costs[:, partition, choice, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    thresholds = np.empty((num_rows, num_partitions), int)
    remaining_budget = np.full(num_rows, num_choices - 1)
    for partition in reversed(range(num_partitions)):
        choice = backpointers[partition][np.arange(num_rows), remaining_budget]
        thresholds[:, partition], remaining_budget = (
            choice - 1,
            remaining_budget - choice,
        )
    return thresholds


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and fixed-size summary statistics over all fingerprints.

    Each partition is split into slices. `nearby[slice][value, d]` is the fraction of fingerprints
    whose slice differs from `value` in exactly d bits.
    """

    distance: int
    fingerprints: int
    partitions: list[tuple[int, ...]]
    nearby: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def measure(cls, df: DataFrame, distance: int, num_partitions: int) -> SearchPlan:
        """Build a search plan from statistics over the entire `fingerprint` column."""

        def count_cooccurrences(batch) -> np.ndarray:
            bits = to_bit_matrix(np.asarray(batch["fingerprint"])).astype(float)
            return (bits.T @ bits).astype(np.int64)

        df = df.select("fingerprint")
        num_rows = max(df.count(), 1)
        joint_probs = sum_counters(df, count_cooccurrences, (BITS, BITS)) / num_rows
        covariance = joint_probs - np.outer(
            joint_probs.diagonal(), joint_probs.diagonal()
        )
        stddev = np.sqrt(covariance.diagonal() + 1e-12)
        partitions = partition_correlated_bits(
            covariance / np.outer(stddev, stddev), num_partitions
        )
        slices = [bits for partition in partitions for bits in _slice_bits(partition)]
        num_bins = 1 << _HISTOGRAM_BITS

        def compute_histograms(batch) -> np.ndarray:
            matrix = to_bit_matrix(np.asarray(batch["fingerprint"]))
            return np.array(
                [np.bincount(_pack_bits(matrix, x), minlength=num_bins) for x in slices]
            )

        histograms = (
            sum_counters(df, compute_histograms, (len(slices), num_bins)) / num_rows
        )
        distance_tables = {
            bits: _build_distance_table(hist, distance)
            for bits, hist in zip(slices, histograms)
        }
        return cls(distance, num_rows, partitions, distance_tables)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold for each partition; -1 means skip the partition."""
        matrix = to_bit_matrix(fingerprints)
        costs = np.zeros((len(matrix), len(self.partitions), self.distance + 2))
        for i, bits in enumerate(self.partitions):
            probe_counts = np.array(
                [math.comb(len(bits), d) for d in range(self.distance + 1)], float
            )
            cost_by_distance = (
                self._candidates(matrix, bits) + _CANDIDATES_PER_PROBE * probe_counts
            )
            costs[:, i, 1:] = np.cumsum(cost_by_distance, axis=1)
        return allocate_thresholds(costs)

    def _candidates(self, matrix: np.ndarray, partition: tuple[int, ...]) -> np.ndarray:
        """Estimate the candidate count at each distance, assuming the slices are independent."""
        counts = np.zeros((len(matrix), self.distance + 1))
        counts[:, 0] = self.fingerprints
        for bits in _slice_bits(partition):
            distance_probs = self.nearby[bits][_pack_bits(matrix, bits)]
            for d in range(self.distance, -1, -1):
                counts[:, d] = (counts[:, : d + 1] * distance_probs[:, d::-1]).sum(
                    axis=1
                )
        return counts


def _slice_bits(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _pack_bits(matrix: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    return matrix[:, bits] @ (1 << np.arange(len(bits)))


def _build_distance_table(histogram: np.ndarray, distance: int) -> np.ndarray:
    table = np.zeros((len(histogram), distance + 1))
    table[:, 0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        table[:, 1:] += table[np.arange(len(histogram)) ^ (1 << bit), :-1]
    return table
