"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m parts and assign part i a threshold t_i, where -1 means that the part is skipped. If the
thresholds sum to ``distance - m + 1``, two fingerprints within ``distance`` differ by at most t_i bits in some part i.
Thresholds are allocated per fingerprint to minimise its estimated number of candidates (Qin et al., "GPH: Similarity
Search in Hamming Space", 2018). The estimates affect performance only: the result is always exact.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import map_batches, sum_arrays
from liftledger.llm.tables import join_lookup, checkpoint_table

FINGERPRINT_BITS = 64

# Each probe adds one shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 20

# Candidate counts are estimated from exact per-cell histograms. A cell is a slice of at most this many bits of a part.
CELL_BITS = 11

_KEYS_PER_BATCH = 2**19

BitPositions = tuple[int, ...]


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    n_parts: int | None = None,
    max_bucket: int | None = None,
) -> DataFrame:
    """Return the distinct pairs ``fingerprint`` < ``other`` that differ in at most ``distance`` bits.

    The input must be a checkpointed table of distinct ``fingerprint`` values. Skewed buckets, those with more than
    ``max_bucket`` rows, are not scanned. Instead, each probe enumerates and looks up its possible matches in the
    bucket, which is still exact and bounds the work per fingerprint. Both ``max_bucket`` and ``n_parts`` default to
    the values with the lowest estimated cost.
    """
    plan = ProbePlan.fit(fingerprints, distance, n_parts)
    probes = map_batches(
        fingerprints, plan.probes, "fingerprint long, part int, key long"
    )
    keys = F.array(
        *[F.col("fingerprint").bitwiseAND(int(_bit_mask(bits))) for bits in plan.parts]
    )
    index = fingerprints.select(
        F.col("fingerprint").alias("other"), F.posexplode(keys).alias("part", "key")
    )

    join_keys = ["part", "key"]
    max_bucket = max_bucket or PROBE_COST * _hamming_ball_size(
        FINGERPRINT_BITS - len(plan.parts[-1]), distance
    )
    skewed_buckets = checkpoint_table(
        index.groupBy(join_keys)
        .count()
        .where(F.col("count") > max_bucket)
        .select(join_keys)
    )

    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = (
        probes.join(
            join_lookup(index, skewed_buckets, join_keys, "left_anti"), join_keys
        )
        .where((F.col("fingerprint") < F.col("other")) & (hamming_distance <= distance))
        .select("fingerprint", "other")
    )
    if not skewed_buckets.isEmpty():
        skewed_probes = join_lookup(probes, skewed_buckets, join_keys, "left_semi")
        candidates = map_batches(
            skewed_probes, plan.possible_matches, "fingerprint long, other long"
        )
        pairs = pairs.unionByName(
            candidates.join(fingerprints.toDF("other"), "other", "left_semi")
        )
    return pairs.distinct()


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitioning and the statistics used to estimate probe costs.

    ``shares[cell][d, value]`` is the fraction of fingerprints whose cell is at Hamming distance ``d`` from ``value``.
    """

    distance: int
    count: int
    parts: list[BitPositions]
    shares: dict[BitPositions, np.ndarray]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, n_parts: int | None = None
    ) -> "ProbePlan":
        """Build a plan in two passes over the fingerprints: one for bit correlations and one for cell histograms."""
        moments = sum_arrays(
            fingerprints, _add_bit_moments, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
        )
        count = int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS])
        parts = group_correlated_bits(
            _correlations_from_moments(moments),
            n_parts or choose_part_count(count, distance),
        )
        cells = [cell for bits in parts for cell in _split_into_cells(bits)]

        def update_histograms(batch: pa.RecordBatch, histograms: np.ndarray) -> None:
            for cell, histogram in zip(cells, histograms, strict=True):
                histogram += np.bincount(
                    _extract_bits(batch["fingerprint"].to_numpy(), cell),
                    minlength=len(histogram),
                )

        histograms = sum_arrays(
            fingerprints, update_histograms, (len(cells), 2**CELL_BITS)
        ) / max(count, 1)
        shares = {
            cell: _shares_by_distance(histogram, distance)
            for cell, histogram in zip(cells, histograms, strict=True)
        }
        return cls(distance, count, parts, shares)

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum-cost threshold for each part (rows) and fingerprint (columns)."""
        return (
            allocate_thresholds(
                np.stack([self._costs(values, bits) for bits in self.parts])
            )
            - 1
        )

    def probes(self, batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the buckets to probe for each fingerprint: all keys within the threshold of each part."""
        values = batch["fingerprint"].to_numpy()
        for part, (bits, thresholds) in enumerate(
            zip(self.parts, self.thresholds(values), strict=True)
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                selected = values[thresholds == threshold]
                for fingerprints, keys in _iter_probe_batches(
                    selected,
                    selected & _bit_mask(bits),
                    _hamming_ball_masks(bits, threshold),
                ):
                    yield {
                        "fingerprint": fingerprints,
                        "part": np.full(len(keys), part, np.int32),
                        "key": keys,
                    }

    def possible_matches(self, probes: pa.RecordBatch) -> Iterator[dict]:
        """Yield every value that maps to a probe's bucket, exceeds its fingerprint and is within ``distance`` of it."""
        values, parts, keys = (
            probes[name].to_numpy() for name in ("fingerprint", "part", "key")
        )
        for part, bits in enumerate(self.parts):
            other_bits = tuple(
                bit for bit in range(FINGERPRINT_BITS) if bit not in bits
            )
            nearest = values & ~_bit_mask(bits) | keys
            key_distances = np.bitwise_count((nearest ^ values).view(np.uint64))
            for key_distance in np.unique(key_distances[parts == part]).tolist():
                is_selected = (parts == part) & (key_distances == key_distance)
                flip_masks = _hamming_ball_masks(
                    other_bits, self.distance - key_distance
                )
                for fingerprints, candidates in _iter_probe_batches(
                    values[is_selected], nearest[is_selected], flip_masks
                ):
                    yield {
                        "fingerprint": fingerprints[fingerprints < candidates],
                        "other": candidates[fingerprints < candidates],
                    }

    def _costs(self, values: np.ndarray, bits: BitPositions) -> np.ndarray:
        """Estimate the cost per threshold from -1 up (rows) and fingerprint (columns), assuming independent cells."""
        expected_counts = np.zeros((self.distance + 1, len(values)))
        expected_counts[0] = self.count
        for cell in _split_into_cells(bits):
            shares = self.shares[cell][:, _extract_bits(values, cell)]
            expected_counts = np.stack(
                [
                    (expected_counts[: d + 1] * shares[d::-1]).sum(axis=0)
                    for d in range(len(shares))
                ]
            )
        probe_counts = np.array(
            [
                [float(_hamming_ball_size(len(bits), threshold))]
                for threshold in range(self.distance + 1)
            ]
        )
        return np.vstack(
            [
                np.zeros(len(values)),
                expected_counts.cumsum(axis=0) + PROBE_COST * probe_counts,
            ]
        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate threshold units to parts at minimum total cost, using dynamic programming vectorised over fingerprints.

    ``costs[part, units, fingerprint]`` is the cost of assigning ``units`` to ``part``. The largest ``units`` index is
    the total to allocate.
    """
    n_parts, n_choices, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        candidate_costs = [
            part_costs[: total + 1] + min_costs[total::-1] for total in range(n_choices)
        ]
        min_costs = np.stack([cost.min(axis=0) for cost in candidate_costs])
        backpointers.append(np.stack([cost.argmin(axis=0) for cost in candidate_costs]))

    units = np.zeros((n_parts, n_fingerprints), np.int64)
    units[0] = n_choices - 1
    for part in range(n_parts - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(n_fingerprints)]
        units[0] -= units[part]
    return units


def group_correlated_bits(correlations: np.ndarray, n_parts: int) -> list[BitPositions]:
    """Greedily partition the bits into evenly sized parts of correlated bits.

    Each part is seeded with the unassigned bit most correlated with the other unassigned bits, then extended with the
    bits most correlated with the part. This confines a cluster's skew to a few parts, so its members can probe the rest.
    """
    abs_correlations = np.abs(correlations)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for size in _even_sizes(FINGERPRINT_BITS, n_parts):
        part: list[int] = []
        while len(part) < size:
            part.append(
                unassigned.pop(
                    int(
                        abs_correlations[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(tuple(part))
    return parts


def choose_part_count(count: int, distance: int) -> int:
    """Return the minimum-cost number of parts for ``count`` uniformly distributed fingerprints.

    Fewer parts mean more probes but smaller buckets.
    """

    def estimate_cost(n_parts: int) -> float:
        allocations = zip(
            _even_sizes(FINGERPRINT_BITS, n_parts),
            _even_sizes(distance + 1, n_parts),
            strict=True,
        )
        return sum(
            _hamming_ball_size(n_bits, units - 1) * (PROBE_COST + count / 2**n_bits)
            for n_bits, units in allocations
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _add_bit_moments(batch: pa.RecordBatch, moments: np.ndarray) -> None:
    bits = np.ones((batch.num_rows, FINGERPRINT_BITS + 1))
    bits[:, :FINGERPRINT_BITS] = (
        batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
    )
    moments += bits.T @ bits


def _correlations_from_moments(moments: np.ndarray) -> np.ndarray:
    means = moments / max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    covariances = means[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        means[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        means[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    scales = np.sqrt(np.outer(covariances.diagonal(), covariances.diagonal()))
    return np.divide(covariances, scales, out=np.zeros_like(scales), where=scales > 0)


def _shares_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(histogram))
    shares = np.zeros((distance + 1, len(histogram)))
    for flip_mask in _hamming_ball_masks(tuple(range(CELL_BITS)), distance).tolist():
        shares[flip_mask.bit_count()] += histogram[values ^ flip_mask]
    return shares


def _even_sizes(total: int, count: int) -> list[int]:
    return [total // count + (i < total % count) for i in range(count)]


def _split_into_cells(bits: BitPositions) -> list[BitPositions]:
    return [bits[start : start + CELL_BITS] for start in range(0, len(bits), CELL_BITS)]


def _extract_bits(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum((values >> bit & 1) << i for i, bit in enumerate(bits))


def _bit_mask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, n_flips) for n_flips in range(radius + 1))


@cache
def _hamming_ball_masks(bits: BitPositions, radius: int) -> np.ndarray:
    """Return all masks that set at most ``radius`` of the given bit positions."""
    return np.array(
        [
            _bit_mask(subset)
            for n_flips in range(radius + 1)
            for subset in combinations(bits, n_flips)
        ]
    )


def _iter_probe_batches(
    fingerprints: np.ndarray, values: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each value XORed with each mask, paired with its source fingerprint, in batches of bounded size."""
    step = max(1, _KEYS_PER_BATCH // len(flip_masks))
    for start in range(0, len(values), step):
        yield np.repeat(fingerprints[start : start + step], len(flip_masks)), (
            values[start : start + step, None] ^ flip_masks
        ).ravel()
