"""Exact Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and give each a threshold of at least -1, such that the thresholds sum to
``max_bits - m + 1``. Two fingerprints within ``max_bits`` are then within the threshold of at least one partition. Any
such allocation finds every match, so each fingerprint uses its cheapest one and skips partitions where it falls in a
hot bucket (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).

The cost model uses fixed-size statistics over all fingerprints. They affect performance only, never the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 64
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 2**20
# Shuffling and sorting a probe costs about as much as checking this many candidates.
_PROBE_COST = 32

Bits = list[int]


def find_near_pairs(
    prints: DataFrame, max_bits: int, n_partitions: int | None = None
) -> DataFrame:
    """Pair each distinct ``fingerprint`` with every smaller ``neighbour`` within Hamming distance ``max_bits``.

    ``prints`` is scanned several times, so it should be materialized. By default, ``n_partitions`` (the number of bit
    partitions) is derived from its row count.
    """
    plan = fit_plan(prints, max_bits, n_partitions)
    masks = F.array(*[F.lit(_bit_mask(bits)).cast("long") for bits in plan.indexed()])
    index = prints.select(
        F.col("fingerprint").alias("neighbour"),
        F.posexplode(masks).alias("part", "mask"),
    )
    probes = prints.select("fingerprint").mapInArrow(
        plan.probes, "fingerprint long, part int, key long"
    )
    return (
        probes.join(
            index.selectExpr("neighbour", "part", "neighbour & mask AS key"),
            ["part", "key"],
        )
        .filter(
            f"neighbour < fingerprint AND bit_count(neighbour ^ fingerprint) <= {max_bits}"
        )
        .select("fingerprint", "neighbour")
        .distinct()
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions, with a frequency table for each of their sub-partitions.

    ``table[value, distance]`` is the fraction of all fingerprints at that Hamming distance from the value.
    """

    max_bits: int
    n_prints: int
    partitions: list[Bits]
    tables: list[list[tuple[Bits, np.ndarray]]]

    def indexed(self) -> list[Bits]:
        """Return the partitions, then a full-width one for direct neighbour lookups when every partition is hot."""
        return [*self.partitions, list(range(_BITS))]

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Return the cheapest complete allocation for each fingerprint, as ``[indexed partition, fingerprint]``."""
        allocation, cost = allocate_thresholds(
            [self._costs(part, prints) for part in range(len(self.partitions))]
        )
        use_fallback = cost > float(
            _PROBE_COST * _hamming_ball_size(_BITS, self.max_bits)
        )
        return np.vstack(
            [
                np.where(use_fallback, -1, allocation),
                np.where(use_fallback, self.max_bits, -1),
            ]
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the join keys within the allocated threshold for each fingerprint and partition."""
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for part, (bits, thresholds) in enumerate(
                zip(self.indexed(), self.thresholds(prints))
            ):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    flips = np.concatenate(
                        [
                            _flip_masks(bits, distance)
                            for distance in range(threshold + 1)
                        ]
                    )
                    selected = prints[thresholds == threshold]
                    for chunk in np.array_split(
                        selected,
                        math.ceil(len(selected) * len(flips) / _PROBES_PER_BATCH),
                    ):
                        keys = ((chunk & _bit_mask(bits))[:, None] ^ flips).ravel()
                        parts = np.full(len(keys), part, np.int32)
                        yield pa.record_batch(
                            {
                                "fingerprint": chunk.repeat(len(flips)),
                                "part": parts,
                                "key": keys,
                            }
                        )

    def _costs(self, part: int, prints: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate cost as ``[threshold + 1, fingerprint]``.

        Assumes that sub-partitions are independent.
        """
        distances = range(self.max_bits + 1)
        freqs = np.eye(len(distances), 1) * np.ones(len(prints))
        for bits, table in self.tables[part]:
            sub_freqs = table[_project_bits(prints, bits)].T
            freqs = np.array(
                [
                    (freqs[: distance + 1] * sub_freqs[distance::-1]).sum(axis=0)
                    for distance in distances
                ]
            )
        probes = np.array(
            [
                [_hamming_ball_size(len(self.partitions[part]), distance)]
                for distance in distances
            ],
            float,
        )
        return np.vstack(
            [
                np.zeros(len(prints)),
                self.n_prints * freqs.cumsum(axis=0) + _PROBE_COST * probes,
            ]
        )


def fit_plan(
    prints: DataFrame, max_bits: int, n_partitions: int | None = None
) -> SearchPlan:
    """Build a search plan by grouping correlated bits and computing a histogram for each sub-partition."""
    n_prints = max(prints.count(), 1)
    cooccurrence = (
        _sum_statistic(prints, _count_bit_cooccurrences, _BITS * _BITS).reshape(
            _BITS, _BITS
        )
        / n_prints
    )
    groups = group_bits(
        cooccurrence, n_partitions or _choose_partition_count(n_prints, max_bits)
    )
    splits = [
        [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]
        for bits in groups
    ]
    sub_partitions = [bits for group in splits for bits in group]
    n_bins = 2**_HISTOGRAM_BITS

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_project_bits(values, bits), minlength=n_bins)
                for bits in sub_partitions
            ]
        )

    freqs = iter(
        _sum_statistic(
            prints, compute_histograms, len(sub_partitions) * n_bins
        ).reshape(-1, n_bins)
        / n_prints
    )
    tables = [
        [
            (bits, _sum_shares_by_distance(next(freqs), len(bits), max_bits))
            for bits in group
        ]
        for group in splits
    ]
    return SearchPlan(max_bits, n_prints, groups, tables)


def group_bits(cooccurrence: np.ndarray, n_groups: int) -> list[Bits]:
    """Split the bits into equal-width groups, greedily adding the bit most correlated with each group.

    This concentrates skew in a few partitions, which can be skipped, and keeps the others selective.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means))
    scale = np.outer(stddevs, stddevs)
    corr = np.divide(
        abs(cooccurrence - np.outer(means, means)),
        scale,
        out=np.zeros_like(scale),
        where=scale > 0,
    )
    corr[np.ix_(stddevs == 0, stddevs == 0)] = 1
    unassigned, groups = list(range(_BITS)), []
    for width in map(len, np.array_split(unassigned, n_groups)):
        group: Bits = []
        for _ in range(width):
            group.append(
                unassigned.pop(
                    corr[np.ix_(unassigned, group or unassigned)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Find the cheapest ``thresholds[partition, fingerprint]`` and their total cost by dynamic programming.

    ``costs[partition][units, fingerprint]`` is the cost of threshold ``units - 1``. An allocation is complete
    when its units sum to ``max_bits + 1``, which is the last row of each table.
    """
    n_rows, n_prints = costs[0].shape
    min_costs, choices = costs[0], [
        np.arange(n_rows).repeat(n_prints).reshape(n_rows, n_prints)
    ]
    for cost in costs[1:]:
        options = [cost[: total + 1] + min_costs[total::-1] for total in range(n_rows)]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_prints, n_rows - 1)
    units = []
    for choice in reversed(choices):
        units.insert(0, choice[remaining, np.arange(n_prints)])
        remaining = remaining - units[0]
    return np.array(units) - 1, min_costs[-1]


def _choose_partition_count(n_prints: int, max_bits: int) -> int:
    """Return the partition count with the lowest estimated cost.

    Narrow partitions need fewer probes, but their buckets fill up as the corpus grows.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = _BITS // n_partitions
        n_probes = sum(
            _hamming_ball_size(width, (max_bits - part) // n_partitions)
            for part in range(n_partitions)
        )
        return n_probes * (_PROBE_COST + n_prints / 2**width)

    return min(range(1, min(max_bits + 1, _BITS) + 1), key=estimate_cost)


def _sum_statistic(
    prints: DataFrame, statistic_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a vector statistic of length ``size`` over all fingerprints."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (statistic_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums != 0]})

    partial_sums = prints.select("fingerprint").mapInArrow(
        sum_batches, "cell long, n long"
    )
    totals = np.zeros(size)
    for cell, total in partial_sums.groupBy("cell").sum("n").collect():
        totals[cell] = total
    return totals


def _count_bit_cooccurrences(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, None] >> np.arange(_BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _sum_shares_by_distance(freqs: np.ndarray, width: int, max_bits: int) -> np.ndarray:
    values = np.arange(2**width)[:, None]
    masks_by_distance = [
        _flip_masks(list(range(width)), distance) for distance in range(max_bits + 1)
    ]
    return np.column_stack(
        [freqs[values ^ masks].sum(axis=1) for masks in masks_by_distance]
    )


def _project_bits(prints: np.ndarray, bits: Bits) -> np.ndarray:
    return sum((prints >> bit & 1) << position for position, bit in enumerate(bits))


def _bit_mask(bits: Bits) -> int:
    """Return a signed 64-bit mask with only ``bits`` set."""
    return sum(-(2**bit) if bit == _BITS - 1 else 2**bit for bit in bits)


def _flip_masks(bits: Bits, distance: int) -> np.ndarray:
    return np.array(
        [_bit_mask(list(flipped)) for flipped in combinations(bits, distance)], np.int64
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
