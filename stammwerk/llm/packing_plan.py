"""Plan sequence packing using only a histogram of piece lengths (based on Krell et al., 2021).

Time and memory depend on the sequence length rather than the number of documents, because sequences with the same
layout are processed as a single run.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets for the NNLS fit. Residual pieces can use the resulting free space.
LENGTH_CLASSES = 512
PIECES_PER_PATTERN = 3


class Placement(NamedTuple):
    """Assigns pieces of one `length`, from `first_rank` on, to `sequences` sequences: `repeats` each, from `offset`."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    repeats: int
    offset: int


class SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_packing(
    histogram: np.ndarray,
    num_buckets: int = LENGTH_CLASSES,
    depth: int = PIECES_PER_PATTERN,
) -> list[Placement]:
    """Pack `histogram[n]` pieces of each length `n` >= 1 into sequences of `len(histogram) - 1` tokens.

    Enumerates all patterns of at most `depth` pieces that fill a sequence, then solves for their repeat counts with
    non-negative least squares (NNLS). The counts are rounded down, and residual pieces are packed best-fit decreasing.
    """
    capacity = len(histogram) - 1
    bucket_width = -(-capacity // num_buckets)
    length_to_bucket = np.minimum(
        -(-np.arange(capacity + 1) // bucket_width), capacity // bucket_width
    )
    patterns = np.array(list(length_patterns(capacity // bucket_width, depth)))
    demand = np.bincount(length_to_bucket, histogram)
    # Short pieces are easy to place afterwards, so their residuals get a lower weight. Bucket 0 is pattern padding.
    repeats = nonnegative_least_squares(
        patterns, demand, np.arange(len(demand)) / len(demand)
    )

    planner = PackingPlanner(histogram)
    for pattern_index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats)
    ]:
        slots = [
            tuple(np.flatnonzero(length_to_bucket == bucket)[::-1].tolist())
            for bucket in patterns[pattern_index]
            if bucket
        ]
        planner.repeat_pattern(slots, int(repeats[pattern_index] + 1e-6))
    planner.fit_residuals()
    return planner.placements


def length_patterns(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield all integer partitions of `total` into `depth` non-increasing parts, allowing zeros."""
    if depth == 1:
        yield (total,)
        return
    for first in range(
        -(-total // depth), (total if max_part is None else min(total, max_part)) + 1
    ):
        for rest in length_patterns(total - first, depth - 1, first):
            yield first, *rest


def nonnegative_least_squares(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return non-negative pattern repeat counts that minimise the weighted squared error against `demand`.

    Uses the Lawson-Hanson active-set method, which selects at most one pattern per bucket, so little is lost to
    rounding. The inverse Gram matrix is updated incrementally as patterns enter and leave the active set.
    """
    scale = max(demand.max(), 1.0)
    demand, slots = demand / scale, np.ascontiguousarray(patterns.T)
    active, coefficients, gram_inverse = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))

    def compute_weighted_residual() -> np.ndarray:
        return weights * (
            demand
            - np.bincount(
                slots[:, active].ravel(), np.tile(coefficients, len(slots)), len(demand)
            )
        )

    for _ in range(10 * len(demand)):
        gains = compute_weighted_residual()[slots].sum(axis=0)
        gains[active] = 0
        entering = int(gains.argmax())
        weighted_column = weights * np.bincount(
            patterns[entering], minlength=len(demand)
        )
        gram_column = weighted_column[slots[:, active]].sum(axis=0)
        projection = gram_inverse @ gram_column
        schur_complement = (
            weighted_column[patterns[entering]].sum() - gram_column @ projection
        )
        if gains[entering] * scale < 1e-6 or schur_complement < 1e-9:
            break
        update_vector = np.append(projection, -1)
        gram_inverse = np.pad(gram_inverse, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active, coefficients = np.append(active, entering), np.append(coefficients, 0)

        while len(active):
            step = gram_inverse @ compute_weighted_residual()[slots[:, active]].sum(
                axis=0
            )
            step_limits = np.divide(
                coefficients, -step, out=np.full(len(step), np.inf), where=step < 0
            )
            leaving = int(step_limits.argmin())
            coefficients = np.maximum(
                coefficients + min(step_limits[leaving], 1) * step, 0
            )
            if step_limits[leaving] >= 1:
                break
            gram_inverse -= np.outer(
                gram_inverse[leaving],
                gram_inverse[leaving] / gram_inverse[leaving, leaving],
            )
            gram_inverse = np.delete(np.delete(gram_inverse, leaving, 0), leaving, 1)
            active, coefficients = np.delete(active, leaving), np.delete(
                coefficients, leaving
            )
    return np.bincount(active, coefficients * scale, len(patterns))


class PackingPlanner:
    """Assigns the pieces of each length in rank order, and keeps open runs sorted by remaining capacity."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.counts = histogram.tolist()
        self.unplaced = histogram.tolist()
        self.placements: list[Placement] = []
        self.open_runs: list[SequenceRun] = []
        self.sequences = 0

    def repeat_pattern(self, slots: list[tuple[int, ...]], num_sequences: int) -> None:
        """Fill up to `num_sequences` new sequences, limited by the unplaced pieces. Each slot lists its allowed lengths."""
        for lengths, slot_count in Counter(slots).items():
            num_sequences = min(
                num_sequences,
                sum(self.unplaced[length] for length in lengths) // slot_count,
            )
        runs = [self._new_run(num_sequences)]
        for lengths in slots:
            pending_runs, runs = runs, []
            for run in pending_runs:
                for length in lengths:
                    if run.sequences and self.unplaced[length]:
                        updated_run, run = self._place(run, length, 1)
                        runs.append(updated_run)
        self._keep_open(*runs)

    def fit_residuals(self) -> None:
        """Pack the remaining pieces best-fit decreasing: longest first, each into the fullest sequence it fits."""
        for length in range(self.capacity, 0, -1):
            while num_unplaced := self.unplaced[length]:
                best_fit_index = bisect_left(self.open_runs, (length,))
                if best_fit_index < len(self.open_runs):
                    run = self.open_runs.pop(best_fit_index)
                else:
                    run = self._new_run(-(-num_unplaced // (self.capacity // length)))
                self._keep_open(
                    *self._place(run, length, min(run.room // length, num_unplaced))
                )

    def _new_run(self, num_sequences: int) -> SequenceRun:
        self.sequences += num_sequences
        return SequenceRun(self.capacity, self.sequences - num_sequences, num_sequences)

    def _place(
        self, run: SequenceRun, length: int, repeats: int
    ) -> tuple[SequenceRun, SequenceRun]:
        """Add `repeats` pieces to as many of the run's sequences as possible. Return the updated and unchanged runs."""
        num_updated = min(run.sequences, self.unplaced[length] // repeats)
        rank = self.counts[length] - self.unplaced[length]
        self.placements.append(
            Placement(
                length, rank, run.first, num_updated, repeats, self.capacity - run.room
            )
        )
        self.unplaced[length] -= num_updated * repeats
        updated_run = SequenceRun(run.room - repeats * length, run.first, num_updated)
        return updated_run, SequenceRun(
            run.room, run.first + num_updated, run.sequences - num_updated
        )

    def _keep_open(self, *runs: SequenceRun) -> None:
        for run in runs:
            if run.room and run.sequences:
                insort(self.open_runs, run)
