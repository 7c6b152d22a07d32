"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share a signature.

Sets are bucketed into bands by size. Within a band, the Jaccard threshold bounds the Hamming distance between two
similar sets. The feature domain is hash-partitioned into groups, and each group into `PARTS` parts. Every subset of
all but one of a group's parts yields a signature: a hash of the set's features in those parts. It takes two differing
features to change all signatures of a group, and the number of groups exceeds half the maximum Hamming distance.

A few extra groups ensure that similar sets share more than `Bands.spare` signatures. Each set can then drop that
many of its most frequent signatures, which are those that only cover boilerplate.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stammwerk.llm.words import (
    GOLDEN,
    counts_to_offsets,
    hash_ngrams,
    mix64,
    concat_ranges,
    tokenize_whitespace,
)

PARTS = 3
SUBSETS = list(combinations(range(PARTS), PARTS - 1))
# Wider bands mean fewer sets also need the next band's signatures, but the smallest sets get less selective signatures.
BAND_GROWTH_PERCENT = 150
DIFFERENCES_PER_SPARE = 8


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit features. Set `i` is `features[bounds[i]:bounds[i + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the distinct word shingles of each ASCII-lowercased text. A text shorter than a shingle yields one."""
        words = tokenize_whitespace(pc.ascii_lower(texts))
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
        )
        bounds = counts_to_offsets(counts)
        ngrams = np.append(
            hash_ngrams(words.hashes, shingle_words), np.zeros(shingle_words, np.uint64)
        )
        features = ngrams[concat_ranges(words.bounds[:-1], counts)]
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < shingle_words)
        ):
            hashes = words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            features[bounds[text_idx]] = (
                hash_ngrams(hashes, len(hashes)) + np.uint64(len(hashes))
            )[0]

        for start, stop in pairwise(bounds.tolist()):
            features[start:stop].sort()
        is_first = np.ones(len(features), bool)
        is_first[1:] = features[1:] != features[:-1]
        is_first[bounds[:-1][counts > 0]] = True
        distinct_idx = np.flatnonzero(is_first)
        return cls(features[distinct_idx], np.searchsorted(distinct_idx, bounds))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        halves = (
            np.cumsum(np.append(np.uint64(0), half))[self.bounds]
            for half in (self.features, mix64(self.features))
        )
        return np.column_stack([np.diff(half) for half in halves])

    def parity_bitmaps(self, num_bits: int) -> np.ndarray:
        """Return a bitmap per set. Each feature flips one bit, so bitmap Hamming distance never exceeds set distance."""
        bit_idx = self.owners * num_bits + (self.features % num_bits).view(np.int64)
        flip_counts = np.bincount(bit_idx, minlength=len(self.sizes) * num_bits)
        return (
            np.packbits(flip_counts % 2 == 1).view(np.int64).reshape(-1, num_bits // 64)
        )


@dataclass(frozen=True)
class Bands:
    """Parameters of each size band: its `largest` set size, number of `groups` and number of `spare` signatures."""

    percent: int
    largest: np.ndarray
    groups: np.ndarray
    spare: np.ndarray

    @classmethod
    def of(cls, percent: int) -> "Bands":
        """Build bands wide enough that similar sets always fall in the same band or adjacent ones."""
        max_sizes = [1]
        while max_sizes[-1] < 1 << 40:
            max_sizes.append(
                max(
                    max_sizes[-1] * 100 // percent,
                    max_sizes[-1] * BAND_GROWTH_PERCENT // 100,
                    max_sizes[-1] + 1,
                )
            )
        max_distances = max_hamming_distance(2 * np.array(max_sizes), percent)
        spare = max_distances // DIFFERENCES_PER_SPARE
        return cls(
            percent, np.array(max_sizes), (max_distances + spare) // 2 + 1, spare
        )

    def signatures(
        self, sets: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return signatures with their set indices and bands. A pair is matched in the band of its larger set."""
        set_idx = np.flatnonzero(sets.sizes)
        bands = np.searchsorted(self.largest, sets.sizes[set_idx])
        needs_next_band = (
            sets.sizes[set_idx] * 100 // self.percent > self.largest[bands]
        )
        set_idx = np.append(set_idx, set_idx[needs_next_band])
        bands = np.append(bands, bands[needs_next_band] + 1)

        signatures, feature_counts = self._enumerate(sets, set_idx, bands)
        sizes = sets.sizes[set_idx]
        max_match_sizes = np.minimum(sizes * 100 // self.percent, self.largest[bands])
        max_distances = (
            max_hamming_distance(sizes + max_match_sizes, self.percent)
            + self.spare[bands]
        )
        entry_idx = np.repeat(np.arange(len(set_idx)), self.groups[bands])
        selected_idx = np.flatnonzero(
            _select_signatures(signatures, feature_counts, entry_idx, max_distances).T
        )
        entry_idx = entry_idx[selected_idx // len(SUBSETS)]
        return signatures.T.ravel()[selected_idx], set_idx[entry_idx], bands[entry_idx]

    def _enumerate(
        self, sets: ShingleSets, set_idx: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and feature count of each subset of parts (rows) in each group of each set (columns)."""
        sizes = sets.sizes[set_idx]
        groups = self.groups[bands]
        features = sets.features[concat_ranges(sets.bounds[set_idx], sizes)]
        part_offsets = counts_to_offsets(groups * PARTS)
        parts = (features >> 33).view(np.int64) * np.repeat(groups * PARTS, sizes) >> 31
        parts += np.repeat(part_offsets[:-1], sizes)
        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_sums, parts, features)

        def sum_by_subset(part_values: np.ndarray) -> np.ndarray:
            return np.stack(
                [sum(part_values[part::PARTS] for part in subset) for subset in SUBSETS]
            )

        salts = (
            concat_ranges(bands << 40, groups) * len(SUBSETS)
            + np.arange(len(SUBSETS))[:, None]
        )
        signatures = mix64(
            sum_by_subset(part_sums) + salts.view(np.uint64) * np.uint64(GOLDEN)
        )
        return signatures, sum_by_subset(np.bincount(parts, minlength=len(part_sums)))


def max_hamming_distance(size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum Hamming distance at which two sets of total size `size_sum` are `percent` Jaccard-similar."""
    return size_sum * (100 - percent) // (100 + percent)


def _select_signatures(
    signatures: np.ndarray,
    feature_counts: np.ndarray,
    entry_idx: np.ndarray,
    max_distances: np.ndarray,
) -> np.ndarray:
    """Return a mask of enough signatures per (set, band) entry that `max_distances` differences cannot change them all.

    This is a prefix filter that prefers signatures covering more features. All sets rank signatures the same way,
    so of two similar sets, the one with the lower cutoff finds its unchanged signatures among the other's. The first
    signature selected from a group takes one difference to change, and the last one takes a second.
    """
    ranks = (
        entry_idx << 36
        | (255 - np.minimum(feature_counts, 255)) << 28
        | (signatures >> 36).view(np.int64)
    )
    boundary_ranks = np.sort(np.concatenate([ranks.min(axis=0), ranks.max(axis=0)]))
    cutoff_ranks = boundary_ranks[
        2 * np.searchsorted(entry_idx, np.arange(len(max_distances))) + max_distances
    ]
    return ranks <= cutoff_ranks[entry_idx]
