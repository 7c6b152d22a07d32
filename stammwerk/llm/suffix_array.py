"""Sparse suffix arrays over word hashes: minimiser sampling and longest common prefix (LCP) arrays."""

from collections.abc import Iterator

import numpy as np

from stammwerk.llm.words import WordSpans, hash_ngrams

POSITION_BITS = 32


def minimisers(
    words: WordSpans, seed_words: int, window_words: int
) -> tuple[np.ndarray, ...]:
    """Select an anchor in every window of a text: the start of the `seed_words`-gram with the lowest hash.

    Selection depends only on the window's content, so identical windows have their anchor at the same offset. Returns
    each anchor's position, its seed hash, and its minimum and maximum offset within the windows that selected it.
    """
    starts = words.window_starts(window_words)
    seed_hashes = hash_ngrams(words.hashes, seed_words)
    min_keys = seed_hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    covered = 1
    seeds_per_window = window_words - seed_words + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step

    selected = min_keys[starts].view(np.int64) & ((1 << POSITION_BITS) - 1)
    first_idx = np.flatnonzero(np.diff(selected, prepend=-1))
    last_idx = np.flatnonzero(np.diff(selected, append=-1))
    anchors = selected[first_idx]
    return (
        anchors,
        seed_hashes[anchors].view(np.int64),
        anchors - starts[last_idx],
        anchors - starts[first_idx],
    )


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array: per rank, the leading words shared with the previous rank."""
    count, width = suffixes.shape
    order = np.argsort(
        np.ascontiguousarray(suffixes).view(f"V{width * suffixes.itemsize}").ravel(),
        kind="stable",
    )
    sorted_suffixes = suffixes[order]
    mismatches = np.column_stack(
        [sorted_suffixes[1:] != sorted_suffixes[:-1], np.ones(count - 1, bool)]
    )
    return np.argsort(order), np.append(0, mismatches.argmax(axis=1))


def extend_matches(
    suffixes: np.ndarray,
    prefixes: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Extend anchor matches to full windows, for every possible offset of the anchor within a window.

    `suffixes` holds one window of words starting at each anchor, and `prefixes` the preceding words in reverse.
    Two anchors match on k words to the right if and only if every LCP value between them in suffix order is at
    least k, and likewise to the left. Yields each offset, the anchors that have a window at that offset, and for
    each of those anchors the first row with an identical window.
    """
    (right_ranks, right_lcp), (left_ranks, left_lcp) = sort_suffixes(
        suffixes
    ), sort_suffixes(prefixes)
    count, window_words = suffixes.shape
    for offset in range(max_offsets.max() + 1):
        anchors = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        right_runs = np.cumsum(right_lcp < window_words - offset)[right_ranks[anchors]]
        left_runs = np.cumsum(left_lcp < offset)[left_ranks[anchors]]
        _, first_idx, inverse = np.unique(
            right_runs * (count + 1) + left_runs, return_index=True, return_inverse=True
        )
        yield offset, anchors, anchors[first_idx[inverse]]
