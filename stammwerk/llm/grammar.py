"""Re-Pair compression (Larsson and Moffat, 1999) of one shard's token ids, with random-access range decoding."""

from dataclasses import dataclass

import numpy as np

from stammwerk.llm.words import GOLDEN, counts_to_offsets

# A rule is stored as two symbols and a length, and each use saves one symbol.
MIN_PAIR_COUNT = 4
# Each pass replaces all pairs whose count is at least this fraction of the highest pair count.
PASS_SHARE = 1 / 32
# Once the count threshold reaches MIN_PAIR_COUNT, stop when a pass shrinks the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed `sequence`. Terminal symbols index into `alphabet`, and higher symbols refer to rules.

    Rule `i` expands to `lefts[i]` and `rights[i]`, and yields `lengths[i]` token ids when fully expanded.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the symbols that overlap this range."""
        num_terminals = len(self.alphabet)
        symbol_lengths = np.concatenate(
            [np.ones(num_terminals, np.int64), self.lengths]
        )
        offsets = counts_to_offsets(symbol_lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return self.alphabet[:0]
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, stop)

        # Write each symbol at the start offset of its expansion, then overwrite each rule with its two children.
        expanded = np.empty(offsets[high] - offsets[low], np.uint32)
        symbols = self.sequence[low:high]
        positions = offsets[low:high] - offsets[low]
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rules = symbols[nonterminals].astype(np.int64) - num_terminals
            positions = positions[nonterminals]
            lefts = self.lefts[rules]
            symbols = np.append(lefts, self.rights[rules])
            positions = np.append(positions, positions + symbol_lengths[lefts])
        return self.alphabet.take(expanded[start - offsets[low] : stop - offsets[low]])


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols, most frequent first, until the compression gain is small.

    Pairs of similar frequency are batched into a single pass over the sequence.
    """
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used).astype(np.uint32)
    sequence = (np.cumsum(is_used) - is_used).astype(np.uint32).take(ids)
    symbol_lengths = np.ones(len(alphabet), np.int64)
    rules = np.zeros((2, 0), np.int64)

    while len(sequence) > MIN_PAIR_COUNT:
        num_symbols = len(symbol_lengths)
        pair_type = np.uint32 if num_symbols < 1 << 16 else np.uint64
        pairs = sequence[:-1] * pair_type(num_symbols) + sequence[1:]
        frequent, min_count = _frequent_pairs(pairs)
        positions, ranks = _drop_overlaps(*_find_occurrences(pairs, frequent))
        saves_space = np.bincount(ranks, minlength=len(frequent)) >= MIN_PAIR_COUNT
        replaced = np.flatnonzero(saves_space[ranks])

        new_rules = np.stack(
            np.divmod(frequent[saves_space].astype(np.int64), num_symbols)
        )
        rules = np.hstack([rules, new_rules])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[new_rules].sum(axis=0)]
        )
        new_symbols = (num_symbols - 1 + np.cumsum(saves_space)).astype(np.uint32)
        sequence = _replace_pairs(
            sequence, positions[replaced], new_symbols[ranks[replaced]]
        )
        if not len(replaced) or (
            min_count == MIN_PAIR_COUNT and len(replaced) < MIN_GAIN * len(sequence)
        ):
            break
    return Grammar(
        alphabet, rules[0], rules[1], symbol_lengths[len(alphabet) :], sequence
    )


def _frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the pairs to replace in this pass, most frequent first, and the count threshold used."""
    sorted_pairs = np.sort(pairs)
    run_ends = np.append(
        np.flatnonzero(sorted_pairs[1:] != sorted_pairs[:-1]), len(sorted_pairs) - 1
    )
    counts = np.diff(run_ends, prepend=-1)
    min_count = max(MIN_PAIR_COUNT, int(counts.max() * PASS_SHARE))
    selected = np.flatnonzero(counts >= min_count)
    return (
        sorted_pairs[run_ends[selected[np.argsort(-counts[selected], kind="stable")]]],
        min_count,
    )


def _find_occurrences(
    pairs: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of frequent pairs. A hash collision defers the rarer pair to the next pass."""
    pair_bits = 8 * pairs.itemsize
    slot_bits = len(frequent).bit_length() + 4
    multiplier = pairs.dtype.type(GOLDEN >> (64 - pair_bits))
    occupied_slots, first_ranks = np.unique(
        frequent * multiplier >> (pair_bits - slot_bits), return_index=True
    )
    slot_pairs = np.full(1 << slot_bits, np.iinfo(pairs.dtype).max, pairs.dtype)
    slot_ranks = np.zeros(1 << slot_bits, int)
    slot_pairs[occupied_slots], slot_ranks[occupied_slots] = (
        frequent[first_ranks],
        first_ranks,
    )
    slots = pairs * multiplier
    slots >>= pair_bits - slot_bits
    positions = np.flatnonzero(slot_pairs.take(slots) == pairs)
    return positions, slot_ranks.take(slots[positions])


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlapping occurrences in favour of the more frequent pair. In a run, keep every other one."""
    selected_positions = [positions[:0]]
    selected_ranks = [ranks[:0]]
    while len(positions):
        priority = 2 * ranks + (positions & 1)
        overlaps_next = np.diff(positions) == 1
        prefer_left = priority[:-1] < priority[1:]
        is_selected = np.ones(len(positions), bool)
        is_selected[1:] &= ~(overlaps_next & prefer_left)
        is_selected[:-1] &= ~(overlaps_next & ~prefer_left)
        is_pending = ~is_selected
        is_pending[1:] &= ~(overlaps_next & is_selected[:-1])
        is_pending[:-1] &= ~(overlaps_next & is_selected[1:])
        selected = np.flatnonzero(is_selected)
        pending = np.flatnonzero(is_pending)
        selected_positions.append(positions[selected])
        selected_ranks.append(ranks[selected])
        positions = positions[pending]
        ranks = ranks[pending]
    return np.concatenate(selected_positions), np.concatenate(selected_ranks)


def _replace_pairs(
    sequence: np.ndarray, positions: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    sequence[positions] = symbols
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return np.compress(keep_mask, sequence)
