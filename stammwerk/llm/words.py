"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8
BLOCK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(BLOCK_BYTES + 1)], np.uint64
)
# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB
# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation, mapped to the character's byte length.
PUNCTUATION_BLOCKS = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, stored as byte ranges into a shared buffer. A null text has no words.

    Text `i` contains the words `bounds[i]` to `bounds[i + 1]` (exclusive) and starts at byte `text_starts[i]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(
            len(self.data) - BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & BLOCK_MASKS[np.minimum(sizes, BLOCK_BYTES)]
        ) + sizes.view(np.uint64)

        long_words = np.flatnonzero(sizes > BLOCK_BYTES)
        extra_blocks = (sizes[long_words] - 1) // BLOCK_BYTES
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = concat_ranges(1, extra_blocks) * BLOCK_BYTES
        tail = (
            blocks[self.starts[word_idx] + offsets]
            & BLOCK_MASKS[np.minimum(sizes[word_idx] - offsets, BLOCK_BYTES)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tail) + offsets.view(np.uint64)))
        return mix64(hashes)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def character_spans(self, text_idx: int, word_spans: np.ndarray) -> np.ndarray:
        """Convert rows of (start, exclusive stop) word indices within one text to code point offsets in that text."""
        first = self.bounds[text_idx]
        base = self.text_starts[text_idx]
        byte_spans = np.stack(
            [
                self.starts[first + word_spans[:, 0]],
                self.ends[first + word_spans[:, 1] - 1],
            ],
            axis=1,
        )
        continuations = base + np.flatnonzero(
            self.data[base : byte_spans.max(initial=base)] & 0xC0 == 0x80
        )
        return byte_spans - base - np.searchsorted(continuations, byte_spans)


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, leaving the words unchanged."""
    return _tokenize(
        texts, lambda data: (data != ord(" ")) & ~is_between(data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words, dropping punctuation."""
    return _tokenize(pc.utf8_lower(texts), _is_letter_or_digit)


def split_lines(texts: pa.Array) -> WordSpans:
    """Split texts into non-empty lines, treating each line as one word."""
    return _tokenize(texts, lambda data: data != ord("\n"))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of every n-gram of length `size`, doubling the covered span per iteration."""
    if len(hashes) < size:
        return hashes[:0]
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = mix64(hashes[:-step] * np.uint64(GOLDEN) + hashes[step:])
        covered += step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(MIX_FIRST)
    values ^= values >> 27
    values *= np.uint64(MIX_SECOND)
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive ASCII range. Bytes below `low` underflow and so are excluded."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    mask = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    for prefix, size in PUNCTUATION_BLOCKS.items():
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        mask[matches[:, None] + np.arange(size)] = False
    return mask


def _tokenize(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> WordSpans:
    """Split texts into words. Newline padding stops words from spanning two texts and keeps block reads in bounds."""
    separated = pc.binary_replace_slice(
        texts.cast(pa.large_binary()).fill_null(b""), 0, 0, "\n"
    )
    _, offsets, content = separated.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(separated) + 1)
    data = np.concatenate(
        [
            np.frombuffer(content, np.uint8, offsets[-1]),
            np.full(BLOCK_BYTES, ord("\n"), np.uint8),
        ]
    )
    mask = is_word_byte(data)
    edges = np.flatnonzero(mask[1:] != mask[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return WordSpans(
        data, offsets[:-1] + 1, starts, ends, np.searchsorted(starts, offsets)
    )
