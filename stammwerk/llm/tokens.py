"""Encoding of full texts to token ids, using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stammwerk.errors import SettingsError
from stammwerk.llm.words import (
    WordSpans,
    counts_to_offsets,
    concat_ranges,
    tokenize_whitespace,
)

ID_TYPE = np.dtype("<u4")
# If this encodes the same whole as word by word, the tokenizer discards whitespace and never merges across it.
SPACING_PROBE = " It's  two\twords.\n\nAnd 12, 3\r\n\x0bmore\x0c é! ? end "
CACHE_SLOT_BITS = 22
MAX_CACHED_IDS = 1 << 24
WORDS_PER_LOOKUP = 1 << 18
WORDS_PER_CALL = 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            "Name the folder with the tokenizer files, or set TOKENIZER_DIR."
        )
    return str(Path(folder, name))


@dataclass(frozen=True)
class DocumentEncoder:
    """Loads its tokenizer lazily inside a task, so the file must exist at `tokenizer_path` on every executor."""

    tokenizer_path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids, with `end_id` after each text, and the text boundaries. Nulls are treated as empty."""
        ids, bounds = self._encoder.encode(texts)
        return np.insert(
            ids.astype(ID_TYPE), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))

    @cached_property
    def _encoder(self) -> "TextEncoder | WordEncoder":
        return _load_encoder(self.tokenizer_path)


class TextEncoder:
    """Passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, counts_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )


class WordEncoder:
    """Caches token ids per word. Equivalent to `TextEncoder` for tokenizers that discard whitespace.

    The cache is a fixed-size open-addressing hash table, keyed by 64-bit word hash and cleared when full.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        slot_bits: int = CACHE_SLOT_BITS,
        cached_ids: int = MAX_CACHED_IDS,
    ):
        self.tokenizer = tokenizer
        self.slot_bits = slot_bits
        self.cached_ids = cached_ids
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_whitespace(texts)
        step = min(WORDS_PER_LOOKUP, len(self.keys) // 4)
        chunks = [
            self._look_up(words, start, start + step)
            for start in range(0, len(words.starts) + 1, step)
        ]
        ids, token_counts = (
            np.concatenate(arrays) for arrays in zip(*chunks, strict=True)
        )
        return ids, counts_to_offsets(token_counts)[words.bounds]

    def _forget(self) -> None:
        self.keys = np.zeros(1 << self.slot_bits, np.uint64)
        # Each entry packs a pool offset (high 32 bits) and a token count (low 32 bits). 0 means not cached yet.
        self.entries = np.zeros(1 << self.slot_bits, np.int64)
        self.pool = np.empty(self.cached_ids, self.id_type)
        self.known_words, self.pool_end = 0, 1

    def _look_up(
        self, words: WordSpans, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.known_words > len(self.keys) * 0.7 or self.pool_end >= self.cached_ids:
            self._forget()
        slots = self._claim_slots(words.hashes[start:stop] | np.uint64(1))
        entries = self.entries[slots]
        misses = np.flatnonzero(entries == 0)
        if len(misses):
            new_slots, first_idx = np.unique(slots[misses], return_index=True)
            self._remember(new_slots, *self._ask(words, start + misses[first_idx]))
            entries[misses] = self.entries[slots[misses]]
        token_counts = entries & 0xFFFFFFFF
        return self.pool[concat_ranges(entries >> 32, token_counts)], token_counts

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> (64 - self.slot_bits)).view(np.int64)
        pending = np.flatnonzero(self.keys[slots] != keys)
        while len(pending):
            at_free_slot = pending[self.keys[slots[pending]] == 0]
            self.keys[slots[at_free_slot]] = keys[at_free_slot]
            pending = pending[self.keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return slots

    def _ask(
        self, words: WordSpans, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and token counts of the words at `indices`. Words are batched for speed."""
        data = words.data.data
        spans = zip(
            words.starts[indices].tolist(), words.ends[indices].tolist(), strict=True
        )
        decoded_words = [
            str(data[start:end], "utf-8", "replace") for start, end in spans
        ]
        inputs = [" ".join(batch) for batch in batched(decoded_words, WORDS_PER_CALL)]
        encodings = self.tokenizer.encode_batch(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )

        word_starts = counts_to_offsets(
            np.array([len(word) + 1 for word in decoded_words])
        )
        token_starts = np.array(
            [start for encoding in encodings for start, _ in encoding.offsets], np.int64
        )
        token_starts += np.repeat(
            word_starts[:-1:WORDS_PER_CALL], [len(encoding) for encoding in encodings]
        )
        return ids, np.diff(np.searchsorted(token_starts, word_starts))

    def _remember(
        self, slots: np.ndarray, ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        end = self.pool_end + len(ids)
        if end > len(self.pool):
            self.pool = np.resize(self.pool, end)
        self.pool[self.pool_end : end] = ids
        self.entries[slots] = (
            self.pool_end + counts_to_offsets(token_counts)[:-1]
        ) << 32 | token_counts
        self.known_words, self.pool_end = self.known_words + len(slots), end


def _load_encoder(path: str) -> TextEncoder | WordEncoder:
    """Load a suitable encoder. The tokenizer defaults to one thread, since Spark already runs a worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text = tokenizer.encode(SPACING_PROBE, add_special_tokens=False)
    pretokenized = tokenizer.encode(
        SPACING_PROBE.split(), is_pretokenized=True, add_special_tokens=False
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_cache_words = full_text.ids == pretokenized.ids and all(
        token.split() == [token] for token in added_tokens
    )
    return WordEncoder(tokenizer) if can_cache_words else TextEncoder(tokenizer)
