"""Synthetic test texts. Words are randomly numbered tokens, so duplicates occur only where a test adds them."""

import random
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from stammwerk.llm.queries import TOKENIZER
from stammwerk.llm.tokens import tokenizer_file

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "Ünï cödé 🔧 İ\x00", "y" * 100_000]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row bits key count size score label passages spans cut text_hash listed_id component first verdict order shard slot
""".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) or 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = random_words(rng, num_added)
    return words


@cache
def library_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_without_special_tokens(text: str | None, name: str = TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
