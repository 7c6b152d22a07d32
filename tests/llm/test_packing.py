import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.llm import queries
from stammwerk.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from stammwerk.llm.packing_plan import (
    length_patterns,
    nonnegative_least_squares,
    plan_packing,
)
from stammwerk.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    encode_without_special_tokens,
    random_words,
)
from tests.support import rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_sequence_lengths(placements: list[tuple]) -> dict[int, int]:
    """Return token counts per sequence from (sequence, offset, length) rows, asserting that pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sequence_lengths


def test_patterns_sum_to_sequence_length():
    assert sorted(length_patterns(5, 3)) == [
        (2, 2, 1),
        (3, 1, 1),
        (3, 2, 0),
        (4, 1, 0),
        (5, 0, 0),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    patterns = np.array(list(length_patterns(60, 3)))
    weights = np.arange(61) / 61
    demand = np.random.default_rng(seed).integers(0, 1000, 61).astype(float)
    repeats = nonnegative_least_squares(patterns, demand, weights)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=61) for pattern in patterns]
    )
    negative_gradient = pattern_matrix @ (weights * (demand - repeats @ pattern_matrix))
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 1e-3
        and np.abs(negative_gradient[repeats > 0]).max() < 1e-3
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=40),
    st.integers(1, 40),
    st.integers(1, 4),
)
def test_plan_assigns_every_piece_exactly_once(counts, num_classes, depth):
    placements, ranks = [], Counter()
    plan = plan_packing(np.array([0, *counts]), num_classes, depth)
    for length, first_rank, first_sequence, num_sequences, repeats, offset in plan:
        for i in range(num_sequences * repeats):
            placements.append(
                (
                    first_sequence + i % num_sequences,
                    offset + i // num_sequences * length,
                    length,
                )
            )
            ranks[length, first_rank + i] += 1
    assert ranks == Counter(
        (length, rank)
        for length, count in enumerate(counts, 1)
        for rank in range(count)
    )
    assert max(get_sequence_lengths(placements).values(), default=0) <= len(counts)


def test_plan_for_billions_of_pieces_is_small_with_low_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1
    plan = plan_packing(np.bincount(lengths, minlength=4097) * 100_000)
    assert len(plan) < 20_000
    num_sequences = max(
        placement.first_sequence + placement.sequences for placement in plan
    )
    assert num_sequences < 1.003 * lengths.sum() * 100_000 / 4096


def test_packed_sequences_contain_every_document(documents):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]
    texts += [" ".join(random_words(rng, rng.randrange(12))) for _ in range(300)]
    data = [*enumerate(texts), (8, texts[8]), (None, "no id")]
    pieces = tokenize_into_pieces(
        documents(data), tokenizer_file(queries.TOKENIZER), 1, 64
    )
    packed = pack_pieces(
        pieces.withColumns(
            {name: F.lit(-1) for name in ("offset", "order", "content", "number")}
        ),
        64,
    )

    encoded = [
        (doc_id, [*encode_without_special_tokens(text), 1]) for doc_id, text in data
    ]
    sequences = {
        sequence_id: unpack_token_ids(ids)
        for sequence_id, ids in rows(assemble_sequences(packed), "sequence_id", "ids")
    }
    assert Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    ) == Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert max(map(len, sequences.values())) == 64


def test_handles_empty_input_and_rejects_invalid_piece_lengths(frame):
    assert pack_pieces(frame(PIECES_SCHEMA, [])).isEmpty()
    with pytest.raises(SettingsError, match="2 pieces"):
        pack_pieces(frame(PIECES_SCHEMA, [(1, 0, 9), (2, 0, None)]), 8)


def test_sample_packs_within_one_sequence_of_lower_bound(spark, corpus_dir):
    sequence_lengths = get_sequence_lengths(
        rows(
            queries.packed_pieces(spark, corpus_dir), "sequence_id", "offset", "length"
        )
    )
    texts = rows(queries.read_table(spark, corpus_dir, "documents"), "text")
    num_tokens = sum(len(encode_without_special_tokens(text)) + 1 for (text,) in texts)
    assert (
        sum(sequence_lengths.values()) == num_tokens
        and max(sequence_lengths.values()) <= 4096
    )
    assert len(sequence_lengths) <= math.ceil(num_tokens / 4096) + 1
