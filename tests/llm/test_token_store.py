import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stammwerk.llm import queries
from stammwerk.llm.grammar import compress
from stammwerk.llm.token_store import TokenStore, write_token_store
from stammwerk.llm.tokens import DocumentEncoder, WordEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    library_tokenizer,
    encode_without_special_tokens,
    random_words,
)
from tests.support import rows, session_conf

# Synthetic fragments that exercise tokenizer normalisation, splitting and special-token handling.
FRAGMENTS = [
    *"aJΣİß'.,!1 \n\t\x0b\x1c\x85\x00🔧中",
    *"\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}",
    *("'s", "<|endoftext|>", "<|ENDOFTEXT|>", "the"),
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)
PHRASES = st.lists(st.sampled_from([[0], [1], [7, 7, 7], [0, 1, 90_000]]), max_size=150)


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoder(request) -> DocumentEncoder:
    return DocumentEncoder(tokenizer_file(request.param), 70_000)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [
            *encode_without_special_tokens(text, Path(encoder.tokenizer_path).name),
            70_000,
        ]
        for text in texts
    ]
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_overflow_does_not_change_token_ids():
    rng = random.Random(1)
    text = " ".join(rng.choices([*random_words(rng, 300), "ab" * 500], k=3000))
    ids, _ = WordEncoder(library_tokenizer(), slot_bits=6, cached_ids=200).encode(
        pa.array([text])
    )
    assert ids.tolist() == encode_without_special_tokens(text)


@settings(deadline=None, max_examples=200)
@given(PHRASES, st.integers(0, 300), st.integers(0, 500))
def test_grammar_expands_any_range_to_original_ids(phrases, start, stop):
    ids = np.array([token for phrase in phrases for token in phrase], np.uint32)
    grammar = compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("period", [1, 500, 70_000])
def test_grammar_compresses_periodic_sequences(period):
    ids = np.tile(
        np.random.default_rng(0).permutation(period).astype(np.uint32),
        700_000 // period,
    )
    grammar = compress(ids)
    assert len(grammar.sequence) < 100 and len(grammar.lefts) < 1.1 * period + 50
    assert np.array_equal(grammar.expand(), ids)


def test_store_round_trips_documents_and_supports_range_reads(spark, documents, target):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(random_words(rng, 8) * rng.randrange(9)) for _ in range(100)],
    ]
    sorted_records = [
        (None, "no id"),
        (-2, "a"),
        (-2, "a"),
        (-2, "b"),
        *enumerate(texts),
    ]
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unsorted_df = documents(rng.sample(sorted_records, len(sorted_records)))
        write_token_store(
            unsorted_df, target, tokenizer_file(queries.TOKENIZER), 2, shard_tokens=2000
        )
    store = TokenStore.open(spark, target)
    encoded = [[*encode_without_special_tokens(text), 2] for _, text in sorted_records]

    offsets = [0, *accumulate(map(len, encoded))]
    assert [
        (*row[:3], unpack_token_ids(row[3]))
        for row in rows(store.documents().orderBy("start"))
    ] == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(
            sorted_records, offsets, encoded, strict=False
        )
    ]
    stream = [token for ids in encoded for token in ids]
    for start, stop in [
        (3, 4),
        (5, 5),
        (len(stream) - 9000, len(stream) - 17),
        (len(stream) - 1, 10**9),
    ]:
        chunks = sorted(rows(store.read_range(start, stop)))
        assert [
            token for _, ids in chunks for token in unpack_token_ids(ids)
        ] == stream[start:stop]


def test_empty_input_writes_empty_store(documents, target):
    assert (
        write_token_store(documents([]), target, tokenizer_file(queries.TOKENIZER), 2)
        .documents()
        .isEmpty()
    )


def test_stored_tokens_match_reference_on_sample_corpus(spark, corpus_dir):
    records = sorted(
        rows(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    expected, offset = [], 0
    for doc_id, text in records:
        ids = np.array([*encode_without_special_tokens(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(rows(queries.stored_tokens(spark, corpus_dir))) == expected
