import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stammwerk.llm import sieve
from stammwerk.llm.fitting import bounded_sample, fit_logistic, linear_log_odds, sigmoid
from stammwerk.llm.words import hash_ngrams, tokenize_alphanumeric, tokenize_whitespace
from tests.support import rows

TEXTS = st.lists(st.none() | st.text("ab \n\t\x0b\x00é🔧 ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_tokenizer_returns_correct_offsets_and_hashes(texts):
    words = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    matches_by_text = [list(re.finditer(r"[^ \t-\r]+", text or "")) for text in texts]
    for text_index, matches in enumerate(matches_by_text):
        word_spans = np.arange(len(matches))[:, None] + [0, 1]
        assert words.character_spans(text_index, word_spans).tolist() == [
            list(match.span()) for match in matches
        ]
    tokens = [match[0] for matches in matches_by_text for match in matches]
    assert (
        len(set(zip(tokens, words.hashes.tolist(), strict=True)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_hashes_depend_on_every_byte_and_word_order():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(tokenize_whitespace(pa.array(variants)).hashes)) == 41
    ngram_hashes = hash_ngrams(
        tokenize_whitespace(pa.array(["a b c a b c b a"])).hashes, 3
    )
    assert ngram_hashes[0] == ngram_hashes[3] and len(set(ngram_hashes)) == 5


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    hashes = tokenize_alphanumeric(
        pa.array(["“Über-Maß”, 42!", "über maß 42"])
    ).hashes.tolist()
    assert hashes[:3] == hashes[3:]


def test_bitmap_saturation_does_not_change_join_results(documents, frame, monkeypatch):
    input_df = documents([(n, "") for n in [*range(200), 3, None]])
    ids_df = frame("doc_id int", [(n,) for n in range(0, 300, 3)])
    for bitmap_rows in (sieve.BITMAP_ROWS, 1):
        monkeypatch.setattr(sieve, "BITMAP_ROWS", bitmap_rows)
        assert sorted(rows(sieve.semi_join_ids(input_df, ids_df), "doc_id")) == sorted(
            (n,) for n in [3, *range(0, 200, 3)]
        )
        unmatched_df = sieve.anti_join_ids(input_df, ids_df)
        assert unmatched_df.columns == input_df.columns and unmatched_df.count() == 134


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 300))
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 300


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    weights = np.array([2.0, -1.0, 0.5])
    labels = rng.random(20_000) < sigmoid(linear_log_odds(features, weights))
    assert np.allclose(fit_logistic(features, labels, ridge=0.01), weights, atol=0.1)
