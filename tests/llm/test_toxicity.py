"""Test toxicity scoring, using the invented word 'grumph' and its inflections as placeholder insults."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stammwerk.llm import queries
from stammwerk.llm.toxicity import ExtremeValues, fit_toxicity, maximal_segments
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import collect_row_multiset, rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = [f"grumph{ending}" for ending in ("", "s", "er", "ing")]
RARE_WORDS = "quince medlar sorrel"


def generate_text(
    rng: random.Random, num_clean_words: int, num_insults: int = 0
) -> str:
    words = [
        f"v{int(rng.paretovariate(0.4))}" for _ in range(num_clean_words)
    ] + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on the scores to its left and right."""
    prefix_sums = [0, *accumulate(scores)]
    bounds = combinations(range(len(prefix_sums)), 2)
    spans = [
        (prefix_sums[stop] - prefix_sums[start], start - stop, start, stop)
        for start, stop in bounds
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    total, _, start, stop = max(spans)
    left = brute_force_maximal_segments(scores[:start], offset)
    right = brute_force_maximal_segments(scores[stop:], offset + stop)
    return [*left, (offset + start, offset + stop, total), *right]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_maximal_segments(
        scores
    )


def test_e_values_match_empirical_tail_probability():
    max_scores = np.random.default_rng(0).gumbel(3, 1 / 0.8, 50_000)
    null_distribution = ExtremeValues.fit(max_scores, np.full(50_000, 400))
    assert np.exp(
        null_distribution.log_e_values(np.quantile(max_scores, 0.995), 400)
    ) == pytest.approx(0.005, rel=0.2)


@pytest.fixture(scope="module")
def model(documents, frame):
    """Fit a model on 500 texts plus 200 duplicates of a toxic text that also contains harmless rare words."""
    rng = random.Random(1)
    texts = [generate_text(rng, 150, 3 * (n % 5 == 0)) for n in range(500)] + [
        f"{generate_text(rng, 150, 3)} {RARE_WORDS}"
    ] * 200
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(700)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1), (700, 0)]
    return fit_toxicity(
        documents(enumerate([*texts, *EDGE_CASE_TEXTS])), frame(LABELS_SCHEMA, labels)
    )


def test_detects_toxic_passages_regardless_of_position(model, documents):
    rng = random.Random(2)
    passages = ["GRUMPH, v1 grumphs", "grumphing v2 v1 “grumpher"]
    text = f"é🔧 {passages[0]}! {'v1 ' * 100}{generate_text(rng, 50_000)}{' v1' * 100} {passages[1]}”"
    ((_, score, detected_spans),) = rows(model.score(documents([(1, text)])))
    assert (
        score > 0.9
        and [text[span.start : span.end] for span in detected_spans] == passages
    )


def test_repeating_a_word_does_not_change_score(model, documents):
    single_score, repeated_score = rows(
        model.score(documents([(1, "grumph"), (2, "grumph " * 100)])), "score"
    )
    assert single_score == repeated_score


def test_filter_keeps_clean_and_edge_case_texts(model, documents):
    rng = random.Random(3)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        f"{generate_text(rng, 100)} {RARE_WORDS}",
    ]
    input_df = documents(
        [
            *enumerate(clean_texts),
            (0, None),
            (None, "v1"),
            (50, generate_text(rng, 300, 2)),
            (51, "grumph"),
        ]
    )
    assert all(0 < score < 1 for (score,) in rows(model.score(input_df), "score"))
    clean_df = model.keep_clean(input_df)
    assert clean_df.columns == input_df.columns
    assert collect_row_multiset(clean_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [*range(len(clean_texts)), 0, None]
    )


def test_duplicate_rows_do_not_change_fitted_model(documents, frame):
    rng = random.Random(4)
    records = [(n, generate_text(rng, 150, 3 * (n % 5 == 0))) for n in range(1, 200)]
    duplicate = (0, f"{generate_text(rng, 150, 3)} {RARE_WORDS}")
    labels_df = frame(LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)])
    baseline, with_duplicates = (
        fit_toxicity(documents(records + extra_rows), labels_df)
        for extra_rows in ([duplicate], [duplicate, (0, None)] * 100)
    )
    assert np.array_equal(baseline.slot_scores.value, with_duplicates.slot_scores.value)
    assert with_duplicates.calibration == pytest.approx(baseline.calibration)


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["grumph"], []), (["grumph", None], [(0, 1), (1, 1)])],
)
def test_keeps_all_documents_when_training_labels_lack_a_class(
    documents, frame, texts, labels
):
    input_df = documents(enumerate(texts))
    assert fit_toxicity(input_df, frame(LABELS_SCHEMA, labels)).keep_clean(
        input_df
    ).count() == len(texts)


def test_recall_and_false_positives_on_held_out_sample(spark, samples):
    sample_dir = str(samples / "sf0.1")
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_multiset(
        scored_df.filter("held_out"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
