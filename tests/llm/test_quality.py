import random
from collections import Counter

import pytest

from stammwerk.llm import queries
from stammwerk.llm.quality import CoTrainingSettings, co_train, build_feature_views
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import collect_row_multiset, rows

PAGES_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic topic vocabularies. The first two are used for high-quality pages.
TOPICS = [
    "river stone moss fern",
    "axiom lemma proof bound",
    "casino jackpot win bonus",
    "pills cheap order quick",
]


def generate_page(rng: random.Random, doc_id: int, topic: int) -> tuple:
    return (
        doc_id,
        " ".join(rng.choices(TOPICS[topic].split(), k=60)),
        "library" if topic < 2 else "farm",
        "en",
    )


def test_content_view_learns_unlabelled_topics_from_metadata_view(documents, frame):
    rng = random.Random(1)
    views = build_feature_views(
        documents([generate_page(rng, n, n % 4) for n in range(400)], PAGES_SCHEMA)
    )
    labels_df = frame(LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(0, 400, 2)])

    def compute_content_margin(exchanges: int) -> float:
        model = co_train(
            views, labels_df, settings=CoTrainingSettings(exchanges=exchanges, picks=40)
        )
        assert model.handed_over["metadata"] >= 40 * exchanges
        scores = dict(rows(model.score(views), "doc_id", "content_score"))
        return min(scores[n] for n in range(1, 400, 4)) - max(
            scores[n] for n in range(3, 400, 4)
        )

    assert compute_content_margin(0) < 0.4 and compute_content_margin(2) > 0.8


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 1), (0, 0), (1, 0), (2, None), (None, 1), (99, 1)]]
)
def test_scores_all_edge_case_rows(documents, frame, labels):
    records = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(0, None, "a", "en"), (None, "x y", "a", None)]
    views = build_feature_views(documents(records, PAGES_SCHEMA))
    scored_df = co_train(
        views, frame(LABELS_SCHEMA, labels), settings=CoTrainingSettings(exchanges=1)
    ).score(views)
    assert collect_row_multiset(scored_df, "doc_id") == Counter(
        row[:1] for row in records
    )
    assert all(
        0 < score < 1 and (labels or score == 0.5)
        for (score,) in rows(scored_df, "score")
    )


def test_empty_input_returns_no_scores(documents, frame):
    views = build_feature_views(documents([], PAGES_SCHEMA))
    assert (
        co_train(
            views,
            frame(LABELS_SCHEMA, [(1, 1)]),
            settings=CoTrainingSettings(exchanges=1),
        )
        .score(views)
        .isEmpty()
    )


def test_accuracy_and_brier_score_on_held_out_sample(spark, samples):
    sample_dir = str(samples / "sf0.1")
    scored_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = rows(scored_df.filter("held_out"), "quality", "predicted", "score")
    assert sum(label == predicted for label, predicted, _ in held_out) >= 0.97 * len(
        held_out
    )
    assert sum((label - score) ** 2 for label, _, score in held_out) <= 0.02 * len(
        held_out
    )


def test_duplicate_rows_do_not_skew_training_sample(documents, frame):
    records = [
        (
            n,
            (
                f"plain words make sentence number {n}"
                if n % 2
                else f"### {n} $$$ {n} !!!"
            ),
        )
        for n in range(60)
    ]
    labels_df = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    settings = CoTrainingSettings(training_rows=60, exchanges=0)
    input_dfs = documents(records), documents(records + records[:2] * 500)
    baseline, with_duplicates = (
        co_train(build_feature_views(df, []), labels_df, settings=settings)
        for df in input_dfs
    )
    assert all(
        with_duplicates.weights[view] == pytest.approx(weights)
        for view, weights in baseline.weights.items()
    )
    assert with_duplicates.combination == pytest.approx(baseline.combination)
