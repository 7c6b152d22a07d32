"""Evaluate the models on held-out rows, using metrics computed independently in the tests."""

import math
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stammwerk.learning import jobs, models
from stammwerk.learning.themes import catch_all_themes, spelling_corrections
from stammwerk.sinks.publication import open_release
from stammwerk.statements import expand
from tests.support import assert_matches_sql, open_in_duckdb, rows

PER_ARTICLE_SQL = (
    "SELECT * FROM ${{article_keys}} LEFT JOIN ({}) USING (mandant, artikelnummer)"
)


@pytest.fixture(scope="module")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def checked(spark, sample_dir, target):
    """Return a function that runs a job, validates its keys and labels against SQL, and returns its rows and metrics."""

    def run_and_validate(job, expected_sql: str):
        result = job(spark, sample_dir, target)
        assert_matches_sql(
            result.drop("split", result.columns[-1]),
            open_in_duckdb(sample_dir),
            expand(expected_sql),
        )
        return result.collect(), dict(rows(open_release(spark, target).read("quality")))

    return run_and_validate


def compute_pairwise_auc(scored_rows: list) -> float:
    assert all(0 <= row.score <= 1 for row in scored_rows)
    positive_scores, negative_scores = (
        [row.score for row in scored_rows if row.split == "test" and row.label is label]
        for label in (True, False)
    )
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def test_predict_article_group_beats_majority_class_baseline(checked):
    labels_sql = """SELECT mandant, artikelnummer, min(artikelgruppe) AS label
                FROM artikel SEMI JOIN artikelgruppen USING (mandant, artikelgruppe) GROUP BY ALL"""
    result, metrics = checked(
        jobs.predict_article_group, PER_ARTICLE_SQL.format(labels_sql)
    )
    train_label_counts = Counter(row.label for row in result if row.split == "train")
    test_rows = [row for row in result if row.split == "test"]
    accuracy = statistics.fmean(row.predicted_group == row.label for row in test_rows)
    assert all(row.predicted_group in train_label_counts for row in result)
    assert (
        accuracy
        >= statistics.fmean(
            row.label == train_label_counts.most_common(1)[0][0] for row in test_rows
        )
        + 0.5
    )
    assert metrics["accuracy"] == pytest.approx(accuracy)


def test_spare_part_scores_meet_auc_threshold(checked):
    labels_sql = "SELECT mandant, artikelnummer, bool_or(istersatzteil <> 0) AS label FROM artikel GROUP BY ALL"
    result, metrics = checked(
        jobs.predict_spare_part, PER_ARTICLE_SQL.format(labels_sql)
    )
    assert (
        0.85
        <= compute_pairwise_auc(result)
        == pytest.approx(metrics["area_under_roc"], abs=0.01)
    )


def test_review_decision_scores_meet_auc_threshold(checked):
    labels_sql = (
        "SELECT mandant, artikelnummer, migrieren = 'Ja' AS label FROM ${review_merge}"
    )
    result, _ = checked(
        jobs.predict_review_decision, PER_ARTICLE_SQL.format(labels_sql)
    )
    assert compute_pairwise_auc(result) >= 0.75


def test_predict_purchase_price_beats_median_baseline(checked):
    labels_sql = """SELECT mandant, artikelnummer, list(einzelpreis ORDER BY einzelpreis)[(count(*) + 1) // 2] AS label
                FROM artikellieferant WHERE einzelpreis > 0 GROUP BY ALL"""
    result, metrics = checked(
        jobs.predict_purchase_price, PER_ARTICLE_SQL.format(labels_sql)
    )
    median = statistics.median_low(
        float(row.label) for row in result if row.split == "train"
    )
    test_rows = [row for row in result if row.split == "test"]
    mean_log_error = statistics.fmean(
        abs(math.log(row.predicted_price / float(row.label))) for row in test_rows
    )
    assert all(0 < row.predicted_price < math.inf for row in result)
    assert mean_log_error <= 0.6 * statistics.fmean(
        abs(math.log(median / float(row.label))) for row in test_rows
    )
    assert metrics["mean_log_error"] == pytest.approx(mean_log_error)


def test_relationship_scores_meet_auc_threshold(checked):
    labels_sql = """
        WITH declared AS (SELECT DISTINCT db_name, parent_table, parent_column, ref_table, ref_column, 1 AS hit
                          FROM ${declared_fks})
        SELECT g.*, if(db_name IN (SELECT db_name FROM declared), hit IS NOT NULL, NULL) AS label
        FROM ${infer_relationships} g NATURAL LEFT JOIN declared
    """
    result, _ = checked(jobs.rank_inferred_relationships, labels_sql)
    assert compute_pairwise_auc(result) >= 0.8


def test_train_test_split_uses_last_digit_of_id(frame):
    examples = frame(
        "id string, label int",
        [("A15-x\n", 1), ("10", 1), ("51", 1), ("none", 1), ("5٣", 1), ("20", None)],
    )
    assert rows(models.with_split(examples, "id"), "split") == [
        (s,) for s in "test test train train test unlabelled".split()
    ]


@pytest.mark.parametrize(
    ("model", "label_type", "taught", "contrary"),
    [
        (
            lambda examples: models.predict_probability(examples, ["id"]),
            "boolean",
            True,
            False,
        ),
        (
            lambda examples: models.predict_amount(examples, ["id"], "guess"),
            "decimal(9,2)",
            Decimal(7),
            Decimal(900),
        ),
        (
            lambda examples: models.predict_label(examples, ["id"], "guess"),
            "string",
            "a",
            "b",
        ),
    ],
    ids=["likelihood", "amount", "label"],
)
def test_models_ignore_test_labels_and_handle_small_training_sets(
    frame, model, label_type, taught, contrary
):
    def fit_predict(train_rows: list, test_label) -> dict:
        examples = [*train_rows, ("t5", ["x"], test_label), ("u", [], None)]
        result = model(
            models.with_split(
                frame(f"id string, terms array<string>, label {label_type}", examples),
                "id",
            )
        ).rows
        return dict(rows(result, "id", result.columns[-1]))

    train_rows = [("t1", ["x"], taught), ("t2", ["y"], contrary)]
    assert fit_predict(train_rows, taught) == pytest.approx(
        fit_predict(train_rows, contrary)
    )
    assert None not in fit_predict(train_rows[:1], contrary).values()
    assert set(fit_predict([], contrary).values()) in ({0.5}, {1.0}, {None})


def test_predicts_labels_from_combinations_of_ambiguous_terms(frame):
    examples = [
        (str(n), [f"maker {n // 10 % 17}", f"word {n // 170}"], n // 10)
        for n in range(17 * 17 * 10)
    ]
    split_df = models.with_split(
        frame("id string, terms array<string>, label int", examples), "id"
    )
    metrics = models.predict_label(split_df, ["id"], "guess").quality
    assert 17 * 17 > models.LABELS_PER_BLOCK
    assert metrics["accuracy"] == 1 and metrics["accuracy_of_commonest"] < 0.01


def test_spelling_corrections_handle_long_and_short_words(frame):
    word = "donaudampfschiff" * 6
    word_counts = frame(
        "word string, count int", [(word, 9), (word[1:], 1), ("rad", 9), ("rat", 1)]
    )
    assert dict(rows(spelling_corrections(word_counts))) == {
        word: word,
        word[1:]: word,
        "rad": "rad",
        "rat": "rat",
    }


def test_catch_all_themes_distinguish_products_from_filler_text(frame):
    # Synthetic names, some with deliberate typos.
    regular_names = [f"Drehgeber AB-{n} Stahl" for n in range(6)]
    catch_all_names = [
        "Drrehgeber X-1",
        "alter DREHGEBER",
        "Wägezelle 1kg Stahl",
        "Waegezelle 2kg",
        "Wa\N{COMBINING DIAERESIS}gezelle 3kg",
        *["siehe Text"] * 4,
        "X-9 Stahl",
        None,
    ]
    article_rows = [(f"1{n}", name) for n, name in enumerate(regular_names)] + [
        (f" 999{n}", name) for n, name in enumerate(catch_all_names)
    ]
    articles = frame("artikelnummer string, bezeichnung1 string", article_rows * 2)
    themes = catch_all_themes(
        articles.withColumns(
            {"mandant": F.lit(1), "geaendertam": F.lit(None).cast("timestamp_ntz")}
        )
    )
    assert Counter(rows(themes, "theme", "kind", "theme_size", "regular_articles")) == {
        ("drehgeber", "known_product", 2, 6): 2,
        ("waegezelle", "new_product", 3, 0): 3,
        ("siehe", "filler", 4, 0): 4,
        (None, "unnamed", 2, 0): 2,
    }


def test_clustering_returns_one_row_per_catch_all_article(spark, erp_dir, duck):
    themes = jobs.cluster_catch_all_articles(spark, erp_dir).select(
        "mandant", "artikelnummer"
    )
    assert_matches_sql(
        themes,
        duck,
        expand(
            "FROM ${article_keys} WHERE trim(artikelnummer, ${white_space}) LIKE '999%'"
        ),
    )
