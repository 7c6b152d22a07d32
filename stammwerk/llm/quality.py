"""A quality classifier for a partially labelled corpus, using co-training (Blum and Mitchell, 1998).

Two logistic regression models are trained on separate feature views. The content view uses the words. The metadata
view uses only the document's metadata fields, such as source and language, and its layout. In each round, each model
pseudo-labels the unlabelled documents it is most confident about, and the other model trains on them. Finally, both
are calibrated on held-out labels and combined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.fitting import (
    fit_calibration,
    fit_logistic,
    sample_labels,
    linear_log_odds,
    sigmoid,
)
from stammwerk.llm.tasks import (
    Columns,
    binary_to_rows,
    map_batches,
    map_texts,
    rows_to_binary,
)
from stammwerk.llm.words import (
    WordSpans,
    hash_ngrams,
    is_between,
    split_lines,
    mix64,
    tokenize_whitespace,
)
from stammwerk.operators.frames import quoted
from stammwerk.operators.lineage import materialize
from stammwerk.operators.ordering import first_per_key, top_n_per_group

WORD_SLOTS = 128
AFFIX_SLOTS = 128
FIELD_SLOTS = 64
REPETITION_NGRAM_SIZES = (1, 3)
NUM_LAYOUT_FEATURES = 9
# Every feature is in the range [0, 1] and is quantised to one byte.
VIEW_WIDTHS = {
    "content": WORD_SLOTS + 2 * AFFIX_SLOTS + len(REPETITION_NGRAM_SIZES),
    "metadata": FIELD_SLOTS + NUM_LAYOUT_FEATURES,
}
RIDGE = 0.01
CALIBRATION_FOLDS = 4

type Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings. The models are fitted on at most `training_rows` labelled documents plus pseudo-labels.

    In each of `exchanges` rounds, each view pseudo-labels at most `picks` documents per class, in proportion to the
    class prior, and only with a probability of at least `confidence`. All unlabelled documents are candidates.
    """

    training_rows: int = 20_000
    exchanges: int = 3
    picks: int = 500
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. `handed_over` counts the pseudo-labels that each view produced for the other."""

    weights: Weights
    calibrations: Weights
    combination: np.ndarray
    handed_over: dict[str, int]

    def score(self, views: DataFrame) -> DataFrame:
        """Return `doc_id`, the probability of good quality (`score`) and per-view scores for each row of `views`."""
        schema = (
            "doc_id long, score double, content_score double, metadata_score double"
        )
        return map_batches(views, partial(map, self._score), schema)

    def _score(self, batch: pa.RecordBatch) -> Columns:
        log_odds = _calibrated_log_odds(batch, self.weights, self.calibrations)
        view_scores = {
            f"{view}_score": sigmoid(column)
            for view, column in zip(VIEW_WIDTHS, log_odds.T, strict=True)
        }
        return {
            "doc_id": batch["doc_id"],
            "score": sigmoid(linear_log_odds(log_odds, self.combination)),
            **view_scores,
        }


def build_feature_views(
    documents: DataFrame, fields: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return a materialized DataFrame with `doc_id` and both feature views for each row, computed from the full text.

    `fields` are the metadata columns, of any type. A null field is its own category; a null text is treated as empty.
    """
    slots = [
        F.pmod(F.xxhash64(F.lit(name), quoted(name)), FIELD_SLOTS) for name in fields
    ]
    inputs = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.array(*slots).cast("array<long>").alias("slots"),
    )
    return materialize(
        map_texts(
            inputs, _featurize_batch, "doc_id long, content binary, metadata binary"
        )
    )


def co_train(
    views: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Fit a quality model on `labels`, where 1 marks a good document. With no labels, every document scores 0.5.

    Training rows are deduplicated by `doc_id`.
    """
    sample = materialize(sample_labels(labels, label_col, settings.training_rows))
    labelled = first_per_key(
        views.join(F.broadcast(sample), "doc_id"), ["doc_id"], list(VIEW_WIDTHS)
    )
    is_calibration = F.pmod(F.xxhash64("doc_id"), CALIBRATION_FOLDS) == 0
    labelled = (
        labelled.withColumn("calibrates", is_calibration).toArrow().sort_by("doc_id")
    )
    holdout = labelled.filter(pc.field("calibrates"))
    train = labelled.filter(~pc.field("calibrates"))

    labelled_ids = labels.filter(F.col(label_col).isNotNull()).select("doc_id")
    unlabelled = materialize(views.dropna().join(labelled_ids, "doc_id", "left_anti"))
    positive_rate = (_labels(train).sum() + 1) / (train.num_rows + 2)
    training_sets = {view: [train] for view in VIEW_WIDTHS}
    weights, pseudo_label_counts = _fit_view_models(training_sets), dict.fromkeys(
        VIEW_WIDTHS, 0
    )
    for _ in range(settings.exchanges):
        selected = materialize(
            _select_pseudo_labels(unlabelled, weights, positive_rate, settings)
        )
        unlabelled = unlabelled.join(
            F.broadcast(selected.select("doc_id")), "doc_id", "left_anti"
        )
        pseudo_labels = selected.toArrow().sort_by("doc_id")
        for teacher, student in zip(VIEW_WIDTHS, reversed(VIEW_WIDTHS), strict=True):
            training_sets[student].append(
                pseudo_labels.filter(pc.field("teacher") == teacher)
            )
            pseudo_label_counts[teacher] += training_sets[student][-1].num_rows
        weights = _fit_view_models(training_sets)

    y_true = _labels(holdout)
    calibrations = {
        view: fit_calibration(_log_odds(holdout, weights, view), y_true, (1, 0))
        for view in VIEW_WIDTHS
    }
    combination = fit_calibration(
        _calibrated_log_odds(holdout, weights, calibrations), y_true, (0.5, 0.5, 0)
    )
    return QualityModel(weights, calibrations, combination, pseudo_label_counts)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: Weights,
    positive_rate: float,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Select the highest-margin documents for each view (`teacher`), with their predicted `label`."""

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        view_log_odds = {
            f"by_{view}": _log_odds(batch, weights, view).ravel()
            for view in VIEW_WIDTHS
        }
        return {"doc_id": batch["doc_id"], **view_log_odds}

    scored = map_batches(
        unlabelled,
        partial(map, predict_batch),
        "doc_id long, by_content double, by_metadata double",
    )
    predictions = scored.toDF("doc_id", *VIEW_WIDTHS).unpivot(
        "doc_id", list(VIEW_WIDTHS), "teacher", "log_odds"
    )
    margin = F.round(F.abs("log_odds"), 6)
    confident = predictions.filter(
        margin >= float(np.log(settings.confidence / (1 - settings.confidence)))
    ).select(
        "doc_id",
        "teacher",
        (F.col("log_odds") > 0).alias("label"),
        margin.alias("margin"),
    )
    ranked = top_n_per_group(
        confident,
        ["teacher", "label"],
        [F.desc("margin"), "doc_id"],
        settings.picks,
        "place",
    )
    quota = F.ceil(
        settings.picks
        * F.when(F.col("label"), positive_rate).otherwise(1 - positive_rate)
    )
    selected = ranked.filter(F.col("place") <= quota).select(
        "doc_id", "teacher", "label"
    )
    return unlabelled.join(F.broadcast(selected), "doc_id").dropDuplicates(
        ["doc_id", "teacher"]
    )


def _fit_view_models(training_sets: dict[str, list[pa.Table]]) -> Weights:
    return {
        view: fit_logistic(
            np.vstack([_features(table, view) for table in tables]),
            np.concatenate(list(map(_labels, tables))),
            RIDGE,
        )
        for view, tables in training_sets.items()
    }


def _labels(rows: pa.Table) -> np.ndarray:
    return rows["label"].to_numpy()


def _features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return binary_to_rows(rows[view], "u1", VIEW_WIDTHS[view]) / np.float32(255)


def _log_odds(
    rows: pa.Table | pa.RecordBatch, weights: Weights, view: str
) -> np.ndarray:
    return linear_log_odds(_features(rows, view), weights[view])[:, None]


def _calibrated_log_odds(
    rows: pa.Table | pa.RecordBatch, weights: Weights, calibrations: Weights
) -> np.ndarray:
    return np.column_stack(
        [
            linear_log_odds(_log_odds(rows, weights, view), calibrations[view])
            for view in VIEW_WIDTHS
        ]
    )


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(batch["text"])
    slots = batch["slots"].flatten().to_numpy().reshape(batch.num_rows, -1)
    field_features = np.zeros((batch.num_rows, FIELD_SLOTS))
    np.put_along_axis(field_features, slots, 1, axis=1)
    layout = _layout_features(words, split_lines(batch["text"]))
    features = {
        "content": _content_features(words),
        "metadata": np.column_stack([field_features, *layout]),
    }
    encoded = {
        view: rows_to_binary(np.rint(values.clip(0, 1) * 255).astype("u1"))
        for view, values in features.items()
    }
    return {"doc_id": batch["doc_id"], **encoded}


def _content_features(words: WordSpans) -> np.ndarray:
    """Compute hashed word, prefix and suffix frequencies, and the fractions of duplicate n-grams."""

    def hashed_frequencies(hashes: np.ndarray, num_slots: int) -> np.ndarray:
        flat_idx = words.owners * num_slots + (hashes & (num_slots - 1)).view(np.int64)
        counts = np.bincount(flat_idx, minlength=len(words.counts) * num_slots).reshape(
            -1, num_slots
        )
        return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])

    def hash_byte_pairs(offsets: np.ndarray) -> np.ndarray:
        return mix64(
            words.data[offsets].astype(np.uint64) << 8 | words.data[offsets + 1]
        )

    duplicate_fractions = []
    for size in REPETITION_NGRAM_SIZES:
        starts = words.window_starts(size)
        ngrams = hash_ngrams(words.hashes, size)[starts]
        duplicate_fractions.append(
            _duplicate_fraction(ngrams, words.owners[starts], len(words.counts))
        )
    affixes = [
        hashed_frequencies(hash_byte_pairs(offsets), AFFIX_SLOTS)
        for offsets in (words.starts, words.ends - 2)
    ]
    return np.column_stack(
        [hashed_frequencies(words.hashes, WORD_SLOTS), *affixes, *duplicate_fractions]
    )


def _layout_features(words: WordSpans, lines: WordSpans) -> list[np.ndarray]:
    """Compute byte and line counts, mean line and word lengths, character class ratios and duplicate line fraction."""

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(mask), np.append(words.text_starts, len(mask))
            )
        )

    word_bytes = np.maximum(
        np.bincount(words.owners, words.ends - words.starts, len(words.counts)), 1
    )
    is_upper = is_between(words.data, "A", "Z")
    is_digit = is_between(words.data, "0", "9")
    is_non_ascii = words.data >= 0x80
    is_punct = is_between(words.data, "!", "~") & ~(
        is_upper | is_digit | is_between(words.data, "a", "z")
    )
    line_counts = np.maximum(lines.counts, 1)
    return [
        np.log(word_bytes) / 16,
        np.log(line_counts) / 10,
        np.log1p(word_bytes / line_counts) / 10,
        np.log1p(word_bytes / np.maximum(words.counts, 1)) / 4,
        *[
            np.sqrt(count_per_doc(mask) / word_bytes)
            for mask in (is_upper, is_digit, is_non_ascii, is_punct)
        ],
        _duplicate_fraction(lines.hashes, lines.owners, len(word_bytes)),
    ]


def _duplicate_fraction(
    hashes: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return the fraction of each document's hashes that duplicate an earlier one."""
    sorted_keys = np.sort(doc_idx << 40 | (hashes >> 24).view(np.int64))
    duplicate_counts = np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40, minlength=num_docs
    )
    return duplicate_counts / np.maximum(np.bincount(doc_idx, minlength=num_docs), 1)
