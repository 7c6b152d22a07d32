"""Toxic passage detection using maximal scoring segments, a technique from biological sequence analysis.

1. Score each word by its log-odds of occurring in a toxic rather than a clean document, under a Dirichlet prior,
   minus a small penalty that gives ordinary text a negative drift.
2. Find all maximal segments of a text in one linear scan (Ruzzo and Tompa, 1999).
3. Test the segments for significance. In clean text the top score follows a Gumbel distribution (Karlin and Altschul,
   1990). Fitted to the clean training documents, it gives E-values: the number of such segments expected by chance.
4. Sum the surprisal of a document's passages and calibrate it to a probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.fitting import (
    fit_calibration,
    sample_labels,
    linear_log_odds,
    sigmoid,
)
from stammwerk.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
    make_text_udf,
    text_slices,
)
from stammwerk.llm.words import WordSpans, hash_ngrams, mix64, tokenize_alphanumeric
from stammwerk.operators.lineage import materialize

TRAINING_ROWS = 100_000
# Words are counted in two hash tables and take the lower of their two scores, so that a hash collision with a toxic
# word does not make a word toxic. This keeps the model size fixed without pruning the vocabulary.
SLOT_BITS = 20
SLOTS = 2 << SLOT_BITS
# The prior adds this many documents per word to the minority class, and proportionally more to the majority class.
PSEUDO_COUNT = 0.5
# Log-odds are reduced by this many standard errors, so that a word seen once or twice contributes no evidence.
STANDARD_ERRORS = 2.0
WORD_PENALTY = 0.02
# Repeats within this many words add no evidence; otherwise weak scores would accumulate in repetitive text.
REPEAT_WINDOW_WORDS = 200
# E-value threshold for significance: the expected number of equally strong passages in a clean document.
SIGNIFICANCE = 0.01
TAIL_FRACTION = 0.05
# Default slope and intercept for mapping log evidence to log-odds, used when the labels are uninformative.
DEFAULT_CALIBRATION = (2.0, -4.0)
FAMILY_SKETCHES, FAMILY_GRAM = 3, 5

PREDICTION_SCHEMA = "struct<score: double, passages: array<struct<start: int, end: int, log_odds: double, e_value: double>>>"


@dataclass(frozen=True)
class ExtremeValues:
    """Null model: clean text has `rate * exp(-decay * (score - level))` segments per word that reach a given score."""

    level: float
    decay: float
    rate: float
    usual_words: float

    @classmethod
    def fit(cls, max_scores: np.ndarray, word_counts: np.ndarray) -> "ExtremeValues":
        """Fit a peaks-over-threshold model. One pseudo-observation keeps it defined for few or no documents."""
        threshold = (
            float(np.quantile(max_scores, 1 - TAIL_FRACTION))
            if len(max_scores)
            else 0.0
        )
        excess = max_scores[max_scores > threshold] - threshold
        mean_words = (word_counts.sum() + 1) / (len(word_counts) + 1)
        exposure = np.maximum(word_counts, mean_words).sum() + 1
        return cls(
            threshold,
            (len(excess) + 1) / (excess.sum() + 1),
            (len(excess) + 1) / exposure,
            mean_words,
        )

    def log_e_values(self, scores: np.ndarray, word_count: int) -> np.ndarray:
        """Return log E-values. Length is floored at the mean, so weak scores in short texts are not significant."""
        return np.log(self.rate * max(word_count, self.usual_words)) - self.decay * (
            scores - self.level
        )

    def evidence(self, scores: np.ndarray, word_count: int) -> float:
        """Return the log-scaled total surprisal of a text's significant segments, falling back to its top segment."""
        if not len(scores):
            return 0.0
        log_e = self.log_e_values(scores, word_count)
        significant = log_e[log_e <= np.log(SIGNIFICANCE)]
        return float(
            np.log1p(
                np.logaddexp(
                    0, -(significant if len(significant) else log_e.min())
                ).sum()
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    slot_scores: Broadcast
    chance: ExtremeValues
    calibration: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1, and all significant `passages` for each input row.

        A passage has code point offsets, its summed `log_odds` and its `e_value`. The score depends only on the
        row's full text; null and empty texts score the same as a text with no positive-scoring words.
        """
        return documents.select(
            "doc_id", self._verdict(documents).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that score below `threshold`, preserving all columns."""
        return documents.filter(self._verdict(documents)["score"] < threshold)

    def _verdict(self, documents: DataFrame) -> Column:
        return make_text_udf(documents.sparkSession, self._judge, PREDICTION_SCHEMA)(
            F.col("text").cast("string")
        )

    def _judge(self, texts: pa.Array) -> list[dict]:
        words = tokenize_alphanumeric(texts)
        text_segments = _segments_by_text(
            words, self.slot_scores.value[_hash_to_slots(words)].min(axis=0)
        )
        evidence = np.zeros((len(texts), 1))
        passages = [[] for _ in texts]
        for idx, segments in text_segments.items():
            evidence[idx] = self.chance.evidence(segments[:, 2], words.counts[idx])
            e_values = np.exp(
                self.chance.log_e_values(segments[:, 2], words.counts[idx])
            )
            significant = e_values <= SIGNIFICANCE
            if significant.any():
                starts, ends = words.character_spans(
                    idx, segments[significant, :2].astype(int)
                ).T.tolist()
                passages[idx] = list(
                    zip(
                        starts,
                        ends,
                        segments[significant, 2],
                        e_values[significant],
                        strict=True,
                    )
                )
        scores = sigmoid(linear_log_odds(evidence, self.calibration))
        return [
            {"score": score, "passages": spans}
            for score, spans in zip(scores, passages, strict=True)
        ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on at most `training_rows` documents labelled 0 or 1 in `labels`.

    Near-duplicates are deduplicated first; otherwise all rare words of a frequently copied text would look toxic.
    Rows with the same id count as one document, using the text that sorts last. Calibration uses leave-one-out
    scores of the training documents. Unless both classes have examples, no word gets a positive score.
    """
    sc = documents.sparkSession.sparkContext
    training_df = _select_training_texts(
        documents, sample_labels(labels, label_col, training_rows)
    )
    counts = _count_document_frequencies(training_df)
    totals = counts.sum(axis=1)
    left_out = sc.broadcast(
        np.stack(
            [
                _compute_slot_scores(counts - onehot[:, None], totals)
                for onehot in np.eye(2)
            ]
        )
    )
    schema = "label boolean, words long, scores array<double>"
    scored_df = materialize(
        map_texts(training_df, partial(_score_leave_one_out, left_out), schema)
    )
    left_out.unpersist()

    clean = (
        scored_df.filter(~F.col("label"))
        .select(F.coalesce(F.array_max("scores"), F.lit(0.0)), "words")
        .toArrow()
    )
    null_model = ExtremeValues.fit(clean[0].to_numpy(), clean[1].to_numpy())
    examples = map_batches(
        scored_df,
        partial(map, partial(_compute_evidence, null_model)),
        "label boolean, evidence double",
    ).toArrow()
    evidence = examples["evidence"].to_numpy()[:, None]
    is_toxic = examples["label"].to_numpy()
    calibration = (
        fit_calibration(evidence, is_toxic, DEFAULT_CALIBRATION)
        if totals.all()
        else DEFAULT_CALIBRATION
    )
    return ToxicityModel(
        sc.broadcast(_compute_slot_scores(counts, totals)),
        null_model,
        np.array(calibration),
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal scoring subsequences as (start, exclusive stop, sum), in linear time.

    Each positive score starts a candidate. It is merged with all candidates back to the nearest one that starts at a
    lower cumulative sum, provided that one also ends lower. Back-pointers to that predecessor avoid repeat visits.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores, dtype=float)])
    indices = np.flatnonzero(scores > 0)
    candidates = []
    for idx, low, high in zip(
        indices.tolist(),
        totals[indices].tolist(),
        totals[indices + 1].tolist(),
        strict=True,
    ):
        start, predecessor = idx, len(candidates) - 1
        while predecessor >= 0:
            prev_start, _, prev_low, prev_high, prev_predecessor = candidates[
                predecessor
            ]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[predecessor:]
            predecessor = prev_predecessor
        candidates.append((start, idx + 1, low, high, predecessor))
    return [(start, stop, high - low) for start, stop, low, high, _ in candidates]


def _segments_by_text(
    words: WordSpans, word_scores: np.ndarray
) -> dict[int, np.ndarray]:
    word_scores[_find_recent_repeats(words, np.flatnonzero(word_scores > 0))] = 0
    candidate_texts = np.unique(words.owners[word_scores > 0]).tolist()
    return {
        text_idx: np.array(
            maximal_segments(
                word_scores[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            )
        )
        for text_idx in candidate_texts
    }


def _find_recent_repeats(words: WordSpans, positions: np.ndarray) -> np.ndarray:
    """Return the positions whose word also occurs in the preceding `REPEAT_WINDOW_WORDS` words of the same text."""
    positions = positions[np.argsort(words.hashes[positions], kind="stable")]
    is_repeat = (np.diff(words.hashes[positions]) == 0) & (
        np.diff(words.owners[positions]) == 0
    )
    return positions[1:][is_repeat & (np.diff(positions) <= REPEAT_WINDOW_WORDS)]


def _hash_to_slots(words: WordSpans) -> np.ndarray:
    """Return each word's slot in the two hash tables, with one row per table."""
    size = 1 << SLOT_BITS
    return np.stack(
        [words.hashes & (size - 1), (words.hashes >> (64 - SLOT_BITS)) + size]
    ).view(np.int64)


def _compute_slot_scores(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    if not totals.all():
        return np.full(SLOTS, -WORD_PENALTY, np.float32)
    clean, toxic = (
        np.maximum(counts, 0) + (PSEUDO_COUNT * totals / totals.min())[:, None]
    )
    log_odds = np.log(toxic / totals[1]) - np.log(clean / totals[0])
    return (
        np.maximum(log_odds - STANDARD_ERRORS / np.sqrt(toxic), 0) - WORD_PENALTY
    ).astype(np.float32)


def _select_training_texts(
    documents: DataFrame, sampled_labels: DataFrame
) -> DataFrame:
    """Deduplicate the sample per class, keeping documents with the lowest id in all of their MinHash buckets."""
    labelled = select_id_and_text(documents).join(F.broadcast(sampled_labels), "doc_id")
    labelled = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    minhash_udf = make_text_udf(
        documents.sparkSession, _compute_minhash_signatures, "array<long>"
    )
    labelled = materialize(labelled.withColumn("sketches", minhash_udf("text")))
    bucket_min_ids = (
        labelled.select("doc_id", "label", F.posexplode("sketches"))
        .groupBy("label", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .filter(F.col("count") >= FAMILY_SKETCHES)
    )
    return labelled.join(
        F.broadcast(materialize(canonical_ids)), "doc_id", "left_semi"
    ).select("label", "text")


def _compute_minhash_signatures(texts: pa.Array) -> list[list[int]]:
    """Return a MinHash signature per text. Texts shorter than one n-gram use the sum of their word hashes."""
    words = tokenize_alphanumeric(texts)
    starts = words.window_starts(FAMILY_GRAM)
    ngram_hashes = hash_ngrams(words.hashes, FAMILY_GRAM)[starts]
    text_idx = words.owners[starts]
    hash_sums = np.zeros(len(texts), np.uint64)
    np.add.at(hash_sums, words.owners, words.hashes)
    signatures = np.tile(
        np.where(words.counts < FAMILY_GRAM, hash_sums, np.iinfo(np.uint64).max),
        (FAMILY_SKETCHES, 1),
    )
    for min_hashes in signatures:
        ngram_hashes = mix64(ngram_hashes)
        np.minimum.at(min_hashes, text_idx, ngram_hashes)
    return signatures.view(np.int64).T.tolist()


def _count_document_frequencies(training_df: DataFrame) -> np.ndarray:
    """Return each slot's document frequency per class: row 0 for clean documents and row 1 for toxic ones."""

    def count_partition(batches):
        counts = np.zeros(2 * SLOTS, np.int32)
        for batch in text_slices(batches):
            words = tokenize_alphanumeric(batch["text"])
            keys = np.sort(words.owners * SLOTS + _hash_to_slots(words), axis=None)
            text_idx, slots = np.divmod(keys[np.diff(keys, prepend=-1) != 0], SLOTS)
            np.add.at(
                counts,
                batch["label"].to_numpy(zero_copy_only=False)[text_idx] * SLOTS + slots,
                np.int32(1),
            )
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "documents": counts[cells]}

    totals = (
        map_batches(training_df, count_partition, "cell int, documents int")
        .groupBy("cell")
        .sum("documents")
        .toArrow()
    )
    counts = np.zeros(2 * SLOTS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(2, SLOTS)


def _score_leave_one_out(left_out: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = tokenize_alphanumeric(batch["text"])
    word_labels = batch["label"].cast(pa.int64()).to_numpy()[words.owners]
    segments = _segments_by_text(
        words, left_out.value[word_labels, _hash_to_slots(words)].min(axis=0)
    )
    scores = [
        segments[idx][:, 2].tolist() if idx in segments else []
        for idx in range(batch.num_rows)
    ]
    return {"label": batch["label"], "words": words.counts, "scores": scores}


def _compute_evidence(chance: ExtremeValues, batch: pa.RecordBatch) -> Columns:
    rows = zip(
        batch["scores"].to_numpy(zero_copy_only=False),
        batch["words"].to_pylist(),
        strict=True,
    )
    return {
        "label": batch["label"],
        "evidence": [
            chance.evidence(scores, word_count) for scores, word_count in rows
        ],
    }
