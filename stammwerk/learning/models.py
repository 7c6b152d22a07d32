"""Models for examples with an array of feature `terms` and a `label`, which is null when unknown.

Each model trains only on rows whose `split` is 'train', predicts for all rows, and handles a training set that is
empty or has a single distinct label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.frames import union_by_name
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize, materialize_measured
from stammwerk.operators.ordering import first_per_key, with_running_total
from stammwerk.session import new_scratch_path

# Number of hash buckets for terms, which keeps the size of a linear model independent of the data.
HASHED_FEATURES = 1 << 16
# Each additional iteration rescans the training rows for little gain.
TRAINING_PASSES = 25
# Votes are counted for this many labels at a time, which caps each broadcast block of the model at 64 MB.
LABELS_PER_BLOCK = 256

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


@dataclass(frozen=True)
class Prediction:
    """The examples with a prediction in place of their terms, and the evaluation metrics on the test set."""

    rows: DataFrame
    quality: dict[str, float | None]


def with_split(examples: DataFrame, id_column: str) -> DataFrame:
    """Add a deterministic `split`. Labelled rows are held out if the last digit in `id_column` is 0 or 5."""
    is_test = F.regexp_extract(F.reverse(id_column), "[0-9]", 0).isin("0", "5")
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return examples.withColumn("split", split)


def predict_probability(examples: DataFrame, key: list[str]) -> Prediction:
    """Predict the probability (`score`) that the boolean label is true, using logistic regression."""
    examples = materialize(_hash_terms(examples))
    train = examples.filter(IS_TRAIN).withColumn(
        "target", F.col("label").cast("double")
    )
    count, positive_count = train.agg(F.count("*"), F.count_if("label")).first()
    if 0 < positive_count < count:
        estimator = LogisticRegression(
            labelCol="target",
            regParam=10 / count,
            standardization=False,
            maxIter=TRAINING_PASSES,
        )
        model = _strip_training_summary(estimator.fit(train), examples.sparkSession)
        scored = model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn("score", F.lit((positive_count + 1) / (count + 2)))
    predictions = materialize(scored.select(*key, "split", "label", "score"))

    test = predictions.filter(IS_TEST).withColumn(
        "target", F.col("label").cast("double")
    )
    count, positive_count = test.agg(F.count("*"), F.count_if("label")).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target"
    )
    auc = evaluator.evaluate(test) if 0 < positive_count < count else None
    return Prediction(
        predictions,
        {"test_rows": count, "true_test_rows": positive_count, "area_under_roc": auc},
    )


def predict_amount(
    examples: DataFrame, key: list[str], output_column: str
) -> Prediction:
    """Predict a positive label using ridge regression on its logarithm, clipped to the range seen in training."""
    examples = materialize(_hash_terms(examples).withColumn("target", F.log("label")))
    train = examples.filter(IS_TRAIN)
    count, log_min, log_median, log_max = train.agg(
        F.count("*"),
        F.min("target"),
        F.percentile_approx("target", 0.5),
        F.max("target"),
    ).first()
    if count and log_min < log_max:
        estimator = LinearRegression(
            labelCol="target",
            regParam=2 / count,
            standardization=False,
            solver="l-bfgs",
            maxIter=TRAINING_PASSES,
        )
        scored = estimator.fit(train).transform(examples)
        log_prediction = F.least(
            F.greatest("prediction", F.lit(log_min)), F.lit(log_max)
        )
    else:
        scored = examples
        log_prediction = F.lit(log_median or 0.0)
    predictions = materialize(
        scored.select(
            *key, "split", "label", F.exp(log_prediction).alias(output_column)
        )
    )

    metrics = predictions.filter(IS_TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log(output_column) - F.log("label"))).alias("mean_log_error"),
        F.avg(F.abs((log_median or 0.0) - F.log("label"))).alias(
            "mean_log_error_of_median"
        ),
    )
    return Prediction(predictions, metrics.first().asDict())


def predict_label(
    examples: DataFrame, key: list[str], output_column: str
) -> Prediction:
    """Predict a multiclass label by weighted voting over hashed terms. Supports any number of labels.

    A term votes for every label it co-occurs with. The weight is the label's share of the term's examples to the
    fourth power, so one discriminative term can outweigh many weak ones. Examples without votes fall back to the
    most frequent label.
    """
    buckets = F.array_distinct(
        F.transform("terms", lambda term: F.pmod(F.hash(term), F.lit(HASHED_FEATURES)))
    )
    examples = materialize(examples.withColumn("terms", buckets))
    train = examples.filter(IS_TRAIN)
    indexed_labels = with_running_total(
        train.groupBy("label").count(), [], "label", F.lit(1), "number"
    )
    labels, label_count = materialize_measured(indexed_labels, F.count("*"))
    most_frequent = labels.orderBy(F.desc("count"), "label").first()
    fallback = F.lit(most_frequent and most_frequent["label"]).cast(
        examples.schema["label"].dataType
    )

    pair_counts = (
        train.select(F.explode("terms").alias("term"), "label")
        .groupBy("term", "label")
        .count()
    )
    term_totals = pair_counts.groupBy("term").agg(F.sum("count").alias("total"))
    stats = lookup_join(
        lookup_join(pair_counts, term_totals, ["term"], "inner"),
        labels.drop("count"),
        ["label"],
        "inner",
    )
    model = materialize(
        stats.select(
            "term",
            "number",
            F.pow(F.col("count") / (F.col("total") + 1), 4).alias("vote"),
        )
    )

    block_starts = range(1, max(label_count, 1) + 1, LABELS_PER_BLOCK)
    block_exprs = (
        _best_label_in_block(model, start).alias("best") for start in block_starts
    )
    candidates = union_by_name(
        materialize(examples.select(*key, expr).select(*key, "best.*"))
        for expr in block_exprs
    )
    top_labels = first_per_key(
        candidates.filter(F.col("votes") > 0), key, [-F.col("votes"), "number"]
    )
    top_labels = lookup_join(
        top_labels,
        labels.select("number", F.col("label").alias(output_column)),
        ["number"],
        "inner",
    )
    predicted_label = F.coalesce(output_column, fallback).alias(output_column)
    predictions = materialize(
        examples.join(top_labels, key, "left").select(
            *key, "split", "label", predicted_label
        )
    )

    metrics = predictions.filter(IS_TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col(output_column) == F.col("label")).cast("double")).alias(
            "accuracy"
        ),
        F.avg((fallback == F.col("label")).cast("double")).alias(
            "accuracy_of_commonest"
        ),
    )
    return Prediction(predictions, metrics.first().asDict())


def _best_label_in_block(model: DataFrame, block_start: int) -> Column:
    """Return the `votes` and `number` of the block's top label for an example's `terms`. Ties go to the lowest number."""
    block = model.filter(
        F.col("number").between(block_start, block_start + LABELS_PER_BLOCK - 1)
    ).toArrow()
    terms, row_indices = np.unique(block["term"].to_numpy(), return_inverse=True)
    # Row 0 is reserved for terms with no votes for any label in this block.
    term_to_row = np.zeros(HASHED_FEATURES, np.int32)
    votes = np.zeros((len(terms) + 1, LABELS_PER_BLOCK), np.float32)
    term_to_row[terms] = np.arange(len(terms)) + 1
    votes[row_indices + 1, block["number"].to_numpy() - block_start] = block[
        "vote"
    ].to_numpy()
    broadcast_block = model.sparkSession.sparkContext.broadcast((term_to_row, votes))

    @F.arrow_udf("struct<votes: float, number: long>")
    def count_votes(term_lists: pa.Array) -> pa.Array:
        term_to_row, votes = broadcast_block.value
        totals = np.zeros((len(term_lists), votes.shape[1]), np.float32)
        for total, example_terms in zip(totals, term_lists.to_pylist(), strict=True):
            votes[term_to_row[example_terms or []]].sum(axis=0, out=total)
        best = totals.max(axis=1), totals.argmax(axis=1) + block_start
        return pa.StructArray.from_arrays(best, ["votes", "number"])

    return count_votes("terms")


def _hash_terms(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    return hashing_tf.transform(examples).drop("terms")


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, which references the session.

    A session that has observed metrics is not serializable in Spark 4.1, so such a model could not be sent to tasks.
    """
    path = new_scratch_path(spark, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)
