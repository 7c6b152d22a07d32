"""Pipeline that turns raw documents into packed training sequences using the `stammwerk.llm` operators.

Each stage takes the Spark session, the previous stage's output, and the table directory. Every stage processes the
full text, and all but the last preserve the input columns. Rows with a null id are scored, matched and packed as
usual, but are never treated as duplicates and have no passages removed. Repeated rows count as duplicates, and empty
input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.llm.decontamination import drop_contaminated
from stammwerk.llm.jaccard_join import JaccardJoin
from stammwerk.llm.queries import packing_layout, read_table, training_labels
from stammwerk.llm.repeats import RepeatSearch
from stammwerk.llm.toxicity import fit_toxicity
from stammwerk.operators.lineage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, keeping null and empty texts. Without labels, nothing is dropped."""
    return fit_toxicity(docs, training_labels(spark, sf_dir)).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per cluster of exact and near duplicates. Texts without words never match."""
    return JaccardJoin(docs).keep_one_per_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that already occur in an earlier document.

    Modified documents have `n_chars` recomputed and are dropped if the remaining text is blank.
    """
    removed_col = f"removed_{uuid.uuid4().hex}"
    deduplicated = RepeatSearch().cut(docs, removed_col)
    is_modified = F.size(removed_col) > 0
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return deduplicated.filter(~is_modified | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
