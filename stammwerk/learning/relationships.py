"""Rank foreign key candidates inferred from names, using a model trained on declared foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.catalog.keys import is_key_index
from stammwerk.catalog.relationships import RELATIONSHIP_KEY
from stammwerk.learning.models import Prediction, predict_probability, with_split
from stammwerk.operators.joins import lookup_join, with_existence_flag
from stammwerk.operators.lineage import materialize
from stammwerk.sources.base import Catalog

PARENT_KEY = ["db_name", "parent_table", "parent_column"]
REF_KEY = ["db_name", "ref_table", "ref_column"]


def column_features(catalog: Catalog) -> DataFrame:
    """Return a `facts` struct (type, length, position and key role) per database, table name and column name."""
    key_columns = catalog.index_columns.filter(is_key_index() & ~F.col("is_included"))
    key_widths = key_columns.groupBy("object_id", "index_id").agg(
        F.max("key_ordinal").alias("key_width")
    )
    key_roles = (
        lookup_join(key_columns, key_widths, ["object_id", "index_id"], "inner")
        .groupBy("object_id", "column_id")
        .agg(
            F.min("key_width").alias("key_width"),
            F.max("is_primary_key").alias("in_primary_key"),
            F.max(F.col("key_ordinal") == F.col("key_width")).alias("ends_key"),
        )
    )
    definition = [
        F.lower("data_type").alias("data_type"),
        "max_len",
        "ordinal_position",
        "is_nullable",
    ]
    features = F.struct("key_width", "in_primary_key", "ends_key", *definition)
    return (
        catalog.tables.join(catalog.columns, "object_id")
        .join(key_roles, ["object_id", "column_id"], "left")
        .groupBy("db_name", "table_name", "column_name")
        .agg(F.max(features).alias("facts"))
    )


def build_candidate_examples(catalog: Catalog, candidates: DataFrame) -> DataFrame:
    """Build `terms` from each candidate's two columns and competing candidates, without using declared foreign keys."""
    metadata = materialize(column_features(catalog))
    candidate_stats = candidates.groupBy(*PARENT_KEY).agg(
        F.count("*").alias("rivals"),
        F.min(F.length("ref_table")).alias("shortest_rival"),
    )
    enriched = lookup_join(candidates, metadata.toDF(*REF_KEY, "ref"), REF_KEY)
    enriched = lookup_join(
        enriched,
        metadata.toDF(*PARENT_KEY, "parent").join(candidate_stats, PARENT_KEY),
        PARENT_KEY,
    )

    parent, ref = F.col("parent"), F.col("ref")
    parent_name = F.lower("parent_table")
    ref_name = F.lower("ref_table")
    features = {
        "same_type": [
            parent["data_type"] == ref["data_type"],
            parent["max_len"].eqNullSafe(ref["max_len"]),
        ],
        "parent_role": _key_role_features(parent),
        "ref_role": _key_role_features(ref),
        "both_roles": [*_key_role_features(parent), *_key_role_features(ref)],
        "parent_position": [F.least(parent["ordinal_position"], F.lit(6))],
        "ref_position": [F.least(ref["ordinal_position"], F.lit(6))],
        "nullable": [parent["is_nullable"], ref["is_nullable"]],
        "extends_name": [
            parent_name.contains(ref_name),
            ref_name.contains(parent_name),
        ],
        "shortest_name": [
            F.length("ref_table") == F.col("shortest_rival"),
            F.length("ref_table") < F.length("parent_table"),
        ],
        "rivals": [F.floor(F.log2("rivals"))],
        "target": [ref_name, F.lower("ref_column")],
    }
    terms = [
        F.concat_ws("|", F.lit(name), *[col.cast("string") for col in cols])
        for name, cols in features.items()
    ]
    return enriched.select(*RELATIONSHIP_KEY, F.array(*terms).alias("terms"))


def score_fk_candidates(
    catalog: Catalog, candidates: DataFrame, fk_pairs: DataFrame
) -> Prediction:
    """Score how likely each candidate is a real foreign key. The train/test split is by database, not by candidate.

    In a database that declares foreign keys, a candidate is labelled by whether it matches one of them.
    """
    examples = with_existence_flag(
        build_candidate_examples(catalog, materialize(candidates)),
        fk_pairs,
        RELATIONSHIP_KEY,
        "is_declared",
    )
    examples = with_existence_flag(examples, fk_pairs, ["db_name"], "declares_keys")
    label = F.when(F.col("declares_keys"), F.col("is_declared"))
    labelled = examples.select(*RELATIONSHIP_KEY, "terms", label.alias("label"))
    return predict_probability(with_split(labelled, "db_name"), RELATIONSHIP_KEY)


def _key_role_features(metadata: Column) -> list[Column]:
    return [
        F.coalesce(metadata["key_width"], F.lit(0)),
        metadata["in_primary_key"],
        metadata["ends_key"],
    ]
