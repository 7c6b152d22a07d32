"""Declared and inferred column-level relationships, with the extraction preview and table load order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.catalog.keys import foreign_keys, is_key_index
from stammwerk.catalog.sizes import megabytes, storage_totals
from stammwerk.operators.frames import sum_or_zero
from stammwerk.operators.graph import dependency_waves
from stammwerk.operators.joins import (
    lookup_join,
    semi_join,
    with_child_count,
    with_existence_flag,
)
from stammwerk.operators.lineage import materialize
from stammwerk.settings import DEFAULTS, InferenceRules
from stammwerk.sources.base import TABLE_NAME_COLUMNS, Catalog

RELATIONSHIP_KEY = [
    "db_name",
    "parent_table",
    "parent_column",
    "ref_table",
    "ref_column",
]
RELATIONSHIP_SCHEMA = ", ".join(
    f"{name} string" for name in [*RELATIONSHIP_KEY, "kind"]
)


def inferred_relationships(
    catalog: Catalog,
    selected_tables: DataFrame,
    rules: InferenceRules = DEFAULTS.inference,
) -> DataFrame:
    """Match each column of a selected table to every key column of the same name in another selected table.

    Matching is by name only and case-insensitive. Each column of a composite key is a candidate target, so a
    relationship may be inferred in both directions.
    """
    columns = (
        selected_tables.join(catalog.columns, "object_id")
        .withColumn("name", F.lower("column_name"))
        .filter(~F.col("name").isin([name.lower() for name in rules.generic_names]))
    )
    key_columns = columns.join(
        catalog.index_columns.filter(is_key_index()),
        ["object_id", "column_id"],
        "left_semi",
    )
    referenced = key_columns.filter(
        F.length("column_name") >= rules.min_name_length
    ).select(
        "db_name",
        "name",
        F.col("table_name").alias("ref_table"),
        F.col("column_name").alias("ref_column"),
    )
    referencing = columns.select(
        "db_name",
        "name",
        F.col("table_name").alias("parent_table"),
        F.col("column_name").alias("parent_column"),
    )
    matches = referencing.join(referenced, ["db_name", "name"]).filter(
        F.col("parent_table") != F.col("ref_table")
    )
    return matches.select(*RELATIONSHIP_KEY).distinct()


def relationship_catalog(
    catalog: Catalog,
    selected_tables: DataFrame,
    fk_pairs: DataFrame,
    rules: InferenceRules = DEFAULTS.inference,
) -> DataFrame:
    """Return relationships labeled by `kind`: 'declared' for all tables, 'inferred' for selected tables only."""
    declared = (
        fk_pairs.select(*RELATIONSHIP_KEY)
        .distinct()
        .withColumn("kind", F.lit("declared"))
    )
    if not rules.enabled:
        return declared
    return declared.unionByName(
        inferred_relationships(catalog, selected_tables, rules).withColumn(
            "kind", F.lit("inferred")
        )
    )


def relationship_endpoints(relationships: DataFrame) -> DataFrame:
    """Count the relationships in which each (table, column) pair appears on either side."""
    endpoints = [
        F.struct(
            F.col(f"{side}_table").alias("table_name"),
            F.col(f"{side}_column").alias("column_name"),
        )
        for side in ("parent", "ref")
    ]
    return (
        relationships.select(F.inline(F.array_distinct(F.array(*endpoints))))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("relationship_count"))
    )


def applicable_constraints(constraints: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the constraints whose referencing and referenced tables are both in `tables`."""
    parent_matches = semi_join(constraints, tables, {"parent_object_id": "object_id"})
    return semi_join(parent_matches, tables, {"ref_object_id": "object_id"})


def extraction_preview(
    catalog: Catalog, selected_tables: DataFrame, fk_pairs: DataFrame
) -> DataFrame:
    """Summarize the data volume and preserved foreign keys per database for an extraction of `selected_tables`."""
    is_selected = F.col("selected")
    volume_stats = (
        with_existence_flag(catalog.tables, selected_tables, ["object_id"], "selected")
        .join(storage_totals(catalog), "object_id", "left")
        .groupBy("db_name")
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(is_selected).alias("selected_tables"),
            sum_or_zero(F.when(is_selected, F.col("row_count"))).alias("selected_rows"),
            megabytes(sum_or_zero(F.when(is_selected, F.col("pages")))).alias(
                "selected_mb"
            ),
        )
    )

    constraints = foreign_keys(fk_pairs)
    for side in ("parent", "ref"):
        constraints = with_existence_flag(
            constraints,
            selected_tables,
            {f"{side}_object_id": "object_id"},
            f"{side}_selected",
        )
    is_applicable = F.col("parent_selected") & F.col("ref_selected")
    constraint_stats = constraints.groupBy("db_name").agg(
        F.count("*").alias("constraint_count"),
        F.count_if(is_applicable).alias("applicable"),
        F.count_distinct(F.when(is_applicable, F.col("parent_object_id"))).alias(
            "child_tables"
        ),
        F.count_distinct(F.when(is_applicable, F.col("ref_object_id"))).alias(
            "ref_tables"
        ),
        F.sum(F.when(is_applicable, F.col("pair_count"))).alias("column_pairs"),
    )
    return volume_stats.join(constraint_stats, "db_name", "left").fillna(0)


def load_order(catalog: Catalog) -> DataFrame:
    """Assign each table a load `wave` after all tables it references, or null if it is in or depends on a cycle."""
    nodes = catalog.tables.select(F.col("object_id").alias("node"), *TABLE_NAME_COLUMNS)
    edges = catalog.fk_columns.select(
        F.col("parent_object_id").alias("src"), F.col("ref_object_id").alias("dst")
    )
    edges = edges.filter(F.col("src") != F.col("dst")).distinct()
    for endpoint in ("src", "dst"):
        edges = lookup_join(edges, nodes, {endpoint: "node"}, "left_semi")
    edges = materialize(edges)
    with_counts = with_child_count(nodes, edges, {"node": "src"}, "depends_on")
    return with_counts.join(dependency_waves(nodes, edges, scope=[]), "node").select(
        *TABLE_NAME_COLUMNS, "depends_on", "wave"
    )
