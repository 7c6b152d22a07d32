"""Catalog jobs that accept either an input folder path or a `Source` such as a live server."""

from pyspark.sql import DataFrame, SparkSession

from stammwerk.catalog import discovery, drift, keys, relationships, selection, sizes
from stammwerk.operators.lineage import materialize
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sinks.publication import publish_table
from stammwerk.sources.base import TABLE_NAME_COLUMNS, Catalog, Source
from stammwerk.sources.folders import as_source


def schema_discovery(
    spark: SparkSession,
    source: str | Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    format: str = "parquet",
) -> DataFrame:
    """Publish the schema report for all user databases, and list its tables."""
    report = discovery.publish_schema_report(
        _load_catalog(spark, source), target, settings.discovery, format
    )
    return discovery.schema_report_overview(report)


def table_inventory(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every user table with its approximate row count, without writing a report."""
    return discovery.table_inventory(
        _load_catalog(spark, source), settings.discovery
    ).drop("object_id")


def column_inventory(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the columns of every user table as a full data dictionary."""
    catalog = _load_catalog(spark, source)
    return discovery.column_layouts(
        catalog, discovery.user_tables(catalog, settings.discovery)
    )


def column_layouts(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the columns of tables likely to contain article, BOM, price or stock data."""
    catalog = _load_catalog(spark, source)
    inventory = discovery.table_inventory(catalog, settings.discovery)
    return discovery.column_layouts(
        catalog, discovery.layout_targets(inventory, settings.discovery)
    )


def table_sizes(spark: SparkSession, source: str | Source) -> DataFrame:
    """List each table's row count and size in MB, to help choose an export size limit."""
    return sizes.table_sizes(_load_catalog(spark, source)).drop(
        "object_id", "size_bytes"
    )


def largest_tables(spark: SparkSession, source: str | Source) -> DataFrame:
    """List the 40 largest tables in each database."""
    return sizes.largest_tables(_load_catalog(spark, source)).drop("size_bytes")


def key_columns(spark: SparkSession, source: str | Source) -> DataFrame:
    """List the columns of primary keys and unique indexes."""
    return keys.key_columns(_load_catalog(spark, source))


def declared_fks(spark: SparkSession, source: str | Source) -> DataFrame:
    """List the column pairs of all declared foreign keys by name."""
    endpoint_cols = [
        f"{side}_{part}"
        for side in ("parent", "ref")
        for part in ("schema", "table", "column")
    ]
    return keys.foreign_key_pairs(_load_catalog(spark, source)).select(
        "constraint_id", "ord", "db_name", "fk_name", *endpoint_cols
    )


def composite_fks(spark: SparkSession, source: str | Source) -> DataFrame:
    """List foreign keys, one row per constraint, with their aligned column lists."""
    constraints = keys.foreign_keys(
        keys.foreign_key_pairs(_load_catalog(spark, source))
    )
    return keys.with_column_lists_as_text(constraints).drop(
        "parent_schema", "ref_schema"
    )


def fk_closure(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find every table reachable from the business entities via foreign keys, with its hop distance."""
    catalog = _load_catalog(spark, source)
    fk_pairs = materialize(keys.foreign_key_pairs(catalog))
    closure = selection.entity_closure(catalog.tables, fk_pairs, settings.selection)
    return closure.withColumnRenamed("node", "table_name")


def select_tables(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which selection modes include each table, and why."""
    catalog = _load_catalog(spark, source)
    fk_pairs = materialize(keys.foreign_key_pairs(catalog))
    with_reasons = selection.explain_selection(
        catalog.tables, fk_pairs, settings.selection
    )
    return with_reasons.select(*TABLE_NAME_COLUMNS, "in_khk", "in_entities", "reason")


def infer_relationships(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer undeclared relationships between the selected tables from their column names."""
    catalog = _load_catalog(spark, source)
    selected_tables, _ = selection.materialize_selection(catalog, settings.selection)
    return relationships.inferred_relationships(
        catalog, selected_tables, settings.inference
    )


def relationship_catalog(
    spark: SparkSession,
    source: str | Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    format: str = "parquet",
) -> DataFrame:
    """Publish all declared and inferred relationships as a single table."""
    catalog = _load_catalog(spark, source)
    selected_tables, fk_pairs = selection.materialize_selection(
        catalog, settings.selection
    )
    all_relationships = relationships.relationship_catalog(
        catalog, selected_tables, fk_pairs, settings.inference
    )
    return publish_table("_relationships", all_relationships, target, format)


def applicable_constraints(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the foreign keys that an extraction would preserve because both of their tables are selected."""
    selected_tables, fk_pairs = selection.materialize_selection(
        _load_catalog(spark, source), settings.selection
    )
    constraints = relationships.applicable_constraints(
        keys.foreign_keys(fk_pairs), selected_tables
    )
    return keys.with_column_lists_as_text(constraints).drop(
        "parent_schema", "ref_schema"
    )


def constraint_summary(
    spark: SparkSession, source: str | Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the extraction's data volume and number of preserved foreign keys per database."""
    catalog = _load_catalog(spark, source)
    return relationships.extraction_preview(
        catalog, *selection.materialize_selection(catalog, settings.selection)
    )


def table_load_order(spark: SparkSession, source: str | Source) -> DataFrame:
    """Topologically sort tables into load waves, so that referenced tables are loaded first."""
    return relationships.load_order(_load_catalog(spark, source))


def schema_drift(spark: SparkSession, source: str | Source) -> DataFrame:
    """Find columns that are missing or defined differently in some company databases."""
    return drift.schema_drift(_load_catalog(spark, source))


def _load_catalog(spark: SparkSession, source: str | Source) -> Catalog:
    return as_source(spark, source).catalog()
