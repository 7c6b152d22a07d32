"""Schema discovery: list databases and tables, and identify those that contain article data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.catalog.sizes import holds_table_rows
from stammwerk.errors import TABLE_FAILURES, describe_failure
from stammwerk.functions.text import contains_any
from stammwerk.operators.frames import create_local_dataframe, sum_or_zero
from stammwerk.operators.ordering import skew_safe_sort
from stammwerk.session import run_concurrently
from stammwerk.settings import DEFAULTS, DiscoveryRules
from stammwerk.sinks.publication import Release, publish
from stammwerk.sources.base import TABLE_NAME_COLUMNS, Catalog, describe_columns
from stammwerk.sources.folders import PlainFolder

log = logging.getLogger(__name__)


def is_user_database(rules: DiscoveryRules) -> Column:
    return ~F.col("db_name").isin(*rules.system_databases)


def user_databases(
    catalog: Catalog, rules: DiscoveryRules = DEFAULTS.discovery
) -> DataFrame:
    """Return the sorted names of all user databases, including empty and unreadable ones."""
    db_rows = [(name,) for name in (*catalog.listed_databases, *catalog.unreadable)]
    db_names = catalog.tables.select("db_name").union(
        create_local_dataframe(catalog.tables.sparkSession, db_rows, "db_name string")
    )
    return db_names.filter(is_user_database(rules)).distinct().orderBy("db_name")


def user_tables(
    catalog: Catalog, rules: DiscoveryRules = DEFAULTS.discovery
) -> DataFrame:
    return catalog.tables.filter(is_user_database(rules))


def is_relevant(rules: DiscoveryRules = DEFAULTS.discovery) -> Column:
    return contains_any(
        F.lower("table_name"), [keyword.lower() for keyword in rules.keywords]
    )


def table_inventory(
    catalog: Catalog, rules: DiscoveryRules = DEFAULTS.discovery
) -> DataFrame:
    """Return every user table that has storage statistics, with its approximate row count."""
    row_counts = catalog.partitions.groupBy("object_id").agg(
        sum_or_zero(F.when(holds_table_rows(), F.col("row_count"))).alias("row_count")
    )
    return (
        user_tables(catalog, rules)
        .join(row_counts, "object_id")
        .select(*TABLE_NAME_COLUMNS, "row_count", "object_id")
    )


def layout_targets(
    inventory: DataFrame, rules: DiscoveryRules = DEFAULTS.discovery
) -> DataFrame:
    """Filter the inventory to the tables whose columns are reported: keyword matches and expected tables."""
    return inventory.filter(
        is_relevant(rules) | F.col("table_name").isin(*rules.expected_tables)
    )


def column_layouts(catalog: Catalog, tables: DataFrame) -> DataFrame:
    """Return the column definitions of the given tables, sorted by table and ordinal position."""
    layouts = tables.join(catalog.columns, "object_id").select(
        *TABLE_NAME_COLUMNS,
        "column_id",
        F.col("ordinal_position").alias("pos"),
        *["column_name", "data_type", "max_len", "is_nullable"],
    )
    return skew_safe_sort(layouts, *TABLE_NAME_COLUMNS, "pos")


def publish_schema_report(
    catalog: Catalog,
    target: str | None,
    rules: DiscoveryRules = DEFAULTS.discovery,
    format: str = "parquet",
) -> Release:
    """Overwrite the schema report: Databases, Tables, RelevantTables, Columns and SkippedDatabases."""
    spark = catalog.tables.sparkSession
    order_by = ["db_name", F.desc("row_count"), "schema_name", "table_name"]
    inventory = table_inventory(catalog, rules)
    skipped_dbs = create_local_dataframe(
        spark, sorted(catalog.unreadable.items()), "db_name string, error string"
    )
    report = {
        "Columns": column_layouts(catalog, layout_targets(inventory, rules)),
        "Tables": skew_safe_sort(inventory, *order_by),
        "RelevantTables": skew_safe_sort(
            inventory.filter(is_relevant(rules)), *order_by
        ),
        "Databases": user_databases(catalog, rules),
        "SkippedDatabases": skipped_dbs,
    }
    return publish(report, target, format)


def schema_report_overview(report: Release) -> DataFrame:
    """Return one row per table in a published schema report, with a relevance flag and its reported column count."""
    relevant_tables = report.read("RelevantTables").select(
        "object_id", F.lit(True).alias("relevant")
    )
    column_counts = (
        report.read("Columns")
        .groupBy(*TABLE_NAME_COLUMNS)
        .agg(F.count("*").alias("layout_columns"))
    )
    return (
        report.read("Tables")
        .join(relevant_tables, "object_id", "left")
        .join(column_counts, TABLE_NAME_COLUMNS, "left")
        .select(*TABLE_NAME_COLUMNS, "row_count", "relevant", "layout_columns")
        .fillna({"relevant": False, "layout_columns": 0})
    )


def file_inventory(folder: PlainFolder) -> DataFrame:
    """Return the columns and exact row count of every table in a folder. Unreadable tables are logged and skipped."""

    def describe_table(table_name: str) -> list[tuple]:
        df = folder.frames[table_name]
        try:
            row_count = df.count()
        except TABLE_FAILURES as error:
            log.warning("Cannot read table %s: %s", table_name, describe_failure(error))
            return []
        return [
            (table_name, pos, column.name, column.data_type, row_count)
            for pos, column in enumerate(describe_columns(df), 1)
        ]

    layouts = run_concurrently(folder.spark, describe_table, folder.frames)
    return create_local_dataframe(
        folder.spark,
        [column for layout in layouts for column in layout],
        "table_name string, pos int, column_name string, data_type string, row_count bigint",
    )
