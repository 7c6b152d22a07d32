"""End-to-end pipeline jobs on a delivered folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stammwerk.catalog.discovery import file_inventory
from stammwerk.extract.slim_copy import MAX_TABLE_MB, copy_report, copy_small_tables
from stammwerk.plans.files import extract_folder
from stammwerk.plans.handover import HandoverPipeline
from stammwerk.session import new_scratch_path
from stammwerk.settings import DEFAULTS, SelectionRules, Settings
from stammwerk.sources.folders import DeliveredFolder, ForeignKey, PlainFolder

# The sales warehouse is exported alongside the ERP tables. Its files have no catalog, so its tables, foreign
# keys and product data selection rules are declared here.
SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "embeddings",
)
WAREHOUSE_TABLES = (
    *SALES_TABLES,
    "documents",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)
SALES_KEYS = (
    ForeignKey("nation", ("n_regionkey",), "region"),
    ForeignKey("customer", ("c_nationkey",), "nation"),
    ForeignKey("supplier", ("s_nationkey",), "nation"),
    ForeignKey("orders", ("o_custkey",), "customer"),
    ForeignKey("lineitem", ("l_orderkey",), "orders"),
    ForeignKey("lineitem", ("l_partkey",), "part"),
    ForeignKey("lineitem", ("l_suppkey",), "supplier"),
)
SALES_SELECTION = SelectionRules(
    seed_keywords=("part",),
    excluded_fragments=("line",),
    excluded_prefixes=(),
    extra_tables=("embeddings",),
)


def source_to_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run discovery, extraction, constraints and reports, and summarize their outputs."""
    return HandoverPipeline(
        DeliveredFolder(spark, data_dir),
        target or new_scratch_path(spark, "handover"),
        settings,
    ).run()


def folder_inventory(
    spark: SparkSession, data_dir: str, tables: Sequence[str] | None = WAREHOUSE_TABLES
) -> DataFrame:
    """List the columns and exact row counts of table files that have no catalog."""
    return file_inventory(PlainFolder(spark, data_dir, tables))


def folder_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[str] | None = SALES_TABLES,
    foreign_keys: Sequence[ForeignKey] = SALES_KEYS,
    rules: SelectionRules = SALES_SELECTION,
) -> DataFrame:
    """Extract table files that have no catalog using the given foreign keys and rules, and count orphan rows."""
    folder = PlainFolder(spark, data_dir, tables, foreign_keys)
    return extract_folder(folder, rules, target or new_scratch_path(spark, "extract"))


def folder_slim_copy(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[str] | None = WAREHOUSE_TABLES,
    max_table_mb: float = MAX_TABLE_MB,
) -> DataFrame:
    """Rank table files that have no statistics by their size on disk, and copy those within the size limit."""
    target = target or new_scratch_path(spark, "slim-copy")
    copy = copy_small_tables(
        PlainFolder(spark, data_dir, tables), PlainFolder.DATABASE, target, max_table_mb
    )
    return copy_report(copy).select(
        "table_name", "size_bytes", "size_mb", "size_rank", "status", "row_count"
    )
