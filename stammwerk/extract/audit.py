"""Validate a third-party extract against its own manifests, without access to the source."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.errors import TABLE_FAILURES, describe_failure
from stammwerk.extract import store
from stammwerk.extract.store import Extract
from stammwerk.operators.frames import create_local_dataframe
from stammwerk.quality.keys import count_orphans_per_table
from stammwerk.session import run_concurrently

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = "table_name string, manifest_rows bigint, found_columns array<string>, size_bytes bigint"


@dataclass(frozen=True)
class AuditResult:
    """Audit report with one row per manifest table, plus the total extract size in MB (1,000,000 bytes)."""

    tables: DataFrame
    size_mb: float


def audit_extract(spark: SparkSession, path: str) -> AuditResult:
    """Validate every table listed in `_tables` with a full, read-only scan.

    A table is 'intact' if its row count and column names match the manifests, and 'damaged' otherwise. A missing
    or unreadable table is damaged, has a null `row_count`, and is treated as empty in foreign key checks.
    `violating_rows` counts rows that violate at least one of the table's `constraint_count` foreign keys. These
    violations do not affect the status.
    """
    extract = Extract.open(spark, path)
    expected_counts = dict(extract.read(store.TABLES).select("table", "rows").collect())
    tables = dict(
        zip(
            expected_counts,
            run_concurrently(
                spark, lambda name: _try_read_table(extract, name), expected_counts
            ),
            strict=True,
        )
    )

    def build_finding(name: str) -> tuple:
        size_bytes = (
            extract.release.size_in_bytes(name)
            if name in extract.release.datasets
            else 0
        )
        return (
            name,
            expected_counts[name],
            None if tables[name] is None else tables[name].columns,
            size_bytes,
        )

    constraints = extract.constraints()
    empty_df = spark.range(0).drop("id")
    table_stats = count_orphans_per_table(
        constraints,
        {name: empty_df if df is None else df for name, df in tables.items()},
    )
    columns_by_table = extract.read(store.COLUMNS).groupBy(
        F.col("table").alias("table_name")
    )
    expected_columns = F.array_sort(F.collect_list(F.lower("column_name"))).alias(
        "listed_columns"
    )

    row_count = F.when(F.col("found_columns").isNotNull(), F.col("row_count"))
    row_count_matches = row_count == F.col("manifest_rows")
    columns_match = F.array_sort(F.transform("found_columns", F.lower)) == F.col(
        "listed_columns"
    )
    report = (
        create_local_dataframe(
            spark, map(build_finding, expected_counts), FINDINGS_SCHEMA
        )
        .join(table_stats, "table_name", "left")
        .join(columns_by_table.agg(expected_columns), "table_name", "left")
        .join(
            constraints.groupBy(F.col("parent_table").alias("table_name")).count(),
            "table_name",
            "left",
        )
        .select(
            "table_name",
            F.when(columns_match & row_count_matches, "intact")
            .otherwise("damaged")
            .alias("status"),
            "manifest_rows",
            row_count.alias("row_count"),
            F.coalesce("count", F.lit(0)).alias("constraint_count"),
            F.col("orphan_rows").alias("violating_rows"),
            "size_bytes",
        )
    )
    return AuditResult(report, extract.size_mb())


def _try_read_table(extract: Extract, name: str) -> DataFrame | None:
    """Read a table with the schema inferred from its files, or return None if it cannot be fully decoded."""
    try:
        df = extract.release.spark.read.parquet(*extract.release.paths(name))
        df.write.format("noop").mode("append").save()
    except TABLE_FAILURES as error:
        log.warning("Cannot read table %s: %s", name, describe_failure(error))
        return None
    return df
