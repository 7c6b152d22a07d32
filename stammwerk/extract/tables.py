"""List the tables of a copy job and copy them with per-table failure isolation."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.errors import (
    TABLE_FAILURES,
    MissingInputError,
    SettingsError,
    describe_failure,
)
from stammwerk.session import run_concurrently
from stammwerk.sources.base import (
    TABLE_NAME_COLUMNS,
    Catalog,
    Source,
    SourceColumn,
    SourceTable,
)

log = logging.getLogger(__name__)


def database_catalog(source: Source, database: str) -> Catalog:
    """Return a database's catalog, raising if it has no tables so a typo cannot overwrite a copy with an empty one."""
    if not database:
        raise SettingsError("No source database is named.")
    catalog = source.catalog(database)
    if not catalog.has_tables():
        raise MissingInputError(
            f"The source has no database {database}, or it holds no tables."
        )
    return catalog


def describe_tables(catalog: Catalog, tables: DataFrame) -> list[SourceTable]:
    """Collect the names and column definitions of the given catalog tables, one entry per Spark job to launch."""
    column_struct = F.struct(
        "ordinal_position", "column_name", "data_type", "max_len", "is_nullable"
    )
    table_definitions = (
        tables.join(catalog.columns, "object_id", "left")
        .groupBy("object_id", *TABLE_NAME_COLUMNS)
        .agg(
            F.array_sort(
                F.collect_list(F.when(F.col("column_id").isNotNull(), column_struct))
            ).alias("layout")
        )
    )
    source_tables = [
        SourceTable(
            database,
            schema,
            name,
            tuple(SourceColumn(*definition) for _, *definition in columns),
        )
        for _, database, schema, name, columns in table_definitions.collect()
    ]
    return sorted(source_tables, key=lambda table: (table.schema, table.name))


def copy_tables(
    spark: SparkSession,
    tables: Sequence[SourceTable],
    copy_table: Callable[[SourceTable], object],
) -> dict[SourceTable, str]:
    """Run `copy_table` concurrently for all tables, submitted in order, and return the error for each failed table."""

    def try_copy(table: SourceTable) -> str | None:
        try:
            copy_table(table)
        except TABLE_FAILURES as error:
            log.warning(
                "Cannot copy %s: %s", table.qualified_name, describe_failure(error)
            )
            return describe_failure(error)
        return None

    errors = zip(tables, run_concurrently(spark, try_copy, tables), strict=True)
    return {table: error for table, error in errors if error is not None}
