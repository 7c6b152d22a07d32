"""SQL Server source. System views are read as plain tables and joined in Spark."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stammwerk.errors import TABLE_FAILURES, MissingInputError, describe_failure
from stammwerk.operators.frames import create_local_dataframe, union_by_name
from stammwerk.operators.lineage import materialize
from stammwerk.session import run_concurrently
from stammwerk.settings import Connection
from stammwerk.sources.base import CATALOG_SCHEMAS, Catalog, SourceTable
from stammwerk.sources.jdbc import (
    identifier,
    read_in_buckets,
    read_in_slices,
    read_relation,
)

log = logging.getLogger(__name__)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# CHECKSUM does not support these types, so their DATALENGTH is hashed instead.
UNHASHABLE_TYPES = (
    "text",
    "ntext",
    "image",
    "xml",
    "sql_variant",
    "geography",
    "geometry",
)


class SqlServer:
    """A SQL Server source. Requires Microsoft's JDBC driver on the Spark classpath and a login with read access.

    Table sizes also require the VIEW DATABASE STATE permission and are null without it.
    """

    def __init__(self, spark: SparkSession, connection: Connection):
        self.spark = spark
        self.connection = connection
        self._catalog_copy = cache(self._copy_catalog)

    def view(self, *name_parts: str) -> DataFrame:
        return read_relation(self.spark, self.connection, identifier(*name_parts))

    def catalog(self, database: str | None = None) -> Catalog:
        """Return the catalog. Each catalog table is materialized once, on first use.

        A database whose tables cannot be listed is recorded in `unreadable` and skipped.
        """
        return self._catalog_copy(database)

    def read(self, table: SourceTable) -> DataFrame:
        catalog = self.catalog(table.database)
        table_filter = (F.col("schema_name") == table.schema) & (
            F.col("table_name") == table.name
        )
        columns = (
            catalog.tables.filter(table_filter)
            .join(catalog.columns, "object_id")
            .join(
                catalog.index_columns.filter("is_primary_key"),
                ["object_id", "column_id"],
                "left",
            )
            .select(
                "ordinal_position",
                "column_name",
                F.lower("data_type").alias("data_type"),
                "is_primary_key",
            )
            .collect()
        )
        column_types = {
            column.column_name: column.data_type for column in sorted(columns)
        }
        return self.read_divided(
            table,
            column_types,
            [column.column_name for column in columns if column.is_primary_key],
        )

    def read_divided(
        self,
        table: SourceTable,
        column_types: Mapping[str, str],
        key_columns: Sequence[str],
    ) -> DataFrame:
        """Partition the read by range for all-integer keys, otherwise by hash, which also balances string keys."""
        relation = build_jdbc_relation(table, column_types)
        if key_columns and all(
            column_types[name] in INTEGER_TYPES for name in key_columns
        ):
            return read_in_slices(self.spark, self.connection, relation, key_columns)
        hash_inputs = [
            (
                f"DATALENGTH({identifier(name)})"
                if column_types[name] in UNHASHABLE_TYPES
                else identifier(name)
            )
            for name in key_columns or column_types
        ]
        bucket_expr = (
            f"ABS(CHECKSUM({', '.join(hash_inputs)}) % {self.connection.slices})"
        )
        return read_in_buckets(self.spark, self.connection, relation, bucket_expr)

    def _copy_catalog(self, database: str | None) -> Catalog:
        databases_df = self.view("sys", "databases").select("name", "database_id")
        databases = (
            databases_df
            if database is None
            else databases_df.filter(F.col("name") == database)
        ).collect()
        unreadable = {}

        def try_create_loader(db: Row) -> Callable[[str], DataFrame] | None:
            views = SystemViews(
                lambda *name_parts: self.view(db.name, *name_parts),
                db.name,
                db.database_id,
            )
            loader = cache(lambda name: materialize(views.catalog_table(name)))
            try:
                loader("cat_tables")
            except TABLE_FAILURES as error:
                unreadable[db.name] = describe_failure(error)
                log.warning("Skipping database %s: %s", db.name, unreadable[db.name])
                return None
            return loader

        loaders = [
            loader
            for loader in run_concurrently(self.spark, try_create_loader, databases)
            if loader
        ]
        if database in unreadable:
            raise MissingInputError(
                f"Database {database} cannot be read: {unreadable[database]}"
            )

        def load_catalog_table(name: str) -> DataFrame:
            empty_df = create_local_dataframe(self.spark, [], CATALOG_SCHEMAS[name])
            cast_columns = [
                F.col(column.name).cast(column.dataType) for column in empty_df.schema
            ]
            catalog_dfs = run_concurrently(
                self.spark, lambda loader: loader(name).select(*cast_columns), loaders
            )
            return union_by_name([empty_df, *catalog_dfs])

        return Catalog(
            load_catalog_table, unreadable, database, [db.name for db in databases]
        )


def build_jdbc_relation(table: SourceTable, column_types: Mapping[str, str]) -> str:
    """Return the qualified table name, or a subquery casting `sql_variant` columns (unsupported by JDBC) to text."""
    qualified_name = identifier(table.database, table.schema, table.name)
    is_variant_by_column = {
        identifier(column): data_type == "sql_variant"
        for column, data_type in column_types.items()
    }
    if not any(is_variant_by_column.values()):
        return qualified_name
    select_exprs = [
        f"CONVERT(nvarchar(max), {column}) AS {column}" if is_variant else column
        for column, is_variant in is_variant_by_column.items()
    ]
    return f"(SELECT {', '.join(select_exprs)} FROM {qualified_name}) AS readable"


@dataclass(frozen=True)
class SystemViews:
    """Builds the catalog tables for one database, querying only the system views each table needs."""

    view: Callable[[str, str], DataFrame]
    database: str
    database_id: int

    def catalog_table(self, name: str) -> DataFrame:
        if name == "cat_fk_columns":
            return self._fk_columns()
        builders = {
            "cat_tables": self._tables,
            "cat_columns": self._columns,
            "cat_index_columns": self._index_columns,
            "cat_partitions": self._partitions,
        }
        return builders[name]().withColumn("object_id", self._server_wide("object_id"))

    def _server_wide(self, id_column: str) -> Column:
        """Make a 32-bit object ID unique across databases by putting the database ID in the upper 32 bits."""
        return F.lit(self.database_id << 32) + F.col(id_column).cast("long").bitwiseAND(
            0xFFFFFFFF
        )

    def _tables(self) -> DataFrame:
        schemas_df = self.view("sys", "schemas").select(
            "schema_id", F.col("name").alias("schema_name")
        )
        tables_df = self.view("sys", "tables").select(
            "object_id", "schema_id", F.col("name").alias("table_name")
        )
        return tables_df.join(schemas_df, "schema_id").withColumn(
            "db_name", F.lit(self.database)
        )

    def _columns(self) -> DataFrame:
        definitions_df = self.view("INFORMATION_SCHEMA", "COLUMNS").select(
            F.col("table_schema").alias("schema_name"),
            F.col("character_maximum_length").alias("max_len"),
            *[
                "table_name",
                "column_name",
                "ordinal_position",
                "data_type",
                "is_nullable",
            ],
        )
        column_ids_df = self.view("sys", "columns").select(
            "object_id", "column_id", F.col("name").alias("column_name")
        )
        return column_ids_df.join(self._tables(), "object_id").join(
            definitions_df, ["schema_name", "table_name", "column_name"]
        )

    def _index_columns(self) -> DataFrame:
        indexes_df = self.view("sys", "indexes").select(
            "object_id", "index_id", "is_primary_key", "is_unique"
        )
        index_columns_df = self.view("sys", "index_columns").select(
            "object_id",
            "index_id",
            "column_id",
            "key_ordinal",
            F.col("is_included_column").alias("is_included"),
        )
        return index_columns_df.join(indexes_df, ["object_id", "index_id"])

    def _partitions(self) -> DataFrame:
        """Read partition statistics. If access is denied, use the public `sys.partitions` with null page counts."""
        key_columns = ["object_id", "index_id", "partition_number"]
        try:
            metric_columns = "row_count", "reserved_page_count"
            stats_df = self.view("sys", "dm_db_partition_stats").select(
                *key_columns, *metric_columns
            )
            stats_df.first()
            return stats_df
        except TABLE_FAILURES as error:
            log.warning(
                "No table sizes for database %s: %s",
                self.database,
                describe_failure(error),
            )
            row_counts_df = self.view("sys", "partitions").select(
                *key_columns, F.col("rows").alias("row_count")
            )
            return row_counts_df.withColumn(
                "reserved_page_count", F.lit(None).cast("long")
            )

    def _fk_columns(self) -> DataFrame:
        fk_names_df = self.view("sys", "foreign_keys").select(
            F.col("object_id").alias("constraint_object_id"), "name"
        )
        fk_columns_df = self.view("sys", "foreign_key_columns").join(
            fk_names_df, "constraint_object_id"
        )
        return fk_columns_df.select(
            self._server_wide("constraint_object_id").alias("constraint_id"),
            F.col("name").alias("fk_name"),
            F.col("constraint_column_id").alias("ord"),
            self._server_wide("parent_object_id").alias("parent_object_id"),
            "parent_column_id",
            self._server_wide("referenced_object_id").alias("ref_object_id"),
            F.col("referenced_column_id").alias("ref_column_id"),
        )
