"""The common source interface: five catalog tables, plus read access to every table they list."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

CATALOG_SCHEMAS = {
    "cat_tables": "object_id bigint, db_name string, schema_name string, table_name string",
    "cat_columns": (
        "object_id bigint, column_id bigint, ordinal_position int, column_name string, data_type string, "
        "max_len int, is_nullable string"
    ),
    "cat_index_columns": (
        "object_id bigint, index_id int, column_id bigint, key_ordinal int, is_included boolean, "
        "is_primary_key boolean, is_unique boolean"
    ),
    "cat_fk_columns": (
        "constraint_id bigint, fk_name string, ord int, parent_object_id bigint, parent_column_id bigint, "
        "ref_object_id bigint, ref_column_id bigint"
    ),
    "cat_partitions": (
        "object_id bigint, index_id int, partition_number int, row_count bigint, reserved_page_count bigint"
    ),
}

# The columns that make up a fully qualified table name.
TABLE_NAME_COLUMNS = ["db_name", "schema_name", "table_name"]


@dataclass(frozen=True)
class Catalog:
    """Lazily loaded catalog metadata for any number of databases, following `CATALOG_SCHEMAS`.

    `object_id` is unique across databases. In a foreign key, the parent is the referencing table.
    `unreadable` maps each skipped database to the reason. `listed_databases` is the source's own database list, if
    available, and includes databases without tables. File-based sources have no storage statistics and provide
    `file_sizes` instead, with the columns `object_id` and `size_bytes`.

    If `database` is set, `tables` is filtered to that database and the other DataFrames to its object ID range.
    Unlike a join, a range predicate is pushed down to the scan, so most data for other databases is skipped.
    """

    load: Callable[[str], DataFrame]
    unreadable: Mapping[str, str] = field(default_factory=dict)
    database: str | None = None
    listed_databases: Sequence[str] = ()
    file_sizes: Callable[[], DataFrame] | None = None

    @cached_property
    def tables(self) -> DataFrame:
        tables_df = self.load("cat_tables")
        return (
            tables_df
            if self.database is None
            else tables_df.filter(F.col("db_name") == self.database)
        )

    @cached_property
    def columns(self) -> DataFrame:
        return self._load_range("cat_columns", "object_id", self._own_ids)

    @cached_property
    def index_columns(self) -> DataFrame:
        return self._load_range("cat_index_columns", "object_id", self._own_ids)

    @cached_property
    def fk_columns(self) -> DataFrame:
        return self._load_range("cat_fk_columns", "parent_object_id", self._own_ids)

    @cached_property
    def partitions(self) -> DataFrame:
        return self._load_range("cat_partitions", "object_id", self._own_ids)

    @cached_property
    def referenced(self) -> tuple[DataFrame, DataFrame]:
        """The tables and columns that the foreign keys may reference, in any database."""
        id_range = self._id_range(self.fk_columns, "ref_object_id")
        return self._load_range("cat_tables", "object_id", id_range), self._load_range(
            "cat_columns", "object_id", id_range
        )

    def has_tables(self) -> bool:
        return (
            not self.tables.isEmpty()
            if self.database is None
            else self._own_ids[0] is not None
        )

    @cached_property
    def _own_ids(self) -> Row | None:
        return self._id_range(self.tables, "object_id")

    def _id_range(self, df: DataFrame, column: str) -> Row | None:
        return (
            None
            if self.database is None
            else df.agg(F.min(column), F.max(column)).first()
        )

    def _load_range(self, name: str, column: str, id_range: Row | None) -> DataFrame:
        return (
            self.load(name)
            if id_range is None
            else self.load(name).filter(F.col(column).between(*id_range))
        )


@dataclass(frozen=True)
class SourceColumn:
    name: str
    data_type: str
    max_len: int | None = None
    is_nullable: str = "YES"


def describe_columns(df: DataFrame) -> tuple[SourceColumn, ...]:
    """Convert a DataFrame's schema to catalog column metadata, using Spark SQL type names.

    Timestamps are reported as 'datetime', because the catalog type 'timestamp' means a row version.
    """

    def to_source_column(column: StructField) -> SourceColumn:
        is_timestamp = isinstance(column.dataType, TimestampType | TimestampNTZType)
        type_name = (
            "datetime" if is_timestamp else column.dataType.simpleString().lower()
        )
        return SourceColumn(
            column.name, type_name, is_nullable="YES" if column.nullable else "NO"
        )

    return tuple(map(to_source_column, df.schema))


@dataclass(frozen=True)
class SourceTable:
    """A table to extract. `columns` controls sanitization; sources locate the table by name only."""

    database: str
    schema: str
    name: str
    columns: tuple[SourceColumn, ...] = ()

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"


def build_catalog_rows(tables: Sequence[SourceTable]) -> dict[str, list[tuple]]:
    """Build catalog rows from column metadata only. Each `object_id` is the table's 1-based position in `tables`."""
    return {
        **{name: [] for name in CATALOG_SCHEMAS},
        "cat_tables": [
            (object_id, table.database, table.schema, table.name)
            for object_id, table in enumerate(tables, 1)
        ],
        "cat_columns": [
            (
                object_id,
                pos,
                pos,
                column.name,
                column.data_type,
                column.max_len,
                column.is_nullable,
            )
            for object_id, table in enumerate(tables, 1)
            for pos, column in enumerate(table.columns, 1)
        ],
    }


@runtime_checkable
class Source(Protocol):
    """A read-only data source."""

    spark: SparkSession

    def catalog(self, database: str | None = None) -> Catalog:
        """Return the catalog for `database`, or for all databases if it is None."""

    def read(self, table: SourceTable) -> DataFrame:
        """Read all rows of a table without transforming them."""
