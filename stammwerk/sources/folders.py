"""Folder sources with one Parquet file or dataset per table, with or without a catalog."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.errors import (
    TABLE_FAILURES,
    MissingInputError,
    SettingsError,
    describe_failure,
)
from stammwerk.operators.frames import create_local_dataframe, union_by_name
from stammwerk.session import run_concurrently
from stammwerk.sources.base import (
    CATALOG_SCHEMAS,
    Catalog,
    Source,
    SourceTable,
    build_catalog_rows,
    describe_columns,
)
from stammwerk.storage import Folder

log = logging.getLogger(__name__)

EXTENSION = ".parquet"
CATALOG_PREFIX = "khk"


def to_delivered_name(table_name: str) -> str:
    """Convert a catalog table name to its delivered file name, e.g. 'KHKArtikel' to 'artikel'."""
    return table_name.lower().removeprefix(CATALOG_PREFIX)


def is_delivered_as(names: Sequence[str]) -> Column:
    """Return a predicate for catalog rows whose `table_name` maps to one of the given delivered names."""
    return F.regexp_replace(F.lower("table_name"), f"^{CATALOG_PREFIX}", "").isin(
        list(names)
    )


class TableFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def table_names(self) -> list[str]:
        return [
            name.removesuffix(EXTENSION)
            for name in self._folder.names()
            if name.endswith(EXTENSION)
        ]

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        if not self._folder.exists(name + EXTENSION):
            raise MissingInputError(f"{self._folder.path} holds no table {name}.")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self._folder.path}/{name}{EXTENSION}")


class DeliveredFolder(TableFolder):
    """A source delivered as files: the server's five catalog tables, and data tables under their delivered names."""

    def catalog(self, database: str | None = None) -> Catalog:
        return Catalog(
            cache(lambda name: self.table(name, CATALOG_SCHEMAS[name])),
            database=database,
        )

    def read(self, table: SourceTable) -> DataFrame:
        return self.table(to_delivered_name(table.name))


def as_source(spark: SparkSession, source: str | Source) -> Source:
    """Wrap a path in a `DeliveredFolder`, or return an existing `Source` unchanged."""
    return source if isinstance(source, Source) else DeliveredFolder(spark, source)


@dataclass(frozen=True)
class ForeignKey:
    """A user-declared foreign key. `ref_columns` defaults to the leading columns of `ref_table`."""

    table: str
    columns: tuple[str, ...]
    ref_table: str
    ref_columns: tuple[str, ...] = ()


class PlainFolder(TableFolder):
    """A source without catalog files. Its catalog is built from the Parquet schemas and user-declared keys.

    `tables` limits the source to those names. Columns referenced by a foreign key are treated as a unique key.
    """

    DATABASE = "files"
    SCHEMA = "default"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[str] | None = None,
        foreign_keys: Sequence[ForeignKey] = (),
        primary_keys: Mapping[str, Sequence[str]] | None = None,
    ):
        super().__init__(spark, path)
        self._names = self.table_names() if tables is None else list(tables)
        self._foreign_keys = foreign_keys
        self._primary_keys = primary_keys or {}

    @cached_property
    def frames(self) -> dict[str, DataFrame]:
        """DataFrames by table name. Tables whose schema cannot be read are logged and skipped."""

        def try_read_table(name: str) -> DataFrame | None:
            try:
                return self.table(name)
            except TABLE_FAILURES as error:
                log.warning("Cannot read table %s: %s", name, describe_failure(error))
                return None

        results = zip(
            self._names,
            run_concurrently(self.spark, try_read_table, self._names),
            strict=True,
        )
        return {name: df for name, df in results if df is not None}

    def read(self, table: SourceTable) -> DataFrame:
        return (
            self.frames[table.name]
            if table.name in self.frames
            else self.table(table.name)
        )

    def catalog(self, database: str | None = None) -> Catalog:
        object_ids = {name: object_id for object_id, name in enumerate(self._names, 1)}
        schemas = {name: describe_columns(df) for name, df in self.frames.items()}
        rows = build_catalog_rows(
            [
                SourceTable(self.DATABASE, self.SCHEMA, name, schemas.get(name, ()))
                for name in object_ids
            ]
        )

        is_primary_by_index = {
            (name, self._positions(name, columns)): True
            for name, columns in self._primary_keys.items()
            if self._is_readable(name)
        }
        for fk_id, fk in enumerate(self._foreign_keys, 1):
            if self._is_readable(fk.table) and self._is_readable(fk.ref_table):
                ref_columns = (
                    fk.ref_columns
                    or self.frames[fk.ref_table].columns[: len(fk.columns)]
                )
                fk_positions, ref_positions = self._positions(
                    fk.table, fk.columns
                ), self._positions(fk.ref_table, ref_columns)
                is_primary_by_index.setdefault((fk.ref_table, ref_positions), False)
                rows["cat_fk_columns"] += [
                    (
                        fk_id,
                        f"FK_{fk.table}_{fk_id}",
                        ordinal,
                        object_ids[fk.table],
                        fk_pos,
                        object_ids[fk.ref_table],
                        ref_pos,
                    )
                    for ordinal, (fk_pos, ref_pos) in enumerate(
                        zip(fk_positions, ref_positions, strict=True), 1
                    )
                ]
        rows["cat_index_columns"] = [
            (object_ids[name], index_id, position, ordinal, False, is_primary, True)
            for index_id, ((name, positions), is_primary) in enumerate(
                is_primary_by_index.items(), 2
            )
            for ordinal, position in enumerate(positions, 1)
        ]
        return Catalog(
            lambda name: create_local_dataframe(
                self.spark, rows[name], CATALOG_SCHEMAS[name]
            ),
            database=database,
            file_sizes=lambda: self._file_sizes(object_ids),
        )

    def _file_sizes(self, object_ids: Mapping[str, int]) -> DataFrame:
        """Return each table's total data file size using only the file listing. Missing tables have size 0."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        zero_sizes_df = create_local_dataframe(
            self.spark,
            [(object_id, 0) for object_id in object_ids.values()],
            "object_id bigint, length bigint",
        )
        listing_dfs = [
            reader.load(f"{self._folder.path}/{name}{EXTENSION}").select(
                F.lit(object_id).alias("object_id"), "length"
            )
            for name, object_id in object_ids.items()
            if self._folder.exists(name + EXTENSION)
        ]
        return (
            union_by_name([zero_sizes_df, *listing_dfs])
            .groupBy("object_id")
            .agg(F.sum("length").alias("size_bytes"))
        )

    def _is_readable(self, table: str) -> bool:
        if table not in self._names:
            raise SettingsError(
                f"A key names the table {table}, which is not part of the source."
            )
        return table in self.frames

    def _positions(self, table: str, columns: Sequence[str]) -> tuple[int, ...]:
        positions = {
            name.lower(): pos for pos, name in enumerate(self.frames[table].columns, 1)
        }
        missing_columns = [name for name in columns if name.lower() not in positions]
        if missing_columns:
            raise SettingsError(
                f"A key names column(s) that {table} does not have: {', '.join(missing_columns)}."
            )
        return tuple(positions[name.lower()] for name in columns)
