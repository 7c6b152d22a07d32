"""Source for tables registered in the Spark session catalog, such as a Hive metastore."""

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stammwerk.errors import TABLE_FAILURES, describe_failure
from stammwerk.operators.frames import quote_identifier, create_local_dataframe
from stammwerk.session import run_concurrently
from stammwerk.sources.base import (
    CATALOG_SCHEMAS,
    Catalog,
    SourceTable,
    build_catalog_rows,
    describe_columns,
)

log = logging.getLogger(__name__)


class Warehouse:
    """A session catalog source, optionally limited to `databases`.

    Requires only read access. Provides no key metadata and never queries statistics.
    """

    SCHEMA = "default"

    def __init__(self, spark: SparkSession, databases: Sequence[str] | None = None):
        self.spark = spark
        self._wanted = databases
        self._tables_of = cache(self._describe_database)

    def catalog(self, database: str | None = None) -> Catalog:
        database_names = [
            name
            for (name,) in self.spark.sql("SHOW DATABASES").collect()
            if database in (None, name)
        ]
        database_names = [
            name
            for name in database_names
            if self._wanted is None or name in self._wanted
        ]
        rows = build_catalog_rows(
            [table for name in database_names for table in self._tables_of(name)]
        )
        return Catalog(
            lambda name: create_local_dataframe(
                self.spark, rows[name], CATALOG_SCHEMAS[name]
            ),
            database=database,
            listed_databases=database_names,
        )

    def read(self, table: SourceTable) -> DataFrame:
        return self.spark.table(
            f"{quote_identifier(table.database)}.{quote_identifier(table.name)}"
        )

    def _describe_database(self, database: str) -> list[SourceTable]:
        """Describe each table. Unreadable tables are listed without columns so that extraction records the failure."""

        def describe_table(name: str) -> SourceTable:
            table = SourceTable(database, self.SCHEMA, name)
            try:
                return SourceTable(
                    database, self.SCHEMA, name, describe_columns(self.read(table))
                )
            except TABLE_FAILURES as error:
                log.warning(
                    "Cannot read table %s.%s: %s",
                    database,
                    name,
                    describe_failure(error),
                )
                return table

        table_rows = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(database)}"
        ).collect()
        return run_concurrently(
            self.spark,
            describe_table,
            [row.tableName for row in table_rows if not row.isTemporary],
        )
