"""Create a portable copy of a database that excludes oversized tables, such as a document archive."""

import logging

from pyspark.sql import DataFrame

from stammwerk.catalog.sizes import largest_tables
from stammwerk.errors import MissingInputError
from stammwerk.extract.tables import copy_tables, database_catalog
from stammwerk.operators.frames import create_local_dataframe, get_table_shapes
from stammwerk.sinks.publication import DraftRelease, Release
from stammwerk.sources.base import Source, SourceTable

log = logging.getLogger(__name__)

MAX_TABLE_MB = 1000
COPY_LOG = "_copy_log"
COPY_LOG_SCHEMA = (
    "schema_name string, table_name string, size_bytes bigint, size_mb decimal(12,1), size_rank int, "
    "status string, dataset string, error string"
)


def copy_small_tables(
    source: Source, database: str, target: str, max_table_mb: float = MAX_TABLE_MB
) -> Release:
    """Overwrite `target` with unmodified, compressed copies of all tables up to `max_table_mb`, largest first.

    Sizes come from storage statistics or file listings, so skipped tables are never read. If the source reports no
    sizes, an error is raised and any existing copy is preserved. Copies are named `schema.table`, and `_copy_log`
    records whether each table was 'copied', 'skipped' or 'failed'.
    """
    ranked_tables = largest_tables(
        database_catalog(source, database), count=None
    ).collect()
    if not any(row.size_bytes for row in ranked_tables):
        raise MissingInputError(
            f"The source gives no table sizes for {database}, so no size cap can be applied."
        )
    sizes = {
        SourceTable(database, row.schema_name, row.table_name): row
        for row in sorted(ranked_tables)
    }
    draft = DraftRelease(source.spark, target)

    def copy_table(table: SourceTable) -> None:
        draft.write(
            table.qualified_name, source.read(table), options={"compression": "zstd"}
        )

    errors = copy_tables(
        source.spark,
        [table for table, size in sizes.items() if size.size_mb <= max_table_mb],
        copy_table,
    )

    def get_copy_result(table: SourceTable) -> tuple[str, str | None, str | None]:
        if sizes[table].size_mb > max_table_mb:
            log.info("Skipped %s: %s MB.", table.qualified_name, sizes[table].size_mb)
            return "skipped", None, None
        return (
            ("failed", None, errors[table])
            if table in errors
            else ("copied", table.qualified_name, None)
        )

    log_entries = [
        (
            table.schema,
            table.name,
            size.size_bytes,
            size.size_mb,
            size.size_rank,
            *get_copy_result(table),
        )
        for table, size in sizes.items()
    ]
    draft.write(
        COPY_LOG, create_local_dataframe(source.spark, log_entries, COPY_LOG_SCHEMA)
    )
    return draft.publish(database=database)


def copy_report(release: Release) -> DataFrame:
    """Return the log of a slim copy, with a `row_count` obtained by reading back each copied table."""
    table_shapes = get_table_shapes(
        release.spark,
        {name: release.read(name) for name in release.datasets if name != COPY_LOG},
    )
    return release.read(COPY_LOG).join(
        table_shapes.withColumnRenamed("table_name", "dataset"), "dataset", "left"
    )
