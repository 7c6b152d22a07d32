"""Write extracts and their manifests."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from stammwerk.catalog.keys import foreign_key_pairs, foreign_keys
from stammwerk.catalog.relationships import (
    RELATIONSHIP_SCHEMA,
    applicable_constraints,
    relationship_catalog,
    relationship_endpoints,
)
from stammwerk.catalog.selection import materialize_selection
from stammwerk.errors import NameCollisionError
from stammwerk.extract import store
from stammwerk.extract.sanitize import sanitize
from stammwerk.extract.store import Extract
from stammwerk.extract.tables import copy_tables, database_catalog, describe_tables
from stammwerk.operators.frames import (
    create_local_dataframe,
    alias_columns,
    quoted,
    sum_or_zero,
)
from stammwerk.operators.parcels import rebalance
from stammwerk.settings import DEFAULTS, Connection, Settings
from stammwerk.sinks.publication import DraftRelease, Release
from stammwerk.sources.base import Source, SourceTable, describe_columns
from stammwerk.sources.jdbc import read_in_slices
from stammwerk.sources.masterdata import TENANT

log = logging.getLogger(__name__)

RELATIONSHIP_KINDS = ("declared", "inferred")


def extract_database(
    source: Source,
    database: str,
    target: str,
    settings: Settings = DEFAULTS,
    *,
    run_id: str | None = None,
) -> Extract:
    """Overwrite the extract at `target` with the tables of `database` that match the selection settings.

    See `write_extract` for failure handling and `run_id`.
    """
    catalog = database_catalog(source, database)
    selected, fk_pairs = materialize_selection(catalog, settings.selection)
    relationships = relationship_catalog(
        catalog, selected, fk_pairs, settings.inference
    )
    tables = describe_tables(catalog, selected)
    return write_extract(
        source.spark,
        source.read,
        database,
        tables,
        target,
        relationships,
        run_id=run_id,
    )


def copy_database_table(
    spark: SparkSession,
    connection: Connection,
    table: str,
    partition_columns: Sequence[str],
    target: str,
) -> Extract:
    """Copy one table from any JDBC database into its own extract using a partitioned read, preserving its types."""
    df = read_in_slices(spark, connection, table, partition_columns)
    schema, _, name = table.rpartition(".")
    source_table = SourceTable("", schema, name, describe_columns(df))
    return write_extract(
        spark, lambda _: df, "", [source_table], target, unchanged=True
    )


def write_extract(
    spark: SparkSession,
    read_table: Callable[[SourceTable], DataFrame],
    database: str,
    tables: Sequence[SourceTable],
    target: str,
    relationships: DataFrame | None = None,
    *,
    run_id: str | None = None,
    unchanged: bool = False,
) -> Extract:
    """Overwrite the extract at `target` with the given tables, clustered for lookups, and their manifests.

    Columns are sanitized unless `unchanged` is set.
    Failed tables are recorded and skipped. Readers see the previous extract until the run completes.
    To make a run resumable, pass a `run_id` that identifies the source snapshot, such as a backup name. A rerun
    with the same ID copies only the unfinished tables.
    """
    _check_name_collisions(tables)
    draft = DraftRelease(spark, target, run_id=run_id)
    if relationships is None:
        relationships = create_local_dataframe(spark, [], RELATIONSHIP_SCHEMA)
    count_aggs = {
        kind: F.count_if(F.col("kind") == kind) for kind in RELATIONSHIP_KINDS
    }
    relationship_counts = _write_with_metrics(
        draft, store.RELATIONSHIPS, relationships, **count_aggs
    )
    join_columns = _rank_join_columns(draft.read(store.RELATIONSHIPS), tables)

    def copy_table(table: SourceTable) -> None:
        df = (
            read_table(table)
            if unchanged
            else sanitize(read_table(table), table.columns)
        )
        clustered, options = cluster_for_lookups(
            df, [endpoint.column_name for endpoint in join_columns[table.name]]
        )
        draft.write(table.name, clustered, options=options, resumable=True)

    errors = copy_tables(spark, tables, copy_table)
    draft.write_all(
        _build_manifests(
            draft,
            [table for table in tables if table not in errors],
            join_columns,
            errors,
        )
    )
    failed_tables = [table.name for table in errors]
    extract = Extract(
        draft.publish(
            database=database,
            failed_tables=failed_tables,
            relationships=relationship_counts,
        )
    )
    log.info("Wrote %.1f MB to %s: %s", extract.size_mb(), target, extract.summary())
    log.info("Exported: %s. Failed: %s.", extract.table_names, failed_tables)
    return extract


def append_to_extract(
    base_release: Release | None, target: str, name: str, df: DataFrame, **properties
) -> Extract:
    """Append rows to an extract table and update the manifests, creating the table or extract if needed."""
    draft = DraftRelease(df.sparkSession, target, base=base_release)
    draft.append(name, df)
    draft.compact(name)

    manifests = _build_manifests(
        draft, [SourceTable("", "", name, describe_columns(df))], {name: []}, {}
    )
    if base_release:
        is_other_table = F.col("table") != name
        retained_entries = {
            manifest: base_release.read(manifest).filter(is_other_table)
            for manifest in (store.TABLES, store.COLUMNS)
        }
        manifests = {
            manifest: entries.union(manifests[manifest]).coalesce(1)
            for manifest, entries in retained_entries.items()
        }
    else:
        manifests[store.RELATIONSHIPS] = create_local_dataframe(
            df.sparkSession, [], RELATIONSHIP_SCHEMA
        )
        properties |= {
            "database": "",
            "failed_tables": [],
            "relationships": dict.fromkeys(RELATIONSHIP_KINDS, 0),
        }
    draft.write_all(manifests)
    return Extract(draft.publish(**properties))


def cluster_for_lookups(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return `df` clustered and sorted by `columns`, plus Parquet options that enable a Bloom filter on each.

    Sorting lets lookups skip pages using min/max statistics, and the Bloom filters let them skip row groups on any
    of the columns. Unlike range partitioning, rebalancing reads the source only once, and it splits a skewed key
    across multiple files. Columns missing from `df` are ignored.
    """
    columns_by_lower_name = {name.lower(): name for name in df.columns}
    sort_columns = [
        columns_by_lower_name[name.lower()]
        for name in columns
        if name.lower() in columns_by_lower_name
    ]
    if not sort_columns:
        return df, {}
    options = {f"parquet.bloom.filter.enabled#{name}": "true" for name in sort_columns}
    clustered = rebalance(df, sort_columns[0]).sortWithinPartitions(
        *map(quoted, sort_columns)
    )
    return clustered, {**options, "parquet.bloom.filter.adaptive.enabled": "true"}


def attach_constraints(source: Source, extract_path: str) -> Extract:
    """Record the declared foreign keys between exported tables in `_constraints`.

    The constraints are not enforced. No table or other manifest is rewritten, so the operation is idempotent.
    """
    extract = Extract.open(source.spark, extract_path)
    catalog = database_catalog(source, extract.database)
    declared_fks = foreign_keys(foreign_key_pairs(catalog))
    draft = DraftRelease(source.spark, extract_path, base=extract.release)
    metrics = _write_with_metrics(
        draft,
        store.CONSTRAINTS,
        applicable_constraints(declared_fks, extract.exported_among(catalog.tables)),
        constraints=F.count("*"),
        child_tables=F.size(F.collect_set("parent_object_id")),
        ref_tables=F.size(F.collect_set("ref_object_id")),
        column_pairs=sum_or_zero("pair_count"),
    )
    log.info("Attached to %s: %s", extract_path, metrics)
    return Extract(draft.publish(constraints=metrics))


def _write_with_metrics(
    draft: DraftRelease, name: str, manifest: DataFrame, **aggregates: Column
) -> dict[str, int]:
    """Write a manifest and return the aggregate metrics observed during the write."""
    observation = Observation()
    draft.write(name, manifest.observe(observation, *alias_columns(aggregates)))
    return observation.get


def _check_name_collisions(tables: Sequence[SourceTable]) -> None:
    """Raise if table names collide. Tables are exposed by unqualified name, which SQL resolves case-insensitively."""
    name_counts = Counter([*store.MANIFESTS, *(table.name.lower() for table in tables)])
    collisions = [
        table.qualified_name for table in tables if name_counts[table.name.lower()] > 1
    ]
    if collisions:
        raise NameCollisionError(
            f"These tables would share a name in the extract: {', '.join(collisions)}."
        )


def _rank_join_columns(
    relationships: DataFrame, tables: Sequence[SourceTable]
) -> dict[str, list[Row]]:
    """Return each table's join columns, most used first. The tenant column is the least selective and goes last."""
    endpoints = relationship_endpoints(relationships).filter(
        F.col("table_name").isin([table.name for table in tables])
    )

    def sort_key(endpoint: Row) -> tuple:
        return (
            endpoint.column_name.lower() in TENANT,
            -endpoint.relationship_count,
            endpoint.column_name,
        )

    endpoints_by_table = defaultdict(list)
    for endpoint in sorted(endpoints.collect(), key=sort_key):
        endpoints_by_table[endpoint.table_name].append(endpoint)
    return endpoints_by_table


def _build_manifests(
    draft: DraftRelease,
    exported: Sequence[SourceTable],
    join_columns: dict[str, list[Row]],
    errors: dict[SourceTable, str],
) -> dict[str, DataFrame]:
    manifest_specs = {
        store.TABLES: (
            [
                (table.name, table.schema, draft.datasets[table.name].rows)
                for table in exported
            ],
            "table string, schema string, rows bigint",
        ),
        store.COLUMNS: (
            [
                (table.name, c.name, c.data_type, c.max_len, c.is_nullable)
                for table in exported
                for c in table.columns
            ],
            "table string, column_name string, data_type string, max_len int, nullable string",
        ),
        store.JOIN_COLUMNS: (
            [
                (*endpoint, position)
                for table in exported
                for position, endpoint in enumerate(join_columns[table.name], 1)
            ],
            "table_name string, column_name string, relationship_count bigint, sort_position int",
        ),
        store.FAILURES: (
            [(table.name, table.schema, error) for table, error in errors.items()],
            "table string, schema string, error string",
        ),
    }
    return {
        name: create_local_dataframe(draft.spark, rows, schema)
        for name, (rows, schema) in manifest_specs.items()
    }
