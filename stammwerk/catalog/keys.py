"""Declared primary, unique and foreign keys, with catalog ids resolved to names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.sources.base import TABLE_NAME_COLUMNS, Catalog


def is_key_index() -> Column:
    return F.col("is_primary_key") | F.col("is_unique")


def key_index_columns(catalog: Catalog) -> DataFrame:
    """Return the columns of primary and unique indexes, joined with their table and column metadata."""
    return (
        catalog.index_columns.filter(is_key_index())
        .join(catalog.tables, "object_id")
        .join(catalog.columns, ["object_id", "column_id"])
    )


def key_columns(catalog: Catalog) -> DataFrame:
    """Return the key and included columns of primary and unique indexes. `is_pk` is 1 for those in a primary index."""
    is_pk = F.max("is_primary_key").cast("int")
    return (
        key_index_columns(catalog)
        .groupBy(*TABLE_NAME_COLUMNS, "column_name")
        .agg(is_pk.alias("is_pk"))
    )


def unique_keys(catalog: Catalog) -> DataFrame:
    """Return one row per primary or unique index, with `key_columns` in key order. Included columns are omitted."""
    sorted_columns = F.array_sort(
        F.collect_list(F.struct("key_ordinal", "column_id", "column_name"))
    )
    return (
        key_index_columns(catalog)
        .filter(~F.col("is_included"))
        .groupBy("object_id", *TABLE_NAME_COLUMNS, "index_id")
        .agg(sorted_columns["column_name"].alias("key_columns"))
    )


def foreign_key_pairs(catalog: Catalog) -> DataFrame:
    """Return one row per foreign-key column pair. Pairs with an unknown table or column are dropped."""

    def resolve_names(
        fk_pairs: DataFrame, side: str, tables: DataFrame, columns: DataFrame
    ) -> DataFrame:
        id_cols = [f"{side}_object_id", f"{side}_column_id"]
        name_cols = [f"{side}_db_name", f"{side}_schema", f"{side}_table"]
        table_names = tables.select("object_id", *TABLE_NAME_COLUMNS).toDF(
            id_cols[0], *name_cols
        )
        column_names = columns.select("object_id", "column_id", "column_name").toDF(
            *id_cols, f"{side}_column"
        )
        return fk_pairs.join(table_names, id_cols[0]).join(column_names, id_cols)

    with_parent_names = resolve_names(
        catalog.fk_columns, "parent", catalog.tables, catalog.columns
    )
    return resolve_names(
        with_parent_names, "ref", *catalog.referenced
    ).withColumnRenamed("parent_db_name", "db_name")


def foreign_keys(fk_pairs: DataFrame) -> DataFrame:
    """Aggregate column pairs into one row per constraint, with `parent_columns` and `ref_columns` as aligned arrays."""
    constraint_key = ["constraint_id", "fk_name", "parent_object_id", "ref_object_id"]
    name_cols = ["db_name", "parent_schema", "parent_table", "ref_schema", "ref_table"]
    sorted_pairs = F.array_sort(
        F.collect_list(F.struct("ord", "parent_column", "ref_column"))
    )
    return fk_pairs.groupBy(*constraint_key, *name_cols).agg(
        sorted_pairs["parent_column"].alias("parent_columns"),
        sorted_pairs["ref_column"].alias("ref_columns"),
        F.count("*").cast("int").alias("pair_count"),
    )


def with_column_lists_as_text(constraints: DataFrame) -> DataFrame:
    return constraints.withColumns(
        {name: F.array_join(name, ",") for name in ("parent_columns", "ref_columns")}
    )
