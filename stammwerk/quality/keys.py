"""Validate declared unique and foreign keys against the data. Rows are counted per key value before any join."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stammwerk.functions.text import as_text
from stammwerk.operators.frames import (
    all_not_null,
    create_local_dataframe,
    quoted,
    union_by_name,
    sum_or_zero,
)
from stammwerk.operators.joins import with_existence_flag

KEY_METRICS = [
    "row_count",
    "null_key_rows",
    "distinct_keys",
    "repeated_keys",
    "max_rows_per_key",
]
CONSTRAINT_METRICS = ["child_rows", "null_key_rows", "orphan_rows", "orphan_keys"]


def audit_unique_keys(keys: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute uniqueness metrics for each key (`table_name`, `index_id`, `key_columns`) of the given tables."""
    keys = keys.filter(F.col("table_name").isin(list(tables))).select(
        "table_name", "index_id", "key_columns"
    )

    def audit(key: Row) -> DataFrame:
        df = tables[key.table_name]
        counts = _count_rows_per_key(
            df, [_column_or_null(df, name) for name in key.key_columns]
        )
        key_not_null = F.col("complete")
        return counts.agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(F.when(~key_not_null, F.col("rows"))).alias("null_key_rows"),
            F.count_if(key_not_null).alias("distinct_keys"),
            F.count_if(key_not_null & (F.col("rows") > 1)).alias("repeated_keys"),
            F.coalesce(F.max(F.when(key_not_null, F.col("rows"))), F.lit(0)).alias(
                "max_rows_per_key"
            ),
        )

    return _run_audits(keys, audit, KEY_METRICS).withColumn(
        "key_columns", F.array_join("key_columns", ",")
    )


def audit_constraints(
    constraints: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan rows (a fully non-null key with no match) for each foreign key between the given tables."""
    id_columns = ["constraint_id", "fk_name", "parent_table", "ref_table"]
    constraints = _filter_constraints_by_tables(constraints, tables).select(
        *id_columns, "parent_columns", "ref_columns"
    )

    def audit(constraint: Row) -> DataFrame:
        fk_columns, ref_keys = _resolve_foreign_key(constraint, tables)
        counts = _count_rows_per_key(tables[constraint.parent_table], fk_columns)
        is_orphan = F.col("complete") & ~F.col("found")
        return with_existence_flag(counts, ref_keys, ref_keys.columns, "found").agg(
            sum_or_zero("rows").alias("child_rows"),
            sum_or_zero(F.when(~F.col("complete"), F.col("rows"))).alias(
                "null_key_rows"
            ),
            sum_or_zero(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return _run_audits(constraints, audit, CONSTRAINT_METRICS).select(
        *id_columns, *CONSTRAINT_METRICS
    )


def count_orphans_per_table(
    constraints: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's `row_count` and `orphan_rows`, the number of rows violating at least one foreign key."""
    constraint_rows = _filter_constraints_by_tables(constraints, tables).collect()

    def count_orphans(table_name: str) -> DataFrame:
        df = tables[table_name].withColumn("_orphan", F.lit(False))
        for constraint in (
            constraint
            for constraint in constraint_rows
            if constraint.parent_table == table_name
        ):
            fk_columns, ref_keys = _resolve_foreign_key(constraint, tables)
            keyed_df = df.withColumns(
                dict(zip(ref_keys.columns, fk_columns, strict=True))
            )
            is_orphan = all_not_null(ref_keys.columns) & ~F.col("_found")
            flagged_df = with_existence_flag(
                keyed_df, ref_keys, ref_keys.columns, "_found"
            )
            df = flagged_df.withColumn("_orphan", F.col("_orphan") | is_orphan).drop(
                "_found"
            )
        return df.agg(F.lit(table_name), F.count("*"), F.count_if("_orphan")).toDF(
            "table_name", "row_count", "orphan_rows"
        )

    empty_df = create_local_dataframe(
        constraints.sparkSession,
        [],
        "table_name string, row_count bigint, orphan_rows bigint",
    )
    return union_by_name([empty_df, *map(count_orphans, tables)])


def _filter_constraints_by_tables(
    constraints: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    return constraints.filter(
        F.col("parent_table").isin(list(tables)) & F.col("ref_table").isin(list(tables))
    )


def _run_audits(
    constraints: DataFrame, audit: Callable[[Row], DataFrame], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per constraint with its audit metrics. Only the constraints are collected, to build the plans."""
    schema = constraints.schema
    audits = [
        audit(row).select(
            *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema],
            *metrics,
        )
        for row in constraints.collect()
    ]
    empty_df = constraints.filter(F.lit(False)).withColumns(
        {name: F.lit(0).cast("long") for name in metrics}
    )
    return union_by_name(audits or [empty_df])


def _count_rows_per_key(df: DataFrame, key_columns: Sequence[Column]) -> DataFrame:
    aliases = _key_aliases(len(key_columns))
    counts = (
        df.select(*key_columns)
        .toDF(*aliases)
        .groupBy(*aliases)
        .agg(F.count("*").alias("rows"))
    )
    return counts.withColumn("complete", all_not_null(aliases))


def _resolve_foreign_key(
    constraint: Row, tables: Mapping[str, DataFrame]
) -> tuple[list[Column], DataFrame]:
    """Return the referencing columns and the referenced key values. Mismatched types are compared as strings."""
    fk_df = tables[constraint.parent_table]
    ref_df = tables[constraint.ref_table]
    fk_columns, ref_columns = [], []
    for fk_column, ref_column in zip(
        constraint.parent_columns, constraint.ref_columns, strict=True
    ):
        cast_to_string = _get_column_type(fk_df, fk_column) != _get_column_type(
            ref_df, ref_column
        )
        fk_columns.append(_column_or_null(fk_df, fk_column, cast_to_string))
        ref_columns.append(_column_or_null(ref_df, ref_column, cast_to_string))
    return fk_columns, ref_df.select(*ref_columns).toDF(*_key_aliases(len(ref_columns)))


def _key_aliases(count: int) -> list[str]:
    return [f"_key_{index}" for index in range(count)]


def _get_column_type(df: DataFrame, name: str) -> DataType | None:
    return next((f.dataType for f in df.schema if f.name.lower() == name.lower()), None)


def _column_or_null(df: DataFrame, name: str, cast_to_string: bool = False) -> Column:
    """Return the named column, or a null literal if it is declared in the catalog but missing from the delivery."""
    data_type = _get_column_type(df, name)
    if data_type is None:
        return F.lit(None).cast("string")
    return as_text(quoted(name), data_type) if cast_to_string else quoted(name)
