"""Unpivot columns from multiple tables into long format, so a single aggregation can profile them all."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stammwerk.functions.text import as_text
from stammwerk.operators.frames import create_local_dataframe, quoted, union_by_name

# A (table name, column name) pair.
type ColumnRef = tuple[str, str]

COLUMN_KEY = ["table_name", "column_name"]


def list_columns(
    tables: Mapping[str, DataFrame], data_type: type[DataType] = DataType
) -> list[ColumnRef]:
    return [
        (name, f.name)
        for name, df in tables.items()
        for f in df.schema
        if isinstance(f.dataType, data_type)
    ]


def build_column_index(spark: SparkSession, columns: Sequence[ColumnRef]) -> DataFrame:
    """Build a lookup table from the column indexes assigned by `cells` to table and column names."""
    rows = [(index, *column) for index, column in enumerate(columns)]
    return create_local_dataframe(
        spark, rows, "column int, table_name string, column_name string"
    )


def cells(
    spark: SparkSession, tables: Mapping[str, DataFrame], columns: Sequence[ColumnRef]
) -> DataFrame:
    """Unpivot the listed columns to one row per cell, with `column` (its index in `columns`) and a string `value`.

    Each table is scanned once. Column names are matched case-insensitively, and missing columns yield nulls.
    """

    def unpivot(table: str) -> DataFrame:
        string_columns = {
            f.name.lower(): as_text(quoted(f.name), f.dataType)
            for f in tables[table].schema
        }
        stack_args = [
            arg
            for index, (table_name, column_name) in enumerate(columns)
            if table_name == table
            for arg in (
                F.lit(index),
                string_columns.get(column_name.lower(), F.lit(None).cast("string")),
            )
        ]
        return tables[table].select(
            F.stack(F.lit(len(stack_args) // 2), *stack_args).alias("column", "value")
        )

    table_names = dict.fromkeys(table for table, _ in columns)
    return (
        union_by_name(map(unpivot, table_names))
        if table_names
        else create_local_dataframe(spark, [], "column int, value string")
    )


def value_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame], columns: Sequence[ColumnRef]
) -> DataFrame:
    """Count the `rows` for each distinct `value` of each `column`, including nulls."""
    return (
        cells(spark, tables, columns)
        .groupBy("column", "value")
        .agg(F.count("*").alias("rows"))
    )
