"""Exact column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stammwerk.functions.text import is_blank
from stammwerk.operators.frames import create_local_dataframe, sum_or_zero
from stammwerk.operators.joins import lookup_join
from stammwerk.quality.cells import (
    COLUMN_KEY,
    ColumnRef,
    list_columns,
    build_column_index,
    value_counts,
)


def profile_columns(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    max_lengths: Mapping[ColumnRef, int],
) -> DataFrame:
    """Count nulls and distinct values per column and, for strings, blanks and values exceeding `max_lengths`."""
    columns = list_columns(tables)
    text_columns = set(list_columns(tables, StringType))
    column_metadata = create_local_dataframe(
        spark,
        [
            (index, *column, column in text_columns, max_lengths.get(column))
            for index, column in enumerate(columns)
        ],
        "column int, table_name string, column_name string, is_text boolean, max_len int",
    )
    counts_by_length = (
        value_counts(spark, tables, columns)
        .groupBy(
            "column",
            F.length("value").alias("length"),
            is_blank("value").alias("blank"),
        )
        .agg(F.sum("rows").alias("rows"), F.count("value").alias("values"))
    )
    is_not_null = F.col("length").isNotNull()
    is_text = F.col("is_text")
    exceeds_max_length = (F.col("max_len") >= 0) & (F.col("length") > F.col("max_len"))
    return (
        column_metadata.join(counts_by_length, "column", "left")
        .groupBy(*COLUMN_KEY, "is_text")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            _count_rows_where(~is_not_null).alias("null_rows"),
            sum_or_zero("values").alias("distinct_values"),
            F.when(is_text, _count_rows_where(is_not_null & F.col("blank"))).alias(
                "blank_rows"
            ),
            F.when(is_text, F.max("length")).alias("max_length"),
            F.when(is_text, _count_rows_where(exceeds_max_length)).alias(
                "overlong_rows"
            ),
        )
        .drop("is_text")
    )


def compute_selectivity(
    spark: SparkSession, tables: Mapping[str, DataFrame], columns: Sequence[ColumnRef]
) -> DataFrame:
    """Return selectivity statistics per column: row count, distinct count and frequency of the most common value."""
    column_stats = _summarize_value_counts(value_counts(spark, tables, columns))
    return (
        build_column_index(spark, columns)
        .join(column_stats, "column", "left")
        .drop("column")
        .fillna(0)
    )


def check_relationships(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    relationships: Sequence[tuple[ColumnRef, ColumnRef]],
) -> DataFrame:
    """For each (parent, ref) column pair, return the share of parent values found in ref and whether ref is unique.

    Value counts are computed once per column, even if the column appears in multiple relationships.
    """
    columns = list(dict.fromkeys(column for pair in relationships for column in pair))
    column_ids = {column: index for index, column in enumerate(columns)}
    pairs = create_local_dataframe(
        spark,
        [
            (column_ids[parent], column_ids[ref], *parent, *ref)
            for parent, ref in relationships
        ],
        "column int, ref int, parent_table string, parent_column string, ref_table string, ref_column string",
    )
    counts = value_counts(spark, tables, columns).filter(F.col("value").isNotNull())
    parent_counts = counts.join(pairs.select("column", "ref"), "column")
    joined_df = lookup_join(
        parent_counts,
        counts.withColumnRenamed("rows", "ref_rows"),
        {"ref": "column", "value": "value"},
    )
    overlap = joined_df.groupBy("column", "ref").agg(
        F.count("*").alias("parent_values"),
        F.count("ref_rows").alias("matched_values"),
        _count_rows_where(F.col("ref_rows").isNull()).alias("unmatched_rows"),
    )
    ref_stats = _summarize_value_counts(counts).select(
        F.col("column").alias("ref"), "top_value_rows"
    )
    return (
        pairs.join(overlap, ["column", "ref"], "left")
        .join(ref_stats, "ref", "left")
        .fillna(0)
        .select(
            *[
                "parent_table",
                "parent_column",
                "ref_table",
                "ref_column",
                "parent_values",
                "matched_values",
            ],
            F.try_divide("matched_values", "parent_values").alias("containment"),
            "unmatched_rows",
            (F.col("top_value_rows") <= 1).alias("ref_is_unique"),
        )
    )


def _summarize_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("rows"))).alias(
            "top_value_rows"
        ),
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("rows")))
