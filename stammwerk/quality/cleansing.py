"""Apply repairs that need no manual review to a copy of the tables, and log the changes.

- 'reference': correct a reference that differs from exactly one article number only in case and padding.
- 'unit': standardize a unit of measure to its most frequent spelling.
- 'name': collapse whitespace in article names and convert blank names to null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.text import empty_to_null, collapse_whitespace
from stammwerk.migration.harmonisation import ARTICLE_UNITS, summarize_unit_spellings
from stammwerk.operators.frames import union_by_name
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.quality.quarantine import find_orphan_references
from stammwerk.session import run_steps_concurrently
from stammwerk.sinks.publication import Release, publish
from stammwerk.sources.masterdata import ARTICLE_REFERENCES

CHANGE_LOG = "change_log"
LOG_COLUMNS = [
    "table_name",
    "column_name",
    "mandant",
    "old_value",
    "new_value",
    "repair",
    "row_count",
]
CLEANSED_TABLES = ("artikel", *ARTICLE_REFERENCES)
UNIT_COLUMNS = {
    "artikel": tuple(ARTICLE_UNITS.values()),
    "artikellieferant": ("einkaufsmengeneinheit",),
}


def cleanse(tables: Mapping[str, DataFrame], target: str) -> Release:
    """Publish the four cleansed tables with all rows and columns, and a `change_log` with one row per changed value.

    All repairs are derived from the original input, and cleansing is idempotent. The replacements are
    materialized first: they are usually small enough to broadcast, which avoids shuffling the tables.
    """
    reference_repairs, unit_repairs = run_steps_concurrently(
        tables["artikel"].sparkSession,
        lambda: materialize(_find_reference_repairs(tables)),
        lambda: materialize(_find_unit_repairs(tables)),
    )
    cleansed = {
        **tables,
        "artikel": tables["artikel"].withColumn("bezeichnung1", _normalized_name()),
    }
    for repairs, columns_by_table in (
        (reference_repairs, ARTICLE_REFERENCES),
        (unit_repairs, UNIT_COLUMNS),
    ):
        for table, columns in columns_by_table.items():
            for column in columns:
                cleansed[table] = _apply_repairs(
                    cleansed[table],
                    column,
                    repairs.filter(F.col("table_name") == table),
                )
    return publish(
        {
            **cleansed,
            CHANGE_LOG: union_by_name(
                [reference_repairs, unit_repairs, _find_name_repairs(tables["artikel"])]
            ),
        },
        target,
    )


def _find_reference_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    miskeyed = find_orphan_references(tables["artikel"], tables).filter(
        F.col("reason") == "miskeyed"
    )
    repairs = miskeyed.withColumnsRenamed(
        {"ref_number": "old_value", "suggested_number": "new_value"}
    )
    return repairs.withColumn("repair", F.lit("reference")).select(*LOG_COLUMNS)


def _find_unit_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    unit_values = union_by_name(
        tables[table].unpivot(
            [F.lit(table).alias("table_name"), "mandant"],
            list(columns),
            "column_name",
            "old_value",
        )
        for table, columns in UNIT_COLUMNS.items()
    )
    spelling_lookup = (
        summarize_unit_spellings(tables["artikel"], tables["artikellieferant"])
        .filter(F.col("spelling") != F.col("standard_spelling"))
        .select(
            "spelling",
            F.col("standard_spelling").alias("new_value"),
            F.lit("unit").alias("repair"),
        )
    )
    unit_counts = unit_values.groupBy(*unit_values.columns).agg(
        F.count("*").alias("row_count")
    )
    return lookup_join(
        unit_counts, spelling_lookup, {"old_value": "spelling"}, "inner"
    ).select(*LOG_COLUMNS)


def _find_name_repairs(articles: DataFrame) -> DataFrame:
    changed_names = (
        articles.filter(~F.col("bezeichnung1").eqNullSafe(_normalized_name()))
        .groupBy("mandant", "bezeichnung1")
        .count()
    )
    key_columns = F.lit("artikel"), F.lit("bezeichnung1"), "mandant"
    return changed_names.select(
        *key_columns, "bezeichnung1", _normalized_name(), F.lit("name"), "count"
    ).toDF(*LOG_COLUMNS)


def _normalized_name() -> Column:
    return empty_to_null(collapse_whitespace("bezeichnung1"))


def _apply_repairs(df: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    replacements = repairs.filter(F.col("column_name") == column).select(
        "mandant", "old_value", "new_value"
    )
    repaired = lookup_join(
        df,
        replacements.toDF("mandant", column, "_repaired"),
        ["mandant", column],
        nulls_match=True,
    )
    return repaired.withColumn(column, F.coalesce("_repaired", column)).drop(
        "_repaired"
    )
