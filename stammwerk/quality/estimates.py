"""Approximate profiling. Cheaper than the exact profile: each estimate scans once and shuffles only sketches or hashes."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stammwerk.functions.text import is_blank
from stammwerk.operators.frames import all_not_null, quoted, union_by_name
from stammwerk.operators.lineage import materialize
from stammwerk.quality.cells import (
    COLUMN_KEY,
    ColumnRef,
    list_columns,
    cells,
    build_column_index,
)

# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# Tracking this many keys per reportable key keeps the count error below a quarter of the reporting cutoff.
TRACKED_PER_REPORTED_KEY = 30
# Each task produces a sketch. Pre-merge them into this many buckets so that no single task has to merge them all.
MERGE_BUCKETS = 512


def estimate_column_cardinality(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def sketch_by_bucket(table_name: str, df: DataFrame) -> DataFrame:
        columns = [quoted(column) for column in df.columns]
        # Hash the values first, because the sketch supports few data types and ignores empty strings.
        hashes = df.select(
            *[F.when(column.isNotNull(), F.xxhash64(column)) for column in columns]
        )
        bucket_sketches = _group_by_merge_bucket(hashes.toDF(*df.columns)).agg(
            F.lit(df.columns).alias("column_name"),
            F.array(*map(F.count, columns)).alias("filled"),
            F.array(
                *[F.hll_sketch_agg(column, SKETCH_PRECISION) for column in columns]
            ).alias("sketch"),
        )
        return bucket_sketches.select(
            F.lit(table_name).alias("table_name"),
            F.inline(F.arrays_zip("column_name", "filled", "sketch")),
        )

    estimate = F.least(
        F.sum("filled"), F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    )
    column_stats = (
        union_by_name(
            sketch_by_bucket(table_name, df) for table_name, df in tables.items()
        )
        .groupBy(*COLUMN_KEY)
        .agg(F.sum("filled").alias("filled_rows"), estimate.alias("approx_distinct"))
    )
    return (
        build_column_index(spark, list_columns(tables))
        .drop("column")
        .join(column_stats, COLUMN_KEY, "left")
        .fillna(0)
    )


def find_inclusion_dependencies(
    spark: SparkSession, tables: Mapping[str, DataFrame], threshold: float = 0.8
) -> DataFrame:
    """Find string column pairs where at least `threshold` of the parent's distinct values occur in the ref column.

    Values are reduced to 64-bit hashes, so collisions are the only source of error. Unlike a fixed-size sketch,
    this stays accurate when a few codes are contained in a column with millions of values. Hashes are then counted
    by the set of columns they occur in, so column pairs are generated per distinct set rather than per value.
    """
    columns = list_columns(tables, StringType)
    column_sets = (
        cells(spark, tables, columns)
        .filter(~is_blank("value"))
        .select("column", F.xxhash64("value").alias("fingerprint"))
        .distinct()
        .groupBy("fingerprint")
        .agg(F.sort_array(F.collect_list("column")).alias("columns"))
        .groupBy("columns")
        .agg(F.count("*").alias("values"))
    )
    overlap_counts = (
        column_sets.withColumn("parent", F.explode("columns"))
        .withColumn("ref", F.explode("columns"))
        .groupBy("parent", "ref")
        .agg(F.sum("values").alias("shared"))
    )
    # A column fully overlaps with itself, so a parent's largest overlap equals its distinct count.
    containment = F.col("shared") / F.max("shared").over(Window.partitionBy("parent"))
    column_index = build_column_index(spark, columns)
    return (
        overlap_counts.withColumn("containment", containment)
        .filter((F.col("parent") != F.col("ref")) & (F.col("containment") >= threshold))
        .join(column_index.toDF("parent", "parent_table", "parent_column"), "parent")
        .join(column_index.toDF("ref", "ref_table", "ref_column"), "ref")
        .select(
            "parent_table", "parent_column", "ref_table", "ref_column", "containment"
        )
    )


def find_frequent_keys(
    tables: Mapping[str, DataFrame],
    columns: Sequence[ColumnRef],
    min_share: float = 0.01,
) -> DataFrame:
    """Find the (tenant, value) keys that account for at least `min_share` of a column's rows with a non-null key.

    Uses a frequent-items sketch. The cutoff is 25% below `min_share`, so sketch error cannot drop a qualifying key.
    """
    cutoff = 0.75 * min_share
    max_items_tracked = F.lit(math.ceil(TRACKED_PER_REPORTED_KEY / cutoff))
    sketch = F.call_function(
        "approx_top_k", F.col("key"), max_items_tracked, max_items_tracked
    )

    def sketch_by_bucket(table_name: str, column: str) -> DataFrame:
        non_null_df = tables[table_name].filter(all_not_null(["mandant", column]))
        buckets = _group_by_merge_bucket(
            non_null_df.select(F.concat_ws(":", "mandant", column).alias("key"))
        )
        id_columns = {"table_name": F.lit(table_name), "column_name": F.lit(column)}
        return buckets.agg(F.count("*").alias("rows"), sketch.alias("top")).withColumns(
            id_columns
        )

    bucket_sketches = materialize(
        union_by_name(sketch_by_bucket(*column) for column in columns)
    )
    row_counts = bucket_sketches.groupBy(*COLUMN_KEY).agg(F.sum("rows").alias("rows"))
    key_parts = F.split("item", ":", 2)
    return (
        bucket_sketches.select(*COLUMN_KEY, F.inline("top"))
        .groupBy(
            *COLUMN_KEY,
            key_parts[0].cast("long").alias("mandant"),
            key_parts[1].alias("key_value")
        )
        .agg(F.sum("count").alias("approx_rows"))
        .join(row_counts, COLUMN_KEY)
        .filter(F.col("approx_rows") >= F.col("rows") * cutoff)
        .drop("rows")
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    return df.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS)).alias("_lane")
    )
