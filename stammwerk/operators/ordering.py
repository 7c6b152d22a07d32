"""Skew-safe sorting, deduplication and ranking that never collect an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stammwerk.operators.frames import alias_columns
from stammwerk.operators.joins import SkewedLookup, lookup_join
from stammwerk.operators.lineage import materialize

# Hash buckets per shuffle partition. `sorted_left_join` counts rows per bucket of sort values to detect hot keys.
BUCKETS_PER_PARTITION = 16
# A bucket is hot if it exceeds twice the average bucket size by more than this many rows.
HOT_KEY_ROWS = 10_000


def skew_safe_sort(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally, allowing rows with equal keys, even identical rows, to span multiple tasks.

    Ties are broken by source partition ID, which is stable across task retries.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*keys, "_origin")
        .drop("_origin")
    )


def sorted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    sort_cols: Sequence[str],
    *,
    nulls_last: bool = False,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Left join on `join_keys` and sort by `sort_cols`, which must start with a join key.

    The join is null-safe and allows duplicate keys.

    Joining and then sorting would shuffle `df` twice. Instead, both inputs are unioned and range partitioned, and
    matches are collected with a window. Only hot keys are joined up front, so that they can span multiple tasks as
    in `skew_safe_sort`.

    Detecting hot keys takes an extra scan of `df`. If that is expensive, pass `weights`: a DataFrame with the leading
    sort column and a `weight` column whose sum approximates the row count for each value.
    """
    leading_col, *secondary_cols = sort_cols
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    entries_df = lookup_df.select(*join_keys, F.struct(*value_cols).alias("_entry"))
    is_left_row = F.col("_entry").isNull()
    is_hot_key = _build_hot_key_predicate(
        df.withColumn("weight", F.lit(1)) if weights is None else weights, leading_col
    )

    combined_df, split_cols, match = (
        df.unionByName(entries_df, allowMissingColumns=True),
        [],
        F.col("_neighbour"),
    )
    if is_hot_key is not None:
        hot_df = combined_df.filter(is_hot_key).withColumn("_key", F.struct(*join_keys))
        hot_lookup = SkewedLookup(
            hot_df.filter(~is_left_row).select("_key", "_entry"), ["_key"]
        )
        split_exprs = {f"_cut_{name}": F.col(name) for name in secondary_cols} | {
            "_origin": F.spark_partition_id()
        }
        joined_df = hot_lookup.join_to(
            hot_df.filter(is_left_row).drop("_entry"), ["_key"]
        )
        joined_df = joined_df.select(
            *df.columns, F.col("_entry").alias("_match"), *alias_columns(split_exprs)
        )
        combined_df = combined_df.filter(~is_hot_key).unionByName(
            joined_df, allowMissingColumns=True
        )
        split_cols, match = list(split_exprs), F.coalesce("_match", match)

    ascending = F.asc_nulls_last if nulls_last else F.asc_nulls_first
    return (
        combined_df.repartitionByRange(*map(ascending, [leading_col, *split_cols]))
        .withColumn(
            "_neighbours",
            F.collect_list("_entry").over(Window.partitionBy(*join_keys, *split_cols)),
        )
        .filter(is_left_row)
        .withColumn("_neighbour", F.explode_outer("_neighbours"))
        .select(
            *df.columns, *split_cols, *[match[name].alias(name) for name in value_cols]
        )
        .orderBy(*map(ascending, [leading_col, *split_cols, *secondary_cols]))
        .drop(*split_cols)
    )


def _build_hot_key_predicate(weights: DataFrame, column: str) -> Column | None:
    """Return a predicate matching the hot keys of `column`, or None if there are none.

    The predicate also matches the few other values that hash to the same buckets.
    """
    num_buckets = BUCKETS_PER_PARTITION * int(
        weights.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(column), F.lit(num_buckets))
    bucket_sizes = dict(weights.groupBy(bucket).agg(F.sum("weight")).collect())
    threshold = HOT_KEY_ROWS + 2 * sum(bucket_sizes.values()) / num_buckets
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def smallest_first(column: str) -> Column:
    """Build a sort key for `first_per_key`: ascending, nulls last."""
    return F.struct(F.col(column).isNull(), F.col(column))


def latest_first(column: str) -> Column:
    """Build a sort key for `first_per_key`: timestamps descending, nulls last."""
    return F.struct(
        F.col(column).isNull(),
        F.lit("1970-01-01").cast("timestamp_ntz") - F.col(column),
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Return the first row per key in ascending `sort_cols` order, plus any named per-key aggregates.

    Uses an aggregation rather than a window, so each task shuffles only one candidate row per key.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    deduped_df = df.groupBy(*keys).agg(
        F.min_by(values, F.struct(*sort_cols)).alias("_row"), *alias_columns(aggs)
    )
    return deduped_df.select(*keys, "_row.*", *aggs)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit inside every task before the shuffle (up to its window group limit threshold, 1,000 by
    default), so a large group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_col: str,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the per-group cumulative sum of `weight`, including the current row. `sort_col` must be unique in a group.

    Rows are range partitioned evenly. Each partition computes its own running total, which is then offset by the
    group's total in preceding partitions, so a group of any size is distributed across the cluster.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, sort_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(*partition_keys, F.sum("_weight").over(offset_window).alias("_offset"))
        .filter(F.col("_offset").isNotNull())
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(weight).over(local_window) + F.coalesce("_offset", F.lit(0))
    return (
        lookup_join(partitioned_df, offsets_df, partition_keys, nulls_match=True)
        .withColumn(output_col, total)
        .drop("_slice", "_offset")
    )


def lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, ignoring nulls. For an even count, use the lower middle value."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_df = with_running_total(
        counts_df, group_cols, value_col, F.col("_copies"), "_place"
    )
    sizes_df = cumulative_df.groupBy(*group_cols).agg(F.sum("_copies").alias("_size"))
    upper_half_df = lookup_join(
        cumulative_df, sizes_df, group_cols, "inner", nulls_match=True
    ).filter(F.col("_place") * 2 >= F.col("_size"))
    return upper_half_df.groupBy(*group_cols).agg(F.min(value_col).alias(output_col))
