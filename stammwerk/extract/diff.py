"""Compare the contents of two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.text import as_text
from stammwerk.operators.frames import all_not_null, quoted
from stammwerk.operators.joins import lookup_join


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'changed', listing the differing columns for changed keys.

    Keys need not be unique on either side: identical rows are deduplicated, and a column counts as changed if its
    set of values for the key differs. Rows with a null key column are ignored. The sets are compared by grouping
    on their elements, so they are never collected.
    """
    value_columns = sorted(name for name in old_df.columns if name not in keys)
    presence_aggs = [F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new")]
    is_unmatched = F.col("in_old") != F.col("in_new")

    def tag_snapshot(df: DataFrame, is_old: bool) -> DataFrame:
        return df.filter(all_not_null(keys)).withColumns(
            {"in_old": F.lit(is_old), "in_new": F.lit(not is_old)}
        )

    distinct_rows = (
        tag_snapshot(old_df, True)
        .unionByName(tag_snapshot(new_df, False))
        .groupBy(*keys, *map(quoted, value_columns))
        .agg(*presence_aggs)
    )
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .otherwise("changed")
    )
    key_diffs = (
        distinct_rows.groupBy(*keys)
        .agg(*presence_aggs, F.max(is_unmatched).alias("differs"))
        .filter("differs")
        .select(*keys, change_type.alias("change_type"))
    )

    exploded_values = F.posexplode(
        F.array(
            *[
                as_text(quoted(name), old_df.schema[name].dataType)
                for name in value_columns
            ]
        )
    )
    changed_columns = (
        lookup_join(
            distinct_rows,
            key_diffs.filter(F.col("change_type") == "changed"),
            keys,
            "left_semi",
        )
        .select(*keys, "in_old", "in_new", exploded_values.alias("column", "value"))
        .groupBy(*keys, "column", "value")
        .agg(*presence_aggs)
        .filter(is_unmatched)
        .groupBy(*keys)
        .agg(
            F.array_join(
                F.array_sort(F.collect_set(F.lit(value_columns)[F.col("column")])), ","
            ).alias("changed_columns")
        )
    )
    # If values were swapped between a key's rows, the rows differ even though each column's set of values is the same.
    changed_columns_expr = F.when(
        F.col("change_type") == "changed", F.coalesce("changed_columns", F.lit(""))
    )
    return key_diffs.join(changed_columns, list(keys), "left").withColumn(
        "changed_columns", changed_columns_expr
    )
