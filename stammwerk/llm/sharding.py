"""K-d tree partitioning into equal-sized shards, each covering a small bounding box of the metadata space.

A reader that filters on language, source or length can then skip most shards. Only DataFrame functions are used,
and only the total size is collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stammwerk.errors import SettingsError
from stammwerk.operators.frames import quoted
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize, materialize_measured
from stammwerk.operators.ordering import with_running_total
from stammwerk.sinks.publication import DraftRelease, Release

# Groups up to this fraction of a shard are never split. Larger groups stay contiguous, but may span shards.
WHOLE_GROUP_SHARE = 0.03


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_col: str = "size",
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: str = "doc_id",
) -> DataFrame:
    """Assign every row a zero-based `shard` and a consecutive zero-based `slot` within it, ordered by `doc_id`.

    Specify either the number of `shards` or their `target_bytes`. Each tree node is split along its widest dimension
    at the exact median weighted by `size_col` (proportionally, for an odd number of leaves). Ties are split too, so a
    source that holds a third of all bytes fills several shards. Rows with the same `group` value, such as duplicates
    of a text, are assigned using the metadata of the first row in the group.

    Pass the metadata without the texts, since all columns are kept (existing `shard` and `slot` columns are replaced).
    Null dimensions sort first, a null size counts as 0, and duplicate rows share a shard but not a slot. With fewer
    rows than shards, some shards stay empty.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise SettingsError(
            "Name a dimension, and either a positive number of shards or their target bytes."
        )
    points = df.select(
        "doc_id",
        F.xxhash64(quoted(group)).alias("group"),
        F.coalesce(quoted(size_col).cast("long"), F.lit(0)).alias("bytes"),
        F.struct(
            *[
                quoted(name).alias(f"axis_{axis}")
                for axis, name in enumerate(dimensions)
            ]
        ).alias("position"),
        F.struct(df.drop("shard", "slot")["*"]).alias("row"),
    )
    points, total_bytes = materialize_measured(points, F.sum("bytes"))
    shards = shards or max(1, -(-total_bytes // target_bytes))

    groups = points.groupBy("group").agg(
        F.sum("bytes").alias("group_bytes"),
        F.min_by("position", F.struct("doc_id", "position")).alias("position"),
    )
    is_splittable = F.col("group_bytes") > WHOLE_GROUP_SHARE * total_bytes / shards
    unit = F.struct("group", F.when(is_splittable, F.col("doc_id")).alias("member"))
    points = materialize(
        lookup_join(points.drop("position"), groups, ["group"], "inner").withColumn(
            "unit", unit
        )
    )
    units = points.groupBy("unit", "position").agg(F.sum("bytes").alias("bytes"))

    assigned = lookup_join(
        points.select("unit", "doc_id", "row"),
        _build_partition_tree(units, shards),
        ["unit"],
        "inner",
    )
    numbered = with_running_total(
        materialize(assigned.drop("unit")), ["shard"], "doc_id", F.lit(1), "number"
    )
    return numbered.select("row.*", "shard", (F.col("number") - 1).alias("slot"))


def write_shards(
    documents: DataFrame, assignments: DataFrame, dimensions: Sequence[str], target: str
) -> Release:
    """Publish `documents` partitioned by shard, and a `boxes` table of each shard's min and max per dimension."""
    shard_lookup = assignments.groupBy("doc_id").agg(F.min("shard").alias("shard"))
    sharded = lookup_join(
        documents.drop("shard"), shard_lookup, ["doc_id"], "inner", nulls_match=True
    )
    bounds = [
        F.array(F.min(quoted(name)), F.max(quoted(name))).alias(name)
        for name in dimensions
    ]
    draft = DraftRelease(documents.sparkSession, target)
    sorted_docs = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    draft.write("documents", sorted_docs, partition_by=["shard"])
    draft.write("boxes", assignments.groupBy("shard").agg(*bounds))
    return draft.publish()


def _build_partition_tree(units: DataFrame, shards: int) -> DataFrame:
    """Return the `shard` of each `unit`. A tree node is identified by its first `shard` and its number of `leaves`.

    All nodes of a level are split at once. There are never more nodes than shards, which bounds the broadcast size.
    """
    units = materialize(units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}))
    axes = units.schema["position"].dataType.fields
    extents = F.array(
        *[
            _extent(
                F.col("position")[axis.name], isinstance(axis.dataType, NumericType)
            )
            for axis in axes
        ]
    )
    root_extents = materialize(units.agg(extents.alias("extents"))).scalar()

    for _ in range((shards - 1).bit_length()):
        nodes = units.groupBy("shard").agg(
            F.sum("bytes").alias("node_bytes"), extents.alias("extents")
        )
        widths = F.zip_with(
            "extents",
            "whole",
            lambda node, root: F.coalesce(F.try_divide(node, root), F.lit(0.0)),
        )
        nodes = nodes.withColumn("whole", root_extents).select(
            "shard",
            "node_bytes",
            F.array_position(widths, F.array_max(widths)).alias("widest"),
        )
        sort_keys = [
            F.when(F.col("widest") == idx, F.col("position")[axis.name])
            for idx, axis in enumerate(axes, 1)
        ]
        keyed = units.join(F.broadcast(nodes), "shard").withColumn(
            "order", F.struct(*sort_keys, "unit")
        )
        cumulative = with_running_total(
            keyed, ["shard"], "order", F.col("bytes"), "bytes_so_far"
        )

        left_leaves = F.shiftright("leaves", 1)
        midpoint = F.col("bytes_so_far") - F.col("bytes") / 2
        is_left = midpoint < F.col("node_bytes") * (left_leaves / F.col("leaves"))
        child_cols = {
            "shard": F.when(is_left, F.col("shard")).otherwise(
                F.col("shard") + left_leaves
            ),
            "leaves": F.when(is_left, left_leaves).otherwise(
                F.col("leaves") - left_leaves
            ),
        }
        units = materialize(cumulative.withColumns(child_cols).select(*units.columns))
    return units.select("unit", "shard")


def _extent(value: Column, is_numeric: bool) -> Column:
    """Return a node's extent in one dimension: the range if numeric, else the approximate distinct count minus one."""
    if is_numeric:
        return F.max(value).cast("double") - F.min(value).cast("double")
    return (F.approx_count_distinct(F.xxhash64(value)) - 1).cast("double")
