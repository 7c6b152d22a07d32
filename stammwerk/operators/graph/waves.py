"""Topological layering of a dependency graph, with values rolled up from dependencies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import union_by_name
from stammwerk.operators.graph.edges import within
from stammwerk.operators.joins import lookup_join, with_child_count
from stammwerk.operators.lineage import materialize_measured


@dataclass(frozen=True)
class RolledUp:
    """A node column that aggregates values from the node's dependencies.

    `contribution` is computed from an edge's columns and the final columns of its `dst`. `combine` is an
    associative aggregate, applied to the node's own value and all contributions.
    """

    column: str
    contribution: Column
    combine: Callable[[str], Column]


def dependency_waves(
    nodes: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    rollups: Sequence[RolledUp] = (),
) -> DataFrame:
    """Assign each of the distinct `nodes` a topological layer, `wave`. An edge means that `src` depends on `dst`.

    Nodes without dependencies are in wave 1; all others are one wave after their last dependency. Nodes that are on
    a cycle or depend on one get null for `wave` and the `rollups` columns. Both endpoints of every edge must be in
    `nodes`, and `edges` should be materialized because every iteration reads it.

    This is Kahn's algorithm: each node tracks its number of unresolved dependencies. An iteration finalizes the
    nodes at zero and sends messages to their dependants, so each edge carries at most one message and the table
    of pending nodes only shrinks.
    """
    rollup_cols = [rollup.column for rollup in rollups]
    is_ready = F.col("waiting") == 0
    initial = with_child_count(
        nodes.select(*scope, "node", *rollup_cols),
        edges,
        within(scope, node="src"),
        "waiting",
    )
    pending, ready_count = materialize_measured(initial, F.count_if(is_ready))

    waves = []
    while ready_count:
        ready = pending.filter(is_ready).drop("waiting")
        waves.append(ready.withColumn("wave", F.lit(len(waves) + 1)))
        messages = lookup_join(edges, ready, within(scope, dst="node"), "inner").select(
            *scope,
            F.col("src").alias("node"),
            *[rollup.contribution.alias(rollup.column) for rollup in rollups],
            F.lit(-1).alias("waiting"),
        )
        updated = (
            pending.filter(~is_ready)
            .unionByName(messages)
            .groupBy(*scope, "node")
            .agg(
                F.sum("waiting").alias("waiting"),
                *[
                    rollup.combine(rollup.column).alias(rollup.column)
                    for rollup in rollups
                ],
            )
        )
        pending, ready_count = materialize_measured(updated, F.count_if(is_ready))

    null_rollups = [
        F.lit(None).cast(pending.schema[name].dataType).alias(name)
        for name in rollup_cols
    ]
    blocked = pending.select(
        *scope, "node", *null_rollups, F.lit(None).cast("int").alias("wave")
    )
    return union_by_name([*waves, blocked])
