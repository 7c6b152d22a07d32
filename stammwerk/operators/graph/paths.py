"""Reachability, shortest paths and path weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import union_by_name
from stammwerk.operators.graph.edges import within
from stammwerk.operators.joins import SkewedLookup, tiled_join
from stammwerk.operators.lineage import materialize_measured

LEVELS_PER_PASS = 5


def hop_distances(
    edges: DataFrame,
    seeds: DataFrame,
    scope: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return every `node` reachable from `seeds`, with the minimum `hops` from any seed (0 for a seed itself).

    Each `group_cols` group of seeds is searched independently. `edges` should be cheap to read repeatedly.

    This is a breadth-first search that advances several levels per iteration. Each iteration materializes only
    newly visited nodes, so every result row is written once.
    """
    search_keys = [*scope, *group_cols]
    edge_lookup = SkewedLookup(
        edges.select(*scope, "src", "dst", F.lit(0).alias("age")),
        [*scope, "age", "src"],
    )
    frontier = seeds
    visited = []
    depth = 0
    frontier_size = True
    while frontier_size:
        reached = frontier.select(*search_keys, "node", F.lit(0).alias("age"))
        for _ in range(LEVELS_PER_PASS):
            reached = _expand_frontier(reached, edge_lookup, scope, search_keys)
        depth += LEVELS_PER_PASS
        reached = reached.select(
            *search_keys, "node", (depth - F.col("age")).alias("hops")
        )
        unvisited = (
            reached.join(union_by_name(visited), [*search_keys, "node"], "left_anti")
            if visited
            else reached
        )
        new_nodes, frontier_size = materialize_measured(
            unvisited, F.count_if(F.col("hops") == depth)
        )
        visited.append(new_nodes)
        frontier = new_nodes.filter(F.col("hops") == depth)
    return union_by_name(visited)


def _expand_frontier(
    reached: DataFrame,
    edge_lookup: SkewedLookup,
    scope: Sequence[str],
    search_keys: Sequence[str],
) -> DataFrame:
    """Advance one hop from the nodes with `age` 0. Tracking age instead of hops gives every level the same query plan."""
    return (
        edge_lookup.join_to(reached, within([*scope, "age"], node="src"))
        .selectExpr(
            *search_keys,
            "inline(array(struct(node, age + 1 AS age), struct(dst AS node, 0 AS age)))",
        )
        .filter("node IS NOT NULL")
        .groupBy(*search_keys, "node")
        .agg(F.max("age").alias("age"))
    )


def shortest_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute the transitive closure of distinct edges as `src`, `dst` and the shortest path length `depth`.

    A node on a cycle is paired with itself. Each iteration doubles the depth covered by joining only the paths at
    the current maximum depth to all known paths.
    """
    paths = edges.select(*scope, "src", "dst", F.lit(1).alias("depth"))
    depth = 1
    frontier_size = True
    while frontier_size:
        extended = _extend_paths(paths, depth, scope)
        depth *= 2
        shortest = (
            paths.unionByName(extended)
            .groupBy(*scope, "src", "dst")
            .agg(F.min("depth").alias("depth"))
        )
        paths, frontier_size = materialize_measured(
            shortest, F.count_if(F.col("depth") == depth)
        )
    return paths


def weighted_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Sum the product of each path's edge weights. Edges must be distinct, acyclic and have a `weight` column.

    Returns one row per `src`, `dst` and path length `depth`. Paths are aggregated after each join rather than
    enumerated, so their number can be extremely large. Each iteration doubles the depth covered.
    """
    paths = edges.select(*scope, "src", "dst", "weight", F.lit(1).alias("depth"))
    depth = 1
    frontier_size = True
    while frontier_size:
        extended = (
            _extend_paths(paths, depth, scope)
            .groupBy(*scope, "src", "dst", "depth")
            .agg(F.sum("weight").alias("weight"))
        )
        depth *= 2
        paths, frontier_size = materialize_measured(
            paths.unionByName(extended), F.count_if(F.col("depth") == depth)
        )
    return paths


def _extend_paths(paths: DataFrame, depth: int, scope: Sequence[str]) -> DataFrame:
    """Extend each path of exactly `depth` hops with every known path that starts at its `dst`."""
    suffixes = paths.withColumnsRenamed(
        {name: f"onward_{name}" for name in ("dst", "depth", "weight")}
    )
    updates = {
        "dst": F.col("onward_dst"),
        "depth": F.col("depth") + F.col("onward_depth"),
        "weight": F.col("weight") * F.col("onward_weight"),
    }
    joined = tiled_join(
        paths.filter(F.col("depth") == depth),
        suffixes.withColumnRenamed("src", "dst"),
        [*scope, "dst"],
    )
    return joined.select(*[updates.get(name, name) for name in paths.columns]).toDF(
        *paths.columns
    )
