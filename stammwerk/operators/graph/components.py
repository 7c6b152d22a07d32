"""Connected and strongly connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import union_by_name
from stammwerk.operators.graph.edges import both_directions, within
from stammwerk.operators.joins import lookup_join, semi_join
from stammwerk.operators.lineage import materialize, materialize_measured

# Keep trimming while an iteration retains less than this fraction of the edges; after that, label propagation is faster.
TRIM_RETENTION_RATIO = 0.9


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each `node` of an undirected graph with its `component` (the smallest member) and component `size`."""
    undirected_edges = materialize(both_directions(edges, scope).drop("forward"))
    return _name_components(
        _label_nodes(undirected_edges, scope, undirected=True), scope
    )


def strong_components(
    edges: DataFrame, scope: Sequence[str], min_size: int = 2
) -> DataFrame:
    """Find strongly connected components of at least `min_size` nodes, with the schema of `connected_components`.

    Each node is labelled with its best-ranked descendant and its best-ranked ancestor. If both labels are the same
    node, it belongs to that node's component. Members of a component always share both labels, so edges between
    differently labelled nodes are removed, and the search repeats until too few edges remain.
    """
    components = [
        edges.select(
            *scope, F.col("src").alias("node"), F.col("dst").alias("label")
        ).filter(F.lit(False))
    ]
    non_self_edges = edges.select(*scope, "src", "dst").filter(
        F.col("src") != F.col("dst")
    )
    edges, edge_count = _trim_edges(non_self_edges, scope, min_size)
    while edge_count >= min_size:
        labels = _label_nodes(both_directions(edges, scope), [*scope, "forward"])
        label_pairs = labels.groupBy(*scope, "node").agg(
            F.max_by("label", "forward").alias("ahead"),
            F.min_by("label", "forward").alias("behind"),
        )
        is_resolved = F.col("ahead") == F.col("behind")
        components.append(
            label_pairs.filter(is_resolved).select(
                *scope, "node", F.col("ahead").alias("label")
            )
        )

        unresolved = label_pairs.filter(~is_resolved)
        labelled = lookup_join(edges, unresolved, within(scope, src="node"), "inner")
        same_label_edges = lookup_join(
            labelled,
            unresolved,
            within([*scope, "ahead", "behind"], dst="node"),
            "left_semi",
        )
        edges, edge_count = _trim_edges(
            same_label_edges.select(*scope, "src", "dst"), scope, min_size
        )
    return _name_components(union_by_name(components), scope).filter(
        F.col("size") >= min_size
    )


def _trim_edges(
    edges: DataFrame, scope: Sequence[str], min_edges: int
) -> tuple[DataFrame, int]:
    """Drop edges without a preceding or following edge, since they cannot be part of a cycle.

    Returns the remaining edges and their count.
    """
    edges, count = materialize_measured(edges, F.count("*"))
    is_shrinking = True
    while count >= min_edges and is_shrinking:
        trimmed = semi_join(
            semi_join(edges, edges, within(scope, dst="src")),
            edges,
            within(scope, src="dst"),
        )
        previous_count = count
        edges, count = materialize_measured(trimmed, F.count("*"))
        is_shrinking = count < previous_count * TRIM_RETENTION_RATIO
    return edges, count


def _label_nodes(
    edges: DataFrame, scope: Sequence[str], *, undirected: bool = False
) -> DataFrame:
    """Set the `label` of each `node` to the best-ranked node reachable from it, including itself.

    Labels propagate to a node from its neighbours and, through a shortcut edge, from the node it is labelled with.
    In an undirected graph, a node also hooks its previous label to the new one, which updates all nodes that still
    have the previous label. Ranking by hash keeps shortcuts long regardless of node IDs, so long paths and cycles
    converge in few iterations.
    """
    src_label = F.struct(F.col("src").alias("node"), F.col("src").alias("label"))
    neighbour_label = F.struct(F.col("src").alias("node"), F.col("dst").alias("label"))
    dst_label = F.struct(F.col("dst").alias("node"), F.col("dst").alias("label"))
    initial = (
        edges.select(*scope, F.inline(F.array(src_label, neighbour_label, dst_label)))
        .groupBy(*scope, "node")
        .agg(_best_label())
    )
    state, changed_count = materialize_measured(
        initial.withColumn("previous", F.col("label")), F.count("*")
    )

    has_changed = F.col("label") != F.col("previous")
    while changed_count:
        shortcuts = state.select(*scope, "node", "label", "label").toDF(
            *scope, "src", "dst", "previous"
        )
        all_edges = edges.unionByName(shortcuts, allowMissingColumns=True)
        if undirected:
            relabel_edges = (
                state.filter(has_changed)
                .select(*scope, "previous", "label")
                .toDF(*scope, "src", "dst")
            )
            all_edges = all_edges.unionByName(relabel_edges, allowMissingColumns=True)
        updated = (
            lookup_join(
                all_edges, state.drop("previous"), within(scope, dst="node"), "inner"
            )
            .groupBy(*scope, F.col("src").alias("node"))
            .agg(_best_label(), F.max("previous").alias("previous"))
        )
        state, changed_count = materialize_measured(updated, F.count_if(has_changed))
    return state.drop("previous")


def _best_label() -> Column:
    return F.min_by("label", F.struct(F.xxhash64("label"), "label")).alias("label")


def _name_components(labels: DataFrame, scope: Sequence[str]) -> DataFrame:
    group_cols = [*scope, "label"]
    components = labels.groupBy(*group_cols).agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, group_cols, "inner").drop("label")
