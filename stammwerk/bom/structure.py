"""BOM structure analysis: where-used lists, cycle detection and import order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import article_names
from stammwerk.bom.graph import LINE_KEY, BomGraph
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.graph import (
    dependency_waves,
    shortest_paths,
    strong_components,
    within,
)
from stammwerk.operators.joins import (
    TILE_ROWS,
    lookup_join,
    with_child_count,
    with_existence_flag,
)
from stammwerk.operators.lineage import materialize
from stammwerk.sources.masterdata import TENANT, join_keys_to_article


def direct_where_used(bom: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one row per component and parent assembly, with the quantity used and the component's parent count."""
    lines = bom.filter(all_not_null(LINE_KEY))
    usages = lines.groupBy(*LINE_KEY).agg(
        F.sum("menge").alias("menge"), F.count("*").alias("line_count")
    )
    with_names = lookup_join(
        usages,
        article_names(articles, "assembly_name"),
        join_keys_to_article("stueckliste"),
    )
    with_counts = with_child_count(
        with_names, usages, ["mandant", "element"], "assembly_count"
    )
    return with_counts.select(
        "mandant",
        "element",
        "stueckliste",
        "assembly_name",
        "menge",
        "line_count",
        "assembly_count",
    )


def transitive_where_used(graph: BomGraph) -> DataFrame:
    """Count each component's direct parents, its ancestors at any depth, and the end products among them.

    All members of a strongly connected component (SCC) have the same descendants, so each SCC is collapsed into one
    node weighted by its `size`. BOM components with the same parent nodes have the same ancestors, so ancestors are
    counted once per parent set. For example, all parts used only by the same assembly share one count.
    """
    sccs = materialize(strong_components(graph.nested, TENANT))
    edges = graph.steps.filter(_is_not_self_loop()).select(
        "mandant", "src", F.col("dst").alias("element")
    )
    parent_edges = materialize(_collapse_cycles(edges, sccs, ["src"]))
    fingerprint = [
        F.sum(F.shiftright(F.xxhash64(F.lit(seed), "src"), 32)) for seed in range(4)
    ]
    components = materialize(
        parent_edges.groupBy("mandant", "element").agg(
            F.count("*").alias("direct_assemblies"),
            F.struct(*fingerprint).alias("parent_set"),
        )
    )
    representatives = materialize(
        components.groupBy("mandant", "parent_set")
        .agg(
            F.min("element").alias("element"),
            F.ceil(F.max("direct_assemblies") / TILE_ROWS).alias("bands"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )

    parents = lookup_join(
        parent_edges, representatives, ["mandant", "element"], "inner"
    )
    ancestor_counts = representatives.drop("element").join(
        _count_ancestors(parents, _unit_ancestors(graph, sccs)), "set_id"
    )
    with_counts = lookup_join(
        components, ancestor_counts, ["mandant", "parent_set"], "inner"
    )
    with_cycle_flag = with_existence_flag(
        with_counts, sccs, within(TENANT, element="node"), "uses_itself"
    )
    all_assemblies = (F.col("users") - F.col("uses_itself").cast("int")).alias(
        "all_assemblies"
    )
    return with_cycle_flag.select(
        "mandant", "element", "direct_assemblies", all_assemblies, "end_products"
    )


def _count_ancestors(parents: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Count the distinct ancestors (`users`) of each parent set (`set_id`), and the `end_products` among them.

    The (set, ancestor) pairs are the job's largest intermediate result. They are shuffled once as numeric ids, then
    deduplicated and counted within each partition. To limit skew, the ancestors of very large parent sets are hashed
    into `bands` buckets.
    """
    bucket = F.pmod(F.xxhash64("user"), F.col("bands")).alias("band")
    return (
        lookup_join(parents, ancestors, within(TENANT, src="dst"), "inner")
        .select("set_id", "user", bucket, "size", "is_used")
        .repartition("set_id", "band")
        .distinct()
        .groupBy("set_id")
        .agg(
            F.sum("size").alias("users"),
            F.count_if(~F.col("is_used")).alias("end_products"),
        )
    )


def _is_not_self_loop() -> Column:
    return F.col("src") != F.col("dst")


def _unit_ancestors(graph: BomGraph, sccs: DataFrame) -> DataFrame:
    """Pair each node `dst` of the condensed graph with itself and each of its ancestors.

    Each row has the ancestor's numeric id (`user`), `size` and `is_used` flag.
    """
    subassembly_edges = graph.nested.filter(_is_not_self_loop()).drop("weight")
    nodes = _condensed_nodes(graph.assemblies, subassembly_edges, sccs)
    condensed_edges = materialize(
        _collapse_cycles(subassembly_edges, sccs).filter(_is_not_self_loop()).distinct()
    )
    closure = (
        shortest_paths(condensed_edges, TENANT)
        .drop("depth")
        .union(nodes.select("mandant", "node", "node"))
    )
    return lookup_join(closure, nodes, within(TENANT, src="node"), "inner").drop("src")


def _condensed_nodes(
    assemblies: DataFrame, subassembly_edges: DataFrame, sccs: DataFrame
) -> DataFrame:
    """Return one `node` per SCC and per assembly outside an SCC, with a numeric id (`user`), `size` and `is_used`."""
    is_representative = F.coalesce("component", "node") == F.col("node")
    nodes = (
        lookup_join(assemblies, sccs, ["mandant", "node"])
        .filter(is_representative)
        .fillna({"size": 1})
    )
    with_used_flag = with_existence_flag(
        nodes.drop("component"),
        subassembly_edges,
        within(TENANT, node="dst"),
        "is_used",
    )
    return materialize(
        with_used_flag.withColumn("user", F.monotonically_increasing_id())
    )


def _collapse_cycles(
    edges: DataFrame, sccs: DataFrame, endpoints: Sequence[str] = ("src", "dst")
) -> DataFrame:
    for endpoint in endpoints:
        with_scc = lookup_join(
            edges, sccs.drop("size"), within(TENANT, **{endpoint: "node"})
        )
        edges = with_scc.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    return edges


def find_cycles(graph: BomGraph) -> DataFrame:
    """Return the assemblies that contain themselves, grouped by strongly connected component."""
    sccs = strong_components(graph.nested, TENANT)
    self_loops = graph.nested.filter(F.col("src") == F.col("dst")).select(
        "mandant", F.col("src").alias("node"), "dst"
    )
    return sccs.join(self_loops, ["mandant", "node"], "full").select(
        "mandant",
        F.col("node").alias("artikelnummer"),
        F.coalesce("component", "node").alias("cycle_id"),
        F.coalesce("size", F.lit(1)).alias("cycle_size"),
        F.col("dst").isNotNull().alias("lists_itself"),
    )


def import_order(graph: BomGraph) -> DataFrame:
    """Assign each assembly an import `wave` after all its subassemblies, or null if it is in or depends on a cycle."""
    component_counts = graph.steps.groupBy("mandant", F.col("src").alias("node")).agg(
        F.count("*").alias("components")
    )
    with_counts = with_child_count(
        component_counts, graph.nested, within(TENANT, node="src"), "subassemblies"
    )
    waves = dependency_waves(graph.assemblies, graph.nested, TENANT)
    return with_counts.join(waves, ["mandant", "node"]).withColumnRenamed(
        "node", "stueckliste"
    )
