"""Multi-level BOM explosion and cost rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.bom.graph import BomGraph
from stammwerk.operators.frames import sum_or_zero
from stammwerk.operators.graph import RolledUp, dependency_waves, weighted_paths, within
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.purchasing.prices import get_lowest_purchase_prices
from stammwerk.sources.masterdata import ARTICLE_KEY, TENANT, join_keys_to_article


def explode(graph: BomGraph) -> DataFrame:
    """Return each assembly's direct and indirect components with their total quantity and min and max depth.

    Assemblies that are part of a cycle or depend on one have no finite explosion and are excluded.
    """
    acyclic_nodes = materialize(
        dependency_waves(graph.assemblies, graph.nested, TENANT).filter(
            F.col("wave").isNotNull()
        )
    )
    acyclic_edges = materialize(
        lookup_join(
            graph.nested, acyclic_nodes, within(TENANT, src="node"), "left_semi"
        )
    )
    self_paths = acyclic_nodes.select(
        "mandant", F.col("node").alias("src"), F.col("node").alias("dst")
    )
    paths = weighted_paths(acyclic_edges, TENANT).unionByName(
        self_paths.withColumns({"weight": F.lit(1.0), "depth": F.lit(0)})
    )

    ancestor_paths = paths.withColumnsRenamed({"src": "assembly", "weight": "times"})
    return (
        lookup_join(
            graph.steps_with_leaf_flag(),
            ancestor_paths,
            within(TENANT, src="dst"),
            "inner",
        )
        .groupBy("mandant", "assembly", F.col("dst").alias("component"))
        .agg(
            F.sum(F.col("times") * F.col("weight")).alias("total_menge"),
            (F.min("depth") + 1).alias("min_depth"),
            (F.max("depth") + 1).alias("max_depth"),
            F.max("is_leaf").alias("is_leaf"),
        )
    )


def material_costs(graph: BomGraph, supplier_links: DataFrame) -> DataFrame:
    """Roll up each assembly's cost from its parts' lowest purchase prices, and flag whether all parts are priced.

    Subassemblies are costed from their own parts. Both values are null for assemblies that are part of a cycle or
    depend on one.
    """
    # Override subassembly purchase prices with zero, since their cost is added during the rollup.
    zero_prices = graph.assemblies.toDF(*ARTICLE_KEY).withColumn("price", F.lit(0))
    prices = get_lowest_purchase_prices(supplier_links).join(
        zero_prices, ARTICLE_KEY, "full"
    )
    unit_price = F.coalesce("price", "purchase_price")
    direct_costs = (
        lookup_join(graph.steps, prices, join_keys_to_article("dst"))
        .groupBy("mandant", F.col("src").alias("node"))
        .agg(
            sum_or_zero(F.col("weight") * unit_price).alias("material_cost"),
            F.bool_and(unit_price.isNotNull()).alias("fully_priced"),
        )
    )
    rollup_specs = [
        RolledUp("material_cost", F.col("weight") * F.col("material_cost"), F.sum),
        RolledUp("fully_priced", F.col("fully_priced"), F.bool_and),
    ]
    total_costs = dependency_waves(direct_costs, graph.nested, TENANT, rollup_specs)
    return total_costs.withColumnRenamed("node", "stueckliste").drop("wave")
