"""Spare-parts lists for after-sales service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.bom.graph import BomGraph
from stammwerk.functions.flags import is_set
from stammwerk.migration.successors import with_current_number
from stammwerk.operators.graph import hop_distances, within
from stammwerk.operators.joins import lookup_join, semi_join, tiled_join, anti_join
from stammwerk.operators.lineage import materialize
from stammwerk.sources.masterdata import ARTICLE_KEY, TENANT, join_keys_to_article


def spare_parts(
    graph: BomGraph, articles: DataFrame, successors: DataFrame
) -> DataFrame:
    """Return the spare and wear parts at any depth of each sellable end product, with their current order number.

    The traversal starts at the products and visits each assembly once per product that contains it.
    """
    sellable = semi_join(
        graph.assemblies,
        articles.filter(is_set("istverkaufsartikel")),
        join_keys_to_article("node"),
    )
    products = materialize(
        anti_join(sellable, graph.nested, within(TENANT, node="dst"))
    )
    reachable_assemblies = hop_distances(
        graph.nested, products.withColumn("product", F.col("node")), TENANT, ["product"]
    )

    spares = (
        articles.filter(is_set("istersatzteil") | is_set("istverschleissteil"))
        .groupBy(*ARTICLE_KEY)
        .agg(F.max(is_set("istverschleissteil")).alias("is_wear_part"))
    )
    edges = graph.steps.select(
        "mandant", F.col("src").alias("node"), F.col("dst").alias("spare_part")
    )
    resolved_spares = materialize(
        with_current_number(spares, successors, "order_number")
    )
    spare_part_edges = materialize(
        lookup_join(edges, resolved_spares, join_keys_to_article("spare_part"), "inner")
    )
    return (
        tiled_join(spare_part_edges, reachable_assemblies, [*TENANT, "node"])
        .groupBy("mandant", "product", "spare_part", "is_wear_part", "order_number")
        .agg((F.min("hops") + 1).alias("min_depth"))
        .select(
            "mandant",
            "product",
            "spare_part",
            "min_depth",
            "is_wear_part",
            "order_number",
        )
    )
