"""BOM jobs that read from an input folder or a completed extract."""

from pyspark.sql import DataFrame, SparkSession

from stammwerk.bom import explosion, structure
from stammwerk.bom.graph import BomGraph
from stammwerk.bom.spare_parts import spare_parts
from stammwerk.migration.successors import resolve_successor_chains
from stammwerk.session import run_steps_concurrently
from stammwerk.sources.masterdata import MasterData


def bom_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assemblies that directly use each component."""
    master_data = MasterData.open(spark, data_dir)
    return structure.direct_where_used(master_data.bom, master_data.articles)


def bom_where_used_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assemblies and end products that depend on each component at any level."""
    return structure.transitive_where_used(_load_graph(spark, data_dir))


def bom_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assemblies with circular references, grouped by strongly connected component for repair."""
    return structure.find_cycles(_load_graph(spark, data_dir))


def bom_import_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort assemblies into import waves, so that every subassembly exists before it is used."""
    return structure.import_order(_load_graph(spark, data_dir))


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every assembly through all levels into its components and their total quantities."""
    return explosion.explode(_load_graph(spark, data_dir))


def bom_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchase prices to a material cost per assembly, and flag assemblies with missing prices."""
    master_data = MasterData.open(spark, data_dir)
    return explosion.material_costs(
        BomGraph.of(master_data.bom), master_data.supplier_links
    )


def spare_parts_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spare and wear parts of each sellable end product."""
    master_data = MasterData.open(spark, data_dir)
    graph, successors = run_steps_concurrently(
        spark,
        lambda: BomGraph.of(master_data.bom),
        lambda: resolve_successor_chains(master_data.articles),
    )
    return spare_parts(graph, master_data.articles, successors)


def _load_graph(spark: SparkSession, data_dir: str) -> BomGraph:
    return BomGraph.of(MasterData.open(spark, data_dir).bom)
