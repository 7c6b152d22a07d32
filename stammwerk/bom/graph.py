"""Edge-list representation of the BOM table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import all_not_null
from stammwerk.operators.graph import within
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.sources.masterdata import TENANT

LINE_KEY = ["mandant", "stueckliste", "element"]


@dataclass(frozen=True)
class BomGraph:
    """BOM graph whose `steps` are distinct edges from assembly `src` to component `dst`, with total quantity `weight`.

    Most edges end at leaf parts. The iterative graph operators only traverse the few `nested` edges between
    `assemblies`, so only those two DataFrames are materialized. Leaf parts are added afterwards with a single join.
    """

    steps: DataFrame
    assemblies: DataFrame
    nested: DataFrame

    @classmethod
    def of(cls, bom: DataFrame) -> "BomGraph":
        edges = bom_edges(bom)
        assemblies = materialize(
            edges.select("mandant", F.col("src").alias("node")).distinct()
        )
        subassembly_edges = lookup_join(
            edges, assemblies, within(TENANT, dst="node"), "left_semi"
        )
        return cls(
            _merge_duplicate_edges(edges),
            assemblies,
            materialize(_merge_duplicate_edges(subassembly_edges)),
        )

    def steps_with_leaf_flag(self) -> DataFrame:
        """Return the edges with an `is_leaf` flag that is true if the component is not itself an assembly."""
        subassemblies = self.assemblies.withColumn("is_leaf", F.lit(False))
        return lookup_join(
            self.steps, subassemblies, within(TENANT, dst="node")
        ).fillna({"is_leaf": True})


def bom_edges(bom: DataFrame) -> DataFrame:
    """Convert BOM lines with a complete key to edges, keeping duplicates. Null and negative quantities become 0."""
    weight = F.greatest("menge", F.lit(0)).cast("double")
    return (
        bom.filter(all_not_null(LINE_KEY))
        .select(*LINE_KEY, weight)
        .toDF("mandant", "src", "dst", "weight")
    )


def _merge_duplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("mandant", "src", "dst").agg(F.sum("weight").alias("weight"))
