"""The product group hierarchy, which becomes the category tree in the target system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.text import is_blank
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.graph import follow_chains, within
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.sources.masterdata import GROUP_KEY, TENANT


def build_group_tree(groups: DataFrame) -> DataFrame:
    """Return each group with its `parent_group` and its `lineage`, the path of codes from the root to the group.

    A group with a blank or unknown parent is a root. A group whose ancestors never reach a root has a null lineage.
    Stored levels are ignored, since they are often wrong.
    """
    declared_parent = F.min(
        F.when(~is_blank("vaterartikelgruppe"), F.col("vaterartikelgruppe"))
    )
    nodes = (
        groups.filter(all_not_null(GROUP_KEY))
        .groupBy(*GROUP_KEY)
        .agg(declared_parent.alias("named_parent"))
    )
    codes = nodes.select(*GROUP_KEY, F.col("artikelgruppe").alias("parent_group"))
    nodes = materialize(
        lookup_join(nodes, codes, within(TENANT, named_parent="artikelgruppe")).drop(
            "named_parent"
        )
    )

    edges = nodes.filter(F.col("parent_group").isNotNull()).toDF(
        "mandant", "src", "dst"
    )
    ancestors = follow_chains(edges, TENANT, keep_trail=True).withColumnRenamed(
        "src", "artikelgruppe"
    )
    self_path = F.array("artikelgruppe")
    lineage = F.when(F.col("parent_group").isNull(), self_path).otherwise(
        F.concat(F.reverse("trail"), self_path)
    )
    return nodes.join(ancestors, GROUP_KEY, "left").select(
        *nodes.columns, lineage.alias("lineage")
    )


def group_path() -> Column:
    return F.array_join("lineage", "/")


def sum_over_subtrees(tree: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Sum `value_col` over each group and all of its descendants."""
    ancestors = tree.select(
        "mandant", F.explode("lineage").alias("artikelgruppe"), value_col
    )
    return ancestors.groupBy(*GROUP_KEY).agg(F.sum(value_col).alias(output_col))


def with_article_counts(tree: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each group's depth, path, top three levels, and direct and subtree article counts, for validation."""
    direct_counts = articles.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("direct_articles")
    )
    tree_with_counts = materialize(
        tree.join(direct_counts, GROUP_KEY, "left").fillna({"direct_articles": 0})
    )
    subtree_counts = sum_over_subtrees(
        tree_with_counts, "direct_articles", "subtree_articles"
    )
    return tree_with_counts.join(subtree_counts, GROUP_KEY, "left").select(
        *GROUP_KEY,
        "parent_group",
        F.when(F.col("lineage").isNull(), "cycle").otherwise("ok").alias("status"),
        F.array_size("lineage").alias("depth"),
        group_path().alias("group_path"),
        *[F.get("lineage", level - 1).alias(f"ebene{level}") for level in (1, 2, 3)],
        "direct_articles",
        "subtree_articles",
    )
