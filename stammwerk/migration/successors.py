"""Resolve the successor chains of retired articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.text import is_blank
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.graph import follow_chains
from stammwerk.operators.joins import lookup_join, with_existence_flag
from stammwerk.sources.masterdata import (
    ARTICLE_KEY,
    TENANT,
    join_keys_from_article,
    join_keys_to_article,
)


def resolve_successor_chains(articles: DataFrame) -> DataFrame:
    """Map each article that has a successor to the `new_number` at the end of its chain, with the chain's `depth`.

    `status` is 'resolved' if that number exists in `articles`, 'dangling' if it does not, and 'cycle' if the chain
    never terminates. If an article's rows have conflicting successors, the smallest is used.
    """
    edges = (
        articles.filter(all_not_null(ARTICLE_KEY) & ~is_blank("ersatzartikelnummer"))
        .groupBy("mandant", F.col("artikelnummer").alias("src"))
        .agg(F.min("ersatzartikelnummer").alias("dst"))
    )
    chains = with_existence_flag(
        follow_chains(edges, TENANT), articles, join_keys_to_article("dst"), "exists"
    )
    return chains.select(
        "mandant",
        F.col("src").alias("old_number"),
        F.col("dst").alias("new_number"),
        F.col("steps").cast("int").alias("depth"),
        F.when(~F.col("ended"), "cycle")
        .when(F.col("exists"), "resolved")
        .otherwise("dangling")
        .alias("status"),
    )


def with_current_number(
    df: DataFrame, successors: DataFrame, output_column: str
) -> DataFrame:
    """Add the current number to a table keyed by article: the resolved successor, or else the article's own number."""
    resolved = successors.filter(F.col("status") == "resolved").select(
        "mandant", "old_number", "new_number"
    )
    joined = lookup_join(df, resolved, join_keys_from_article("old_number"))
    return joined.withColumn(
        output_column, F.coalesce("new_number", "artikelnummer")
    ).drop("new_number")
