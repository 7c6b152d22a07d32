"""Find candidate duplicate articles for manual review."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.text import normalize_text, char_ngrams, collapse_whitespace
from stammwerk.operators.frames import all_not_null, repartition_evenly
from stammwerk.operators.graph import connected_components
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.similarity import find_similar_sets
from stammwerk.sources.masterdata import ARTICLE_KEY, TENANT

CODE_COLUMNS = ["matchcode", "hartikelnummer"]
MATCH_KEY = ["mandant", "match_field", "match_value"]
NGRAM_LENGTH = 3


def article_codes(articles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each article's distinct matchcodes and manufacturer part numbers, trimmed and lowercased."""
    return (
        articles.filter(all_not_null(ARTICLE_KEY))
        .unpivot(
            [*ARTICLE_KEY, *extra_columns], CODE_COLUMNS, "match_field", "match_value"
        )
        .withColumn("match_value", normalize_text("match_value"))
        .filter(F.col("match_value") != "")
        .distinct()
    )


def find_duplicate_groups(members: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return rows whose `group_keys` are shared by multiple articles, adding `group_size` and `first_member`."""
    groups = members.groupBy(*group_keys).agg(
        F.count("*").alias("group_size"), F.min("artikelnummer").alias("first_member")
    )
    return lookup_join(
        members, groups.filter(F.col("group_size") > 1), group_keys, "inner"
    )


def cluster_linked_articles(grouped: DataFrame) -> DataFrame:
    """Merge groups that share an article into clusters, using the smallest article number as the cluster ID.

    Each member is linked only to its group's first member, so a group of n articles needs n - 1 edges, not n^2.
    """
    edges = grouped.select(
        "mandant",
        F.col("artikelnummer").alias("src"),
        F.col("first_member").alias("dst"),
    )
    clusters = connected_components(edges.filter(F.col("src") != F.col("dst")), TENANT)
    return clusters.select("mandant", "node", "component", "size").toDF(
        *ARTICLE_KEY, "cluster_id", "cluster_size"
    )


def find_shared_codes(articles: DataFrame) -> DataFrame:
    """Return the members of each group of distinct articles that share a matchcode or manufacturer part number."""
    return find_duplicate_groups(article_codes(articles), MATCH_KEY).select(
        *MATCH_KEY, "artikelnummer", "group_size"
    )


def cluster_by_shared_codes(articles: DataFrame) -> DataFrame:
    """Cluster articles that are directly or transitively linked by shared codes."""
    return cluster_linked_articles(
        find_duplicate_groups(article_codes(articles), MATCH_KEY)
    )


def find_similar_names(
    articles: DataFrame, threshold: Decimal = Decimal("0.8")
) -> DataFrame:
    """Find pairs of distinct names within a tenant that have similar sets of character trigrams.

    Names are lowercased and their whitespace is collapsed before comparison. Each distinct name is processed once,
    regardless of how many articles use it.
    """
    names = (
        articles.select(
            "mandant", collapse_whitespace(F.lower("bezeichnung1")).alias("name")
        )
        .filter(F.col("mandant").isNotNull() & (F.length("name") >= NGRAM_LENGTH))
        .distinct()
    )
    ngram_sets = repartition_evenly(names, names.columns).withColumn(
        "tokens", char_ngrams("name", NGRAM_LENGTH)
    )
    return find_similar_sets(ngram_sets, TENANT, threshold)
