"""Deduplication jobs that run on a delivery directory or a published extract."""

from pyspark.sql import DataFrame, SparkSession

from stammwerk.duplicates import candidates, merge
from stammwerk.sources.masterdata import ARTICLE_REFERENCES, MasterData


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct articles that share a matchcode or manufacturer part number."""
    return candidates.find_shared_codes(MasterData.open(spark, data_dir).articles)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate candidates linked by either code, so that each cluster is reviewed only once."""
    return candidates.cluster_by_shared_codes(MasterData.open(spark, data_dir).articles)


def similar_article_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar article names to detect duplicates that share no code."""
    return candidates.find_similar_names(MasterData.open(spark, data_dir).articles)


def duplicate_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge confirmed duplicates, publish the remapped tables, and return the duplicate-to-survivor mapping."""
    data = MasterData.open(spark, data_dir)
    return merge.merge_duplicates(
        data.articles, data.tables(ARTICLE_REFERENCES), target
    ).read(merge.MERGES)
