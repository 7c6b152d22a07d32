"""Deduplication of the article table by key. The declared key is not enforced, so most jobs start here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import all_not_null
from stammwerk.operators.ordering import first_per_key, latest_first, smallest_first
from stammwerk.sources.masterdata import ARTICLE_KEY


def current_rows(articles: DataFrame, columns: list[str]) -> DataFrame:
    """Return the most recently modified row per key, projected to `columns`, with the key's `row_count`.

    Ties are broken by `columns` in ascending order, nulls last, so the result is independent of input order.
    """
    order_by = [latest_first("geaendertam"), *map(smallest_first, columns)]
    projected = articles.select(*ARTICLE_KEY, *columns, "geaendertam")
    return first_per_key(projected, ARTICLE_KEY, order_by, row_count=F.count("*"))


def article_names(articles: DataFrame, output_col: str) -> DataFrame:
    """Return one name per article key in `output_col`, taking the minimum if rows conflict."""
    return articles.groupBy(*ARTICLE_KEY).agg(F.min("bezeichnung1").alias(output_col))


def article_keys(articles: DataFrame) -> DataFrame:
    """Return the distinct article keys with a non-null tenant and article number."""
    return articles.filter(all_not_null(ARTICLE_KEY)).select(*ARTICLE_KEY).distinct()


def article_groups(articles: DataFrame) -> DataFrame:
    """Return one `artikelgruppe` per article, taking the minimum if rows conflict."""
    return (
        articles.filter(all_not_null(ARTICLE_KEY))
        .groupBy(*ARTICLE_KEY)
        .agg(F.min("artikelgruppe").alias("artikelgruppe"))
    )
