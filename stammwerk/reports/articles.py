"""The article list report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.flags import flag_label, yes_no
from stammwerk.operators.frames import existing_columns, require_columns
from stammwerk.operators.joins import lookup_join
from stammwerk.sources.masterdata import (
    ARTICLE_COLUMNS,
    ARTICLE_KEY,
    FLAG_COLUMNS,
    GROUP_KEY,
    MASTER_COLUMNS,
)

REQUIRED_COLUMNS = ["mandant", "artikelnummer", "artikelgruppe", "bezeichnung1"]


def with_group_name(articles: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the product group name as `warengruppe`. If a group has multiple names, use the one that sorts first."""
    group_names = groups.groupBy(*GROUP_KEY).agg(
        F.min("bezeichnung").alias("warengruppe")
    )
    return lookup_join(articles, group_names, GROUP_KEY, nulls_match=True)


def enrich_articles(
    articles: DataFrame, groups: DataFrame, supplier_links: DataFrame, bom: DataFrame
) -> DataFrame:
    """Return every article row with its available master columns, group name, supplier row count and a BOM flag.

    The other tables are aggregated to one row per key first, which preserves the row count. Joins are null-safe.
    Supplier rows and BOM lines are counted in one aggregation, so the wide article rows are joined only once.
    """
    require_columns(articles, REQUIRED_COLUMNS, "article")
    references = supplier_links.select(
        *ARTICLE_KEY, F.lit(False).alias("is_bom_line")
    ).unionByName(
        bom.select(
            "mandant",
            F.col("stueckliste").alias("artikelnummer"),
            F.lit(True).alias("is_bom_line"),
        )
    )
    reference_stats = references.groupBy(*ARTICLE_KEY).agg(
        F.count_if(~F.col("is_bom_line")).alias("anzahllieferanten"),
        F.max("is_bom_line").alias("hatstueckliste"),
    )
    master_df = articles.select(*existing_columns(articles, MASTER_COLUMNS))
    enriched = lookup_join(
        with_group_name(master_df, groups),
        reference_stats,
        ARTICLE_KEY,
        nulls_match=True,
    )
    return enriched.fillna({"anzahllieferanten": 0, "hatstueckliste": False})


def format_article_list(enriched: DataFrame, *, keep_tenant: bool = False) -> DataFrame:
    """Format enriched articles for display, with flags as 'Ja' and 'Nein'."""
    columns = existing_columns(
        enriched, MASTER_COLUMNS if keep_tenant else ARTICLE_COLUMNS
    )
    return enriched.select(
        *[
            flag_label(name).alias(name) if name in FLAG_COLUMNS else name
            for name in columns
        ],
        "warengruppe",
        "anzahllieferanten",
        yes_no(F.col("hatstueckliste")).alias("hatstueckliste"),
    )
