"""Data quality checks and sampling for the article table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import article_groups
from stammwerk.functions.articles import (
    is_catch_all,
    is_inactive,
    is_traded,
    is_unnamed,
)
from stammwerk.functions.flags import is_set
from stammwerk.functions.text import is_blank, strip
from stammwerk.operators.frames import union_by_name, sum_or_zero
from stammwerk.operators.joins import lookup_join, with_existence_flag
from stammwerk.operators.ordering import top_n_per_group
from stammwerk.reports.articles import with_group_name
from stammwerk.sources.masterdata import ARTICLE_KEY, GROUP_KEY


def find_article_issues(articles: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per article key and issue, with the number of affected rows."""
    has_number = ~is_blank("artikelnummer")
    issue_conditions = {
        "missing_key": F.col("mandant").isNull() | ~has_number,
        "padded_number": has_number
        & (F.col("artikelnummer") != strip("artikelnummer")),
        "catch_all": is_catch_all(),
        "unnamed": is_unnamed(),
        "no_group": F.col("warengruppe").isNull(),
        "inactive": is_inactive(),
        "not_traded": ~is_traded(),
    }
    counts = (
        with_group_name(articles, groups)
        .groupBy(*ARTICLE_KEY)
        .agg(
            *[
                F.count_if(condition).alias(issue)
                for issue, condition in issue_conditions.items()
            ],
            F.when(F.count("*") > 1, F.count("*")).alias("repeated_key"),
        )
    )
    return counts.unpivot(ARTICLE_KEY, None, "issue", "row_count").filter(
        F.col("row_count") > 0
    )


def count_defects_by_group(articles: DataFrame, supplier_links: DataFrame) -> DataFrame:
    """Count defects per product group, per tenant and in total. `grain` distinguishes subtotals from null keys."""
    metrics = {
        "article_rows": F.lit(True),
        "inactive": is_inactive(),
        "unnamed": is_unnamed(),
        "catch_all": is_catch_all(),
        "bought_without_supplier": is_set("istbestellartikel") & ~F.col("supplied"),
    }
    group_counts = (
        with_existence_flag(
            articles, supplier_links, ARTICLE_KEY, "supplied", nulls_match=True
        )
        .groupBy(*GROUP_KEY)
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in metrics.items()]
        )
    )

    def compute_subtotal(grain: str, keys: list[str]) -> DataFrame:
        """Sum the group counts by `keys`. ROLLUP is avoided because it returns no total row for an empty table."""
        sums = group_counts.groupBy(*keys).agg(
            *[sum_or_zero(name).alias(name) for name in metrics]
        )
        key_columns = [
            name if name in keys else F.lit(None).alias(name) for name in GROUP_KEY
        ]
        return sums.select(F.lit(grain).alias("grain"), *key_columns, *metrics)

    groups = group_counts.select(F.lit("group").alias("grain"), "*")
    return union_by_name(
        [groups, compute_subtotal("tenant", ["mandant"]), compute_subtotal("total", [])]
    )


def sample_articles_by_group(
    articles: DataFrame, samples_per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample articles stratified by tenant and product group, with weights that sum to the population size.

    Sampling is uniform per stratum and uses a seeded hash of the key, so row order and duplicates do not affect it.
    """
    population = article_groups(articles)
    key_hash = F.xxhash64(F.lit(seed).cast("long"), *ARTICLE_KEY)
    sample = top_n_per_group(
        population, GROUP_KEY, [key_hash, "artikelnummer"], samples_per_group, "draw"
    ).drop("draw")
    stratum_sizes = population.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(samples_per_group))
    return lookup_join(
        sample, stratum_sizes, GROUP_KEY, "inner", nulls_match=True
    ).withColumn("weight", weight)
