"""Migration scope: which articles migrate, and the impact on BOMs and suppliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.bom.graph import bom_edges
from stammwerk.functions.articles import exclusion_rules
from stammwerk.functions.flags import YES, yes_no
from stammwerk.functions.text import is_blank
from stammwerk.migration.decisions import build_overrides
from stammwerk.operators.frames import all_not_null, alias_columns
from stammwerk.operators.graph import hop_distances
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.purchasing.prices import has_valid_price
from stammwerk.sources.masterdata import ARTICLE_KEY, TENANT, join_keys_to_article


def is_migrating() -> Column:
    return F.col("migrieren") == YES


def determine_migration_scope(
    articles: DataFrame, decisions: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return one row per article with its exclusion `reasons`, any `reviewer_decision`, and the outcome `migrieren`.

    An exclusion rule applies if any of the article's rows matches it, and a valid decision overrides all rules.
    `aggregations` are additional per-article aggregates, computed in the same pass.
    """
    reasons = F.concat_ws(
        ",",
        *[
            F.when(F.max(condition), reason)
            for reason, condition in exclusion_rules().items()
        ]
    )
    evaluated = (
        articles.filter(all_not_null(ARTICLE_KEY))
        .groupBy(*ARTICLE_KEY)
        .agg(*alias_columns(aggregations), reasons.alias("reasons"))
    )
    overrides = build_overrides(decisions).select(
        *ARTICLE_KEY, F.col("migrieren").alias("reviewer_decision")
    )
    outcome = F.coalesce("reviewer_decision", yes_no(F.col("reasons") == ""))
    return evaluated.join(overrides, ARTICLE_KEY, "left").withColumn(
        "migrieren", outcome
    )


def with_bom_flag(df: DataFrame, bom: DataFrame) -> DataFrame:
    """Add `has_bom` to a table with one row per article. Unique keys rule out skew, so its partitioning is reused."""
    assemblies = bom.select(
        "mandant", F.col("stueckliste").alias("artikelnummer")
    ).distinct()
    flagged = df.join(
        assemblies.withColumn("has_bom", F.lit(True)), ARTICLE_KEY, "left"
    )
    return flagged.fillna({"has_bom": False})


def build_migration_list(
    articles: DataFrame,
    decisions: DataFrame,
    supplier_links: DataFrame,
    sales_prices: DataFrame,
    bom: DataFrame,
) -> DataFrame:
    """Enrich the migration scope for review with article attributes, supplier counts, and price and BOM flags."""
    attributes = {
        name: F.min(name) for name in ("bezeichnung1", "artikelgruppe", "aktiv")
    }
    supplier_counts = supplier_links.groupBy(*ARTICLE_KEY).agg(
        F.count("*").alias("anzahllieferanten")
    )
    price_flags = (
        sales_prices.filter(has_valid_price())
        .select(*ARTICLE_KEY)
        .distinct()
        .withColumn("has_price", F.lit(True))
    )
    outcome_columns = ["reasons", "reviewer_decision", "migrieren"]
    return (
        with_bom_flag(determine_migration_scope(articles, decisions, **attributes), bom)
        .join(supplier_counts, ARTICLE_KEY, "left")
        .join(price_flags, ARTICLE_KEY, "left")
        .fillna({"anzahllieferanten": 0, "has_price": False})
        .select(
            *ARTICLE_KEY,
            *attributes,
            "anzahllieferanten",
            "has_price",
            "has_bom",
            *outcome_columns
        )
    )


def find_excluded_dependencies(article_scope: DataFrame, bom: DataFrame) -> DataFrame:
    """Find excluded articles at any BOM level of a migrating article, with minimum depth and direct usage count."""
    outcomes = materialize(article_scope.select(*ARTICLE_KEY, "reasons", "migrieren"))
    migrating = outcomes.filter(is_migrating()).select(*ARTICLE_KEY)
    edges = materialize(
        lookup_join(bom_edges(bom), migrating, join_keys_to_article("dst"), "left_anti")
        .drop("weight")
        .distinct()
    )
    direct_edges = materialize(
        lookup_join(edges, migrating, join_keys_to_article("src"), "left_semi")
    )

    start_nodes = direct_edges.select("mandant", F.col("src").alias("node"))
    depths = hop_distances(edges, start_nodes, TENANT).toDF(*ARTICLE_KEY, "min_depth")
    direct_usage_counts = (
        direct_edges.groupBy("mandant", "dst")
        .count()
        .toDF(*ARTICLE_KEY, "direct_users")
    )
    return (
        outcomes.join(depths.filter(F.col("min_depth") > 0), ARTICLE_KEY)
        .join(direct_usage_counts, ARTICLE_KEY, "left")
        .fillna({"direct_users": 0})
        .drop("migrieren")
    )


def classify_suppliers(
    article_scope: DataFrame, supplier_links: DataFrame
) -> DataFrame:
    """Classify each supplier as 'required' (sole source of a migrating article), 'replaceable' or 'drop'."""
    article_suppliers = (
        supplier_links.filter(F.col("mandant").isNotNull() & ~is_blank("lieferant"))
        .select(*ARTICLE_KEY, "lieferant")
        .distinct()
    )
    supplier_counts = (
        article_suppliers.groupBy(*ARTICLE_KEY)
        .agg(F.count("*").alias("sources"))
        .join(article_scope.filter(is_migrating()), ARTICLE_KEY, "left_semi")
    )
    classification = (
        F.when(F.col("sole_source_articles") > 0, "required")
        .when(F.col("migrating_articles") > 0, "replaceable")
        .otherwise("drop")
    )
    return (
        lookup_join(article_suppliers, supplier_counts, ARTICLE_KEY)
        .groupBy("mandant", "lieferant")
        .agg(
            F.count("artikelnummer").alias("article_count"),
            F.count("sources").alias("migrating_articles"),
            F.count_if(F.col("sources") == 1).alias("sole_source_articles"),
        )
        .withColumn("verdict", classification)
    )
