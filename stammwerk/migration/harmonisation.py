"""Find cross-tenant conflicts and inconsistent manual entries to harmonise before consolidating into one system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.articles import normalize_unit
from stammwerk.functions.text import empty_to_null, normalize_text, is_blank
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize

# Attributes that should match across tenants, keyed by output count column.
SHARED_ATTRIBUTES = {
    "name_count": "bezeichnung1",
    "group_count": "artikelgruppe",
    "unit_count": "basismengeneinheit",
}
# An article's unit-of-measure columns, keyed by output count column.
ARTICLE_UNITS = {
    "base_uses": "basismengeneinheit",
    "sales_uses": "verkaufsmengeneinheit",
    "stock_uses": "lagermengeneinheit",
}


def tenant_conflicts(articles: DataFrame) -> DataFrame:
    """Find article numbers shared across tenants and flag conflicting attributes, ignoring case and padding."""
    distinct_counts = [
        F.count_distinct(empty_to_null(normalize_text(column))).alias(name)
        for name, column in SHARED_ATTRIBUTES.items()
    ]
    return (
        articles.filter(F.col("mandant").isNotNull() & ~is_blank("artikelnummer"))
        .groupBy("artikelnummer")
        .agg(F.count_distinct("mandant").alias("tenant_count"), *distinct_counts)
        .filter(F.col("tenant_count") > 1)
        .withColumn("has_conflict", F.greatest(*SHARED_ATTRIBUTES) > 1)
    )


def summarize_unit_spellings(
    articles: DataFrame, supplier_links: DataFrame
) -> DataFrame:
    """Count the uses of each unit spelling and propose the most frequent spelling of each unit as its standard."""
    article_units = [
        F.col(column).alias(role) for role, column in ARTICLE_UNITS.items()
    ]
    usages = articles.unpivot([], article_units, "role", "spelling").union(
        supplier_links.select(F.lit("purchase_uses"), "einkaufsmengeneinheit")
    )
    roles = [*ARTICLE_UNITS, "purchase_uses"]
    counts = [
        F.count("*").alias("uses"),
        *[F.count_if(F.col("role") == role).alias(role) for role in roles],
    ]
    spellings = (
        materialize(usages.groupBy("spelling").agg(*counts))
        .filter(~is_blank("spelling"))
        .withColumn("unit_key", normalize_unit("spelling"))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("uses"), "spelling"))
    standards = spellings.groupBy("unit_key").agg(
        most_frequent.alias("standard_spelling")
    )
    return lookup_join(spellings, standards, ["unit_key"]).select(
        "spelling", "unit_key", "standard_spelling", *roles
    )
