"""Supplier summaries, cheapest offer selection and duplicate supplier detection."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import article_keys
from stammwerk.functions.articles import is_catch_all
from stammwerk.functions.text import is_blank
from stammwerk.operators.ordering import first_per_key, smallest_first
from stammwerk.operators.similarity import find_overlapping_sets
from stammwerk.purchasing.prices import (
    discount_percent,
    has_valid_discount,
    has_valid_price,
)
from stammwerk.sources.masterdata import ARTICLE_KEY


def summarize_suppliers(supplier_links: DataFrame) -> DataFrame:
    """Aggregate per supplier: row and article counts, min/max/mean price, and rows with a minimum order quantity."""
    return supplier_links.groupBy("mandant", "lieferant").agg(
        F.count("*").alias("link_count"),
        F.count_distinct("artikelnummer").alias("article_count"),
        F.min("einzelpreis").alias("min_price"),
        F.max("einzelpreis").alias("max_price"),
        F.try_divide(F.sum("einzelpreis").cast("double"), F.count("einzelpreis")).alias(
            "avg_price"
        ),
        F.count_if(F.col("mindestbestellmenge") > 0).alias("min_order_links"),
    )


def select_cheapest_offers(supplier_links: DataFrame, articles: DataFrame) -> DataFrame:
    """Select each article's cheapest offer after discount, breaking ties by shortest lead time, then by supplier.

    Rows with a blank supplier or an invalid price or discount are excluded. Prices are compared before rounding.
    """
    net_price_factor = (100 - discount_percent()).try_cast("decimal(7,4)") * Decimal(
        "0.01"
    )
    offers = supplier_links.filter(
        has_valid_price() & ~is_blank("lieferant") & has_valid_discount()
    ).select(
        *ARTICLE_KEY,
        "lieferant",
        (F.col("einzelpreis") * net_price_factor).alias("net_price"),
        "wiederbeschaffungszeit"
    )
    sort_keys = ["net_price", smallest_first("wiederbeschaffungszeit"), "lieferant"]
    # Aggregate separately to avoid sending full offer rows through both shuffles of the distinct count.
    supplier_counts = offers.groupBy(*ARTICLE_KEY).agg(
        F.count_distinct("lieferant").alias("supplier_count")
    )
    cheapest_offers = first_per_key(offers, ARTICLE_KEY, sort_keys).join(
        supplier_counts, ARTICLE_KEY
    )
    matched_offers = cheapest_offers.join(article_keys(articles), ARTICLE_KEY)
    return matched_offers.withColumn(
        "net_price", F.col("net_price").cast("decimal(19,4)")
    )


def find_overlapping_suppliers(
    supplier_links: DataFrame,
    min_overlap: int = 3,
    min_overlap_ratio: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Find supplier pairs sharing at least `min_overlap` articles and `min_overlap_ratio` of the smaller article set."""
    is_eligible = ~is_blank("lieferant") & ~is_blank("artikelnummer") & ~is_catch_all()
    supplier_articles = (
        supplier_links.filter(F.col("mandant").isNotNull() & is_eligible)
        .select(
            "mandant",
            F.col("lieferant").alias("name"),
            F.col("artikelnummer").alias("item"),
        )
        .distinct()
    )
    suppliers = F.struct("name", "size"), F.struct(
        F.col("other_name").alias("name"), F.col("other_size").alias("size")
    )
    first = F.least(*suppliers)
    second = F.greatest(*suppliers)
    return find_overlapping_sets(
        supplier_articles, ["mandant"], min_overlap, min_overlap_ratio
    ).select(
        "mandant",
        first["name"].alias("supplier_a"),
        second["name"].alias("supplier_b"),
        first["size"].alias("articles_a"),
        second["size"].alias("articles_b"),
        F.col("shared").alias("shared_articles"),
        (
            F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
        ).alias("similarity"),
    )
