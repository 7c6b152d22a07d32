"""Flat listings of product groups, bills of materials and suppliers, sorted for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import article_names
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import SkewedLookup, with_child_count
from stammwerk.operators.ordering import sorted_left_join, skew_safe_sort
from stammwerk.sources.masterdata import ARTICLE_KEY, GROUP_KEY, join_keys_to_article


def build_group_listing(
    groups: DataFrame, articles: DataFrame, *, per_tenant: bool = False
) -> DataFrame:
    """Return every group row with the number of article rows matching its code, across all tenants by default."""
    groups_with_counts = with_child_count(
        groups,
        articles,
        GROUP_KEY if per_tenant else ["artikelgruppe"],
        "anzahlartikel",
    )
    listing = groups_with_counts.select(
        "artikelgruppe",
        "bezeichnung",
        "vaterartikelgruppe",
        "gruppenebene",
        "hatuntergruppen",
        "anzahlartikel",
    )
    return skew_safe_sort(listing, F.desc("anzahlartikel"), "artikelgruppe")


def build_bom_listing(bom: DataFrame, articles: DataFrame) -> DataFrame:
    """Return every BOM line with its assembly and component names. Unmatched article numbers get a null name.

    A line appears once per combination of matching article rows, so duplicate articles remain visible.
    """
    names = articles.select(*ARTICLE_KEY, "bezeichnung1").filter(
        all_not_null(ARTICLE_KEY)
    )
    assemblies = names.toDF("mandant", "stueckliste", "vater_bezeichnung")
    component_lookup = SkewedLookup(
        names.toDF(*ARTICLE_KEY, "komponenten_bezeichnung"), ARTICLE_KEY
    )
    bom_lines = bom.select("mandant", "stueckliste", "element", "menge", "sortierung")
    weights = component_lookup.weigh(bom_lines, join_keys_to_article("element")).select(
        "stueckliste", "weight"
    )
    return sorted_left_join(
        component_lookup.join_to(bom_lines, join_keys_to_article("element")),
        assemblies,
        ["mandant", "stueckliste"],
        ["stueckliste", "sortierung"],
        weights=weights.union(assemblies.select("stueckliste", F.lit(1))),
    ).select(
        F.col("stueckliste").alias("vater_artikel"),
        "vater_bezeichnung",
        F.col("element").alias("komponente"),
        "komponenten_bezeichnung",
        "menge",
        "sortierung",
    )


def build_supplier_listing(supplier_links: DataFrame, articles: DataFrame) -> DataFrame:
    """Return every supplier row with the article name, the supplier's part number and description, and the terms."""
    names = article_names(articles, "artikel_bezeichnung")
    return sorted_left_join(
        supplier_links,
        names,
        ARTICLE_KEY,
        ["artikelnummer", "lieferant"],
        nulls_last=True,
    ).select(
        "artikelnummer",
        "artikel_bezeichnung",
        "lieferant",
        F.col("bestellnummer").alias("lieferanten_bestellnr"),
        F.col("bezeichnung1").alias("lief_bezeichnung1"),
        "einzelpreis",
        "rabattsatz",
        "mindestbestellmenge",
        "wiederbeschaffungszeit",
        "einkaufsmengeneinheit",
    )
