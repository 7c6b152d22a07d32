"""Merge confirmed duplicate articles and remap all references to the surviving records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import current_rows
from stammwerk.duplicates.candidates import (
    MATCH_KEY,
    CODE_COLUMNS,
    article_codes,
    cluster_linked_articles,
    find_duplicate_groups,
)
from stammwerk.functions.articles import is_catch_all, is_inactive, normalize_unit
from stammwerk.functions.flags import is_set
from stammwerk.functions.text import is_blank, transliterate_umlauts
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import lookup_join, semi_join, with_child_count
from stammwerk.operators.lineage import materialize
from stammwerk.sinks.publication import Release, publish
from stammwerk.sources.masterdata import (
    ARTICLE_KEY,
    join_keys_from_article,
    join_keys_to_article,
)

MERGES = "merges"

MATCH_ATTRIBUTE_COLUMNS = ["bezeichnung1", "artikelart", "basismengeneinheit"]
STATUS_COLUMNS = ["aktiv", "isteinmalartikel", "ersatzartikelnummer"]

# Values entered when no code exists (trimmed and lowercased). Codes under three characters are equally unreliable.
PLACEHOLDER_CODES = (
    "div",
    "div.",
    "diverse",
    "diverses",
    "sonder",
    "k.a.",
    "n/a",
    "ohne",
    "unbekannt",
    "null",
    "test",
)
MIN_CODE_LENGTH = 3


def normalize_name(column: str) -> Column:
    """Normalize case and umlauts, and remove whitespace and punctuation except within numbers such as 1.5 or 1/2."""
    normalized = F.regexp_replace(
        transliterate_umlauts(F.lower(column)),
        r"(?<=\p{N})[^\p{L}\p{N}.,/]+(?=\p{N})",
        " ",
    )
    return F.regexp_replace(
        normalized, r"(?<!\p{N})[^\p{L}\p{N}]|[^\p{L}\p{N}](?!\p{N})", ""
    )


def find_duplicate_sets(articles: DataFrame) -> DataFrame:
    """Return articles that have a confirmed duplicate, with their set's `survivor` and their `rank` in the set.

    A shared code alone is weak evidence. Two articles match if their latest rows share a valid matchcode or
    manufacturer part number and have the same name, type and base unit. Units must match because quantities and
    prices are remapped without conversion. Survivorship favors regular, active articles without a successor.
    """
    match_attributes = {
        "name": normalize_name("bezeichnung1"),
        "kind": F.coalesce("artikelart", F.lit(0)),
        "unit": F.coalesce(normalize_unit("basismengeneinheit"), F.lit("")),
    }
    rank_penalties = [
        is_catch_all(),
        is_inactive(),
        is_set("isteinmalartikel"),
        ~is_blank("ersatzartikelnummer"),
    ]
    current = materialize(
        current_rows(
            articles.filter(all_not_null(ARTICLE_KEY)),
            [*CODE_COLUMNS, *MATCH_ATTRIBUTE_COLUMNS, *STATUS_COLUMNS],
        )
        .withColumns(match_attributes)
        .select(
            *ARTICLE_KEY,
            *CODE_COLUMNS,
            *match_attributes,
            F.struct(*rank_penalties, "artikelnummer").alias("rank")
        )
    )

    code = F.col("match_value")
    is_matchable = (
        (F.length(code) >= MIN_CODE_LENGTH)
        & ~code.isin(*PLACEHOLDER_CODES)
        & (F.col("name") != "")
    )
    clusters = cluster_linked_articles(
        find_duplicate_groups(
            article_codes(current, *match_attributes).filter(is_matchable),
            [*MATCH_KEY, *match_attributes],
        )
    )
    members = clusters.join(current.select(*ARTICLE_KEY, "rank"), ARTICLE_KEY)
    survivors = members.groupBy("mandant", "cluster_id").agg(
        F.min_by("artikelnummer", "rank").alias("survivor")
    )
    members_with_survivor = lookup_join(
        members, survivors, ["mandant", "cluster_id"], "inner"
    )
    return materialize(members_with_survivor.select(*ARTICLE_KEY, "survivor", "rank"))


def remap_to_survivors(
    df: DataFrame, column: str, survivor_mapping: DataFrame
) -> DataFrame:
    """Replace each merged article number in `column` with its survivor, without adding or dropping rows."""
    joined = lookup_join(
        df,
        survivor_mapping.select(*ARTICLE_KEY, "survivor"),
        join_keys_to_article(column),
    )
    return joined.withColumn(column, F.coalesce("survivor", column)).drop("survivor")


def remap_bom(bom: DataFrame, duplicate_sets: DataFrame) -> DataFrame:
    """Remap BOM lines to the surviving article numbers and set `conflict` on lines that must be excluded.

    If several duplicates have a BOM, combining them would double-count material, so only the best-ranked article's
    BOM is kept ('second_bom'). A line between two duplicates would make the survivor contain itself ('self_reference').
    """
    bom_owners = (
        semi_join(duplicate_sets, bom, join_keys_from_article("stueckliste"))
        .groupBy("mandant", "survivor")
        .agg(F.min_by("artikelnummer", "rank").alias("bom_owner"))
    )
    assemblies = materialize(
        lookup_join(duplicate_sets, bom_owners, ["mandant", "survivor"], "inner").drop(
            "rank"
        )
    )
    lines = lookup_join(
        bom, assemblies, join_keys_to_article("stueckliste")
    ).withColumns(
        {
            "old_stueckliste": F.col("stueckliste"),
            "old_element": F.col("element"),
            "stueckliste": F.coalesce("survivor", "stueckliste"),
        }
    )
    is_new_self_reference = (F.col("stueckliste") == F.col("element")) & (
        F.col("old_stueckliste") != F.col("old_element")
    )
    is_second_bom = F.col("bom_owner") != F.col("old_stueckliste")
    return (
        remap_to_survivors(lines.drop("survivor"), "element", duplicate_sets)
        .withColumn(
            "conflict",
            F.when(is_second_bom, "second_bom").when(
                is_new_self_reference, "self_reference"
            ),
        )
        .drop("bom_owner")
    )


def surviving_articles(articles: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Drop merged articles and remap successors. A successor merged into the article itself is set to null."""
    successor = F.col("ersatzartikelnummer")
    retained = lookup_join(
        articles, survivor_mapping, ARTICLE_KEY, "left_anti"
    ).withColumn("old_successor", successor)
    is_new_self_reference = (successor == F.col("artikelnummer")) & (
        successor != F.col("old_successor")
    )
    return (
        remap_to_survivors(retained, "ersatzartikelnummer", survivor_mapping)
        .withColumn(
            "ersatzartikelnummer",
            F.when(is_new_self_reference, None).otherwise(successor),
        )
        .drop("old_successor")
    )


def merge_duplicates(
    articles: DataFrame, tables: Mapping[str, DataFrame], target: str | None
) -> Release:
    """Publish the article, supplier, price and BOM tables with duplicate articles merged. The input is not modified.

    `merges` lists each removed article number with its survivor and counts of the rows that referenced it.
    `bom_conflicts` holds the BOM lines that could not be remapped.
    """
    supplier_links = tables["artikellieferant"]
    prices = tables["vkpreise"]
    bom = tables["artikelstueckliste"]
    duplicate_sets = find_duplicate_sets(articles)
    survivor_mapping = duplicate_sets.filter(
        F.col("artikelnummer") != F.col("survivor")
    ).drop("rank")

    merges = with_child_count(
        survivor_mapping, supplier_links, ARTICLE_KEY, "supplier_rows"
    )
    merges = with_child_count(merges, prices, ARTICLE_KEY, "price_rows")
    merges = with_child_count(
        merges, bom, join_keys_from_article("stueckliste"), "bom_lines"
    )
    merges = with_child_count(
        merges, bom, join_keys_from_article("element"), "bom_uses"
    )

    lines = materialize(remap_bom(bom, duplicate_sets))
    outputs = {
        MERGES: merges,
        "artikel": surviving_articles(articles, survivor_mapping),
        "artikellieferant": remap_to_survivors(
            supplier_links, "artikelnummer", survivor_mapping
        ),
        "vkpreise": remap_to_survivors(prices, "artikelnummer", survivor_mapping),
        "artikelstueckliste": lines.filter(F.col("conflict").isNull()).select(
            *bom.columns
        ),
        "bom_conflicts": lines.filter(F.col("conflict").isNotNull()),
    }
    return publish(outputs, target)
