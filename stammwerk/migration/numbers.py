"""Article number ranges, the crosswalk from old numbers to new IDs, and the alias lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.text import empty_to_null, strip
from stammwerk.migration.scope import is_migrating, determine_migration_scope
from stammwerk.migration.successors import resolve_successor_chains, with_current_number
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import lookup_join, semi_join
from stammwerk.operators.lineage import materialize
from stammwerk.operators.ordering import with_running_total
from stammwerk.session import run_steps_concurrently
from stammwerk.sources.masterdata import ARTICLE_KEY, TENANT, join_keys_to_article

# Maps each alias type to its column in the articles table.
ALIAS_COLUMNS = {
    "article": "artikelnummer",
    "manufacturer": "hartikelnummer",
    "drawing": "zeichnungsnummer",
}


def number_ranges(articles: DataFrame) -> DataFrame:
    """Derive the article number ranges in use.

    The counter is a number's first sequence of digits, and the prefix is the text before it. Counters remain strings
    to preserve leading zeros and avoid overflow.
    """
    numbers = (
        articles.select(
            "mandant", empty_to_null(strip("artikelnummer")).alias("number")
        )
        .filter(all_not_null(["mandant", "number"]))
        .distinct()
        .select(
            "mandant",
            F.regexp_extract("number", "^([^0-9]*+)[0-9]", 1).alias("prefix"),
            F.regexp_substr("number", F.lit("[0-9]+")).alias("counter"),
        )
        .withColumn("width", F.coalesce(F.length("counter"), F.lit(0)))
    )
    return numbers.groupBy("mandant", "prefix", "width").agg(
        F.concat("prefix", F.repeat(F.lit("#"), "width")).alias("number_format"),
        F.count("*").alias("article_count"),
        F.count_distinct("counter").alias("counters_used"),
        F.min("counter").alias("first_used"),
        F.max("counter").alias("last_used"),
    )


def resolve_migration_targets(articles: DataFrame, decisions: DataFrame) -> DataFrame:
    """Map each `old_number` to itself if it migrates, otherwise to its final successor if that migrates, else null."""
    article_scope, successors = run_steps_concurrently(
        articles.sparkSession,
        lambda: materialize(
            determine_migration_scope(articles, decisions).select(
                *ARTICLE_KEY, is_migrating().alias("migrates")
            )
        ),
        lambda: resolve_successor_chains(articles),
    )
    resolved = lookup_join(
        with_current_number(article_scope, successors, "current_number"),
        article_scope.withColumnRenamed("migrates", "current_migrates"),
        join_keys_to_article("current_number"),
    )
    migrates = F.col("migrates")
    successor_migrates = F.col("current_migrates")
    return materialize(
        resolved.select(
            "mandant",
            F.col("artikelnummer").alias("old_number"),
            F.when(migrates, "self")
            .when(successor_migrates, "successor")
            .otherwise("none")
            .alias("route"),
            F.when(migrates, F.col("artikelnummer"))
            .when(successor_migrates, F.col("current_number"))
            .alias("target_number"),
        )
    )


def number_bridge(routes: DataFrame) -> DataFrame:
    """Add the target's `new_id` to each route. IDs are sequential from 1 per tenant, ordered by `target_number`."""
    targets = routes.filter(F.col("route") == "self").select("mandant", "target_number")
    target_ids = with_running_total(
        targets, TENANT, "target_number", F.lit(1), "new_id"
    )
    return lookup_join(routes, target_ids, ["mandant", "target_number"])


def build_alias_lookup(
    articles: DataFrame, supplier_links: DataFrame, successors: DataFrame
) -> DataFrame:
    """Map every alias of an article, normalized to uppercase alphanumerics, to its current number.

    `hits` is the count of distinct current numbers per search key. A value above 1 means the key is ambiguous.
    """
    article_aliases = articles.filter(all_not_null(ARTICLE_KEY)).unpivot(
        ARTICLE_KEY,
        [
            F.col(column).alias(alias_type)
            for alias_type, column in ALIAS_COLUMNS.items()
        ],
        "kind",
        "alias",
    )
    supplier_aliases = semi_join(supplier_links, articles, ARTICLE_KEY).select(
        *ARTICLE_KEY,
        F.lit("supplier").alias("kind"),
        F.col("bestellnummer").alias("alias")
    )
    search_key = F.upper(F.regexp_replace("alias", "[^A-Za-z0-9]+", ""))
    aliases = (
        article_aliases.unionByName(supplier_aliases)
        .select("mandant", search_key.alias("search_key"), "kind", "artikelnummer")
        .filter(F.col("search_key") != "")
        .distinct()
    )
    entries = materialize(with_current_number(aliases, successors, "current_number"))
    hit_counts = entries.groupBy("mandant", "search_key").agg(
        F.count_distinct("current_number").alias("hits")
    )
    return lookup_join(entries, hit_counts, ["mandant", "search_key"], "inner")
