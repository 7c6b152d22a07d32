"""Cluster the free-text articles under catch-all article numbers into themes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import current_rows
from stammwerk.functions.articles import is_catch_all
from stammwerk.functions.text import normalize_text, words
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.operators.ordering import first_per_key
from stammwerk.sources.masterdata import ARTICLE_KEY

# A word is treated as a typo of a similar word that is at least this many times as frequent.
TYPO_RATIO = 4
# Shorter words produce too many false fuzzy matches, so they must match exactly.
MIN_CORRECTABLE_LENGTH = 4
# Minimum number of articles for a word to be assigned a role, or for a theme to count as recurring.
MIN_RECURRING_COUNT = 3


def spelling_corrections(word_counts: DataFrame) -> DataFrame:
    """Map each `word` to its corrected `spelling`: itself, or a much more frequent word that is one typo away.

    Two words are neighbours if deleting at most one letter from each makes them equal. Words are grouped by the
    hashes of these deletion variants, keeping the most frequent word per variant, which avoids pairwise comparison.
    """
    word, length = F.col("word"), F.length("word")

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64(
            F.concat(
                word.substr(F.lit(1), position - 1), word.substr(position + 1, length)
            )
        )

    # Deleting at the position after the last letter leaves the word unchanged.
    first_position = F.when(length >= MIN_CORRECTABLE_LENGTH, 1).otherwise(length + 1)
    variant_hashes = F.transform(
        F.sequence(first_position, length + 1), hash_deletion_variant
    )
    variants = word_counts.withColumn("form", F.explode(variant_hashes))
    most_frequent = variants.groupBy("form").agg(
        F.max(F.struct("count", "word")).alias("neighbour")
    )
    best_matches = (
        lookup_join(variants, most_frequent, ["form"], "inner")
        .groupBy("word", "count")
        .agg(F.max("neighbour").alias("neighbour"))
    )
    is_typo = F.col("neighbour.count") >= F.col("count") * TYPO_RATIO
    return best_matches.select(
        "word",
        F.when(is_typo, F.col("neighbour.word")).otherwise(word).alias("spelling"),
    )


def build_vocabulary(tokens: DataFrame) -> DataFrame:
    """Return each `word` with its corrected `spelling` and the `role` inferred from regular articles.

    Regular names start with the product, followed by its properties. A recurring word that usually comes first is
    therefore a 'product', and one that usually comes later, such as a material, is a 'property'. Others are 'unknown'.
    """
    is_regular = ~F.col("catch_all")
    counts = materialize(
        tokens.groupBy("word").agg(
            F.count("*").alias("count"),
            F.count_if(is_regular).alias("regular"),
            F.count_if(is_regular & (F.col("place") == 0)).alias("leading"),
        )
    )
    corrected = materialize(
        counts.join(spelling_corrections(counts.select("word", "count")), "word")
    )
    n_regular = F.sum("regular")
    n_leading = F.sum("leading")
    role = (
        F.when(n_regular < MIN_RECURRING_COUNT, "unknown")
        .when(n_leading * 2 >= n_regular, "product")
        .otherwise("property")
    )
    roles = corrected.groupBy("spelling").agg(
        role.alias("role"), n_regular.alias("regular_articles")
    )
    return lookup_join(
        corrected.select("word", "spelling"), roles, ["spelling"], "inner"
    )


def catch_all_themes(articles: DataFrame) -> DataFrame:
    """Return each catch-all article with its `theme`, the `theme_size` across all tenants, and the `kind` of theme.

    The theme is the first product word in the name, falling back to the first non-property word, with typos
    corrected. The number of themes does not need to be set in advance. Kinds are:

    - 'known_product': `regular_articles` also contain the word, so the item probably belongs with them.
    - 'new_product': the theme recurs under mostly distinct names, as is typical of real items with sizes and models.
    - 'filler': repeated boilerplate text, or a word that does not recur.
    - 'unnamed': the name has no informative word; the theme is null.
    """
    tokenized = materialize(
        current_rows(
            articles.filter(all_not_null(ARTICLE_KEY)), ["bezeichnung1"]
        ).select(
            *ARTICLE_KEY,
            "bezeichnung1",
            is_catch_all().alias("catch_all"),
            F.array_distinct(words("bezeichnung1")).alias("words"),
        )
    )
    tokens = tokenized.select(
        *ARTICLE_KEY, "catch_all", F.posexplode("words").alias("place", "word")
    )
    theme_words = build_vocabulary(tokens).filter(F.col("role") != "property")
    candidates = lookup_join(tokens.filter("catch_all"), theme_words, ["word"], "inner")
    assignments = first_per_key(
        candidates, ARTICLE_KEY, [F.col("role") != "product", "place"]
    ).select(*ARTICLE_KEY, F.col("spelling").alias("theme"), "role", "regular_articles")
    clustered = materialize(
        tokenized.filter("catch_all").join(assignments, ARTICLE_KEY, "left")
    )

    theme_sizes = clustered.groupBy("theme").agg(
        F.count("*").alias("theme_size"),
        F.count_distinct(normalize_text("bezeichnung1")).alias("names"),
    )
    has_varied_names = (F.col("names") >= MIN_RECURRING_COUNT) & (
        F.col("names") * 4 >= F.col("theme_size") * 3
    )
    kind = (
        F.when(F.col("theme").isNull(), "unnamed")
        .when(F.col("role") == "product", "known_product")
        .when(has_varied_names, "new_product")
        .otherwise("filler")
    )
    return lookup_join(clustered, theme_sizes, ["theme"], nulls_match=True).select(
        *ARTICLE_KEY,
        *["bezeichnung1", "theme", "theme_size"],
        kind.alias("kind"),
        F.coalesce("regular_articles", F.lit(0)).alias("regular_articles"),
    )
