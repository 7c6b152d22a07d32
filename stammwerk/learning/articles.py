"""Predict an article's group, spare-part flag, purchase price and migration decision from its other columns."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.articles import is_catch_all, is_unnamed, normalize_unit
from stammwerk.functions.flags import flag_label, is_set
from stammwerk.functions.text import (
    normalize_text,
    is_blank,
    transliterate_umlauts,
    strip,
    words,
)
from stammwerk.learning.models import (
    Prediction,
    predict_label,
    predict_amount,
    predict_probability,
    with_split,
)
from stammwerk.migration.decisions import build_overrides
from stammwerk.migration.scope import is_migrating
from stammwerk.operators.frames import all_not_null, alias_columns, repartition_evenly
from stammwerk.operators.joins import with_existence_flag
from stammwerk.operators.ordering import lower_median
from stammwerk.purchasing.prices import has_valid_price
from stammwerk.sources.masterdata import ARTICLE_KEY, FLAG_COLUMNS, GROUP_KEY

CATEGORY_COLUMNS = (
    "artikelgruppe",
    "artikelart",
    "stuecklistentyp",
    "hersteller",
    "warennummer",
    "ursprungsland",
)
OPTIONAL_CODE_COLUMNS = ("ersatzartikelnummer", "hartikelnummer", "zeichnungsnummer")


def article_features() -> dict[str, Column]:
    """Return categorical feature expressions for an article, keyed by source column."""
    return {
        **{name: flag_label(name) for name in (*FLAG_COLUMNS, "gesperrt")},
        **{
            name: normalize_text(F.col(name).cast("string"))
            for name in CATEGORY_COLUMNS
        },
        **{name: is_blank(name) for name in OPTIONAL_CODE_COLUMNS},
        "bezeichnung1": is_unnamed(),
        "basismengeneinheit": normalize_unit("basismengeneinheit"),
        "gewicht": F.floor(F.log2("gewicht")),
        "geaendertam": F.year("geaendertam"),
    }


def build_article_examples(
    articles: DataFrame, exclude: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per article with its `terms` and the given aggregates over its rows.

    Terms are the categorical features, the article number format, the words in the name, and the character 5-grams
    of the matchcode, which identify the product even if the name is misspelled or missing. Columns in `exclude` are
    left out of the categorical features.
    """
    usable_columns = set(articles.columns) - set(exclude)
    features = {
        name: expr
        for name, expr in article_features().items()
        if name in usable_columns
    }
    deduplicated = (
        articles.filter(all_not_null(ARTICLE_KEY))
        .groupBy(*ARTICLE_KEY)
        .agg(
            *[F.min(name).alias(name) for name in (*features, "matchcode")],
            *alias_columns(aggregates)
        )
    )
    features |= {
        "shape": F.translate(strip("artikelnummer"), string.digits, "#" * 10),
        "catch_all": is_catch_all(),
    }
    feature_terms = F.array(
        *[
            F.concat_ws("=", F.lit(name), expr.cast("string"))
            for name, expr in features.items()
        ]
    )
    ngrams = F.regexp_extract_all(
        transliterate_umlauts(F.lower("matchcode")), F.lit(r"(?=(\p{L}{5}))."), 1
    )
    text_terms = F.array_distinct(
        F.flatten(F.array_compact(F.array(words("bezeichnung1"), ngrams)))
    )
    terms = F.concat(feature_terms, text_terms).alias("terms")
    return repartition_evenly(deduplicated, ARTICLE_KEY).select(
        *ARTICLE_KEY, *aggregates, terms
    )


def predict_groups(articles: DataFrame, groups: DataFrame) -> Prediction:
    """Return a `predicted_group` for every article, training on those whose group exists in their tenant."""
    flagged = with_existence_flag(articles, groups, GROUP_KEY, "is_group")
    label = F.min(F.when(F.col("is_group"), F.col("artikelgruppe")))
    examples = build_article_examples(flagged, ["artikelgruppe"], label=label)
    return predict_label(
        with_split(examples, "artikelnummer"), ARTICLE_KEY, "predicted_group"
    )


def score_spare_parts(articles: DataFrame) -> Prediction:
    """Score how likely each article is a spare part. The wear-part flag is excluded to avoid target leakage."""
    label = F.max(F.when(F.col("istersatzteil").isNotNull(), is_set("istersatzteil")))
    examples = build_article_examples(
        articles, ["istersatzteil", "istverschleissteil"], label=label
    )
    return predict_probability(with_split(examples, "artikelnummer"), ARTICLE_KEY)


def estimate_purchase_prices(
    articles: DataFrame, supplier_links: DataFrame
) -> Prediction:
    """Return a `predicted_price` for every article, training on the median purchase price of those that have one."""
    labels = lower_median(
        supplier_links.filter(has_valid_price()), ARTICLE_KEY, "einzelpreis", "label"
    )
    examples = build_article_examples(articles).join(labels, ARTICLE_KEY, "left")
    return predict_amount(
        with_split(examples, "artikelnummer"), ARTICLE_KEY, "predicted_price"
    )


def score_migration_verdicts(articles: DataFrame, decisions: DataFrame) -> Prediction:
    """Score how likely each article is to be approved for migration ('Ja'), training on existing decisions."""
    labels = build_overrides(decisions).select(
        *ARTICLE_KEY, is_migrating().alias("label")
    )
    examples = build_article_examples(articles).join(labels, ARTICLE_KEY, "left")
    return predict_probability(with_split(examples, "artikelnummer"), ARTICLE_KEY)
