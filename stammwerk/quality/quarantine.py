"""Quarantine supplier, price and BOM rows that have no matching article."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import article_keys
from stammwerk.functions.text import normalize_text
from stammwerk.operators.frames import all_not_null, union_by_name
from stammwerk.operators.joins import lookup_join
from stammwerk.sinks.publication import DraftRelease, Release
from stammwerk.sources.masterdata import ARTICLE_REFERENCES, join_keys_to_article

ORPHANS = "orphans"


def find_orphan_references(
    articles: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each referenced article number that matches no article, with its `row_count` and a `reason`.

    'null_key': the tenant or number is null. 'miskeyed': ignoring case and padding, it matches exactly one
    article number, returned as `suggested_number`. 'unknown': anything else.
    """
    references = union_by_name(
        tables[table_name].select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "mandant",
            F.col(column).alias("ref_number"),
        )
        for table_name, columns in ARTICLE_REFERENCES.items()
        for column in columns
    )
    valid_keys = article_keys(articles)
    ref_counts = references.groupBy(*references.columns).agg(
        F.count("*").alias("row_count")
    )
    orphans = lookup_join(
        ref_counts, valid_keys, join_keys_to_article("ref_number"), "left_anti"
    ).withColumn("folded", normalize_text("ref_number"))

    unambiguous_keys = (
        valid_keys.groupBy("mandant", normalize_text("artikelnummer").alias("folded"))
        .agg(
            F.min("artikelnummer").alias("suggested_number"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("spellings") == 1)
    )
    reason = (
        F.when(~all_not_null(["mandant", "ref_number"]), "null_key")
        .when(F.col("suggested_number").isNotNull(), "miskeyed")
        .otherwise("unknown")
    )
    with_suggestions = lookup_join(orphans, unambiguous_keys, ["mandant", "folded"])
    return with_suggestions.select(
        *references.columns, reason.alias("reason"), "suggested_number", "row_count"
    )


def split_by_orphans(
    table_name: str, df: DataFrame, orphans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table into unchanged valid rows and orphan rows. Each orphan appears once, with a `quarantine_reason`."""
    flagged_df, reason_columns = df, []
    for column in ARTICLE_REFERENCES[table_name]:
        reason_columns.append(f"_{column}_finding")
        column_orphans = orphans.filter(
            (F.col("table_name") == table_name) & (F.col("column_name") == column)
        ).select(
            "mandant",
            F.col("ref_number").alias(column),
            F.concat(F.lit(f"{column}: "), "reason").alias(reason_columns[-1]),
        )
        flagged_df = lookup_join(
            flagged_df, column_orphans, ["mandant", column], nulls_match=True
        )
    is_valid = F.coalesce(*reason_columns).isNull()
    return (
        flagged_df.filter(is_valid).drop(*reason_columns),
        flagged_df.filter(~is_valid)
        .withColumn("quarantine_reason", F.concat_ws(", ", *reason_columns))
        .drop(*reason_columns),
    )


def quarantine_orphans(
    articles: DataFrame, tables: Mapping[str, DataFrame], target: str
) -> Release:
    """Publish `orphans` and, for each table, `<table>_accepted` and `<table>_quarantined`. No values are corrected.

    The tables are split by joining to the persisted orphans table, which is usually small enough to broadcast
    and so avoids shuffling them.
    """
    draft = DraftRelease(articles.sparkSession, target)
    draft.write(ORPHANS, find_orphan_references(articles, tables))
    orphans, outputs = draft.read(ORPHANS), {}
    for name in ARTICLE_REFERENCES:
        outputs[f"{name}_accepted"], outputs[f"{name}_quarantined"] = split_by_orphans(
            name, tables[name], orphans
        )
    draft.write_all(outputs)
    return draft.publish()
