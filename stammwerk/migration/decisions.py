"""Manually entered migration decisions for articles, and the overrides derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.flags import NO, YES
from stammwerk.functions.text import normalize_text
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import with_existence_flag
from stammwerk.operators.lineage import materialize
from stammwerk.sinks.publication import DraftRelease, Release, get_latest_release
from stammwerk.sources.masterdata import ARTICLE_KEY

OVERRIDES = "overrides"
MERGED_IDS = "merged_decision_ids"
INVALID = "invalid_decisions"


def normalized_answer() -> Column:
    """Normalize the answer to 'Ja' or 'Nein', ignoring case and padding. Any other value becomes null."""
    answer = normalize_text("migrieren")
    return F.when(answer == YES.lower(), YES).when(answer == NO.lower(), NO)


def format_error() -> Column:
    """Return the row-level validation error of a decision, or null if it is well-formed."""
    return (
        F.when(~all_not_null(ARTICLE_KEY), "missing_key")
        .when(F.col("decided_at").isNull(), "missing_time")
        .when(normalized_answer().isNull(), "unclear_answer")
    )


def with_rejection_reason(decisions: DataFrame, articles: DataFrame) -> DataFrame:
    """Add a `reason` column with each decision's validation error, or null if it is valid."""
    flagged = with_existence_flag(decisions, articles, ARTICLE_KEY, "is_article")
    reason = F.coalesce(format_error(), F.when(~F.col("is_article"), "unknown_article"))
    return flagged.withColumn("reason", reason).drop("is_article")


def build_overrides(decisions: DataFrame) -> DataFrame:
    """Return the latest well-formed decision per key, with the number of decisions and whether they conflict."""
    well_formed = decisions.filter(format_error().isNull()).select(
        *ARTICLE_KEY,
        normalized_answer().alias("migrieren"),
        "decision_id",
        "reviewer",
        "decided_at"
    )
    return _merge_overrides(
        well_formed.distinct().withColumns(
            {"decision_count": F.lit(1), "contested": F.lit(False)}
        )
    )


def merge_decisions(decisions: DataFrame, articles: DataFrame, target: str) -> Release:
    """Upsert a batch into the `overrides` stored at `target`, and write invalid decisions to a separate table.

    The IDs of merged decisions are stored too, so resubmitting a decision is idempotent.
    """
    spark = decisions.sparkSession
    previous_release = get_latest_release(spark, target)
    incoming = decisions.distinct()
    if previous_release:
        incoming = incoming.join(
            previous_release.read(MERGED_IDS), "decision_id", "left_anti"
        )
    validated = materialize(with_rejection_reason(incoming, articles))
    valid = validated.filter(F.col("reason").isNull())
    invalid = validated.filter(F.col("reason").isNotNull())

    overrides = build_overrides(valid)
    if previous_release:
        overrides = _merge_overrides(
            previous_release.read(OVERRIDES).unionByName(overrides)
        )
        invalid = (
            previous_release.read(INVALID)
            .join(validated, "decision_id", "left_anti")
            .unionByName(invalid)
        )

    draft = DraftRelease(spark, target, base=previous_release)
    draft.write_all({OVERRIDES: overrides, INVALID: invalid})
    draft.append(MERGED_IDS, valid.select("decision_id"))
    return draft.publish()


def _merge_overrides(partial_overrides: DataFrame) -> DataFrame:
    """Merge overrides built from disjoint sets of decisions. Keep the latest per key, breaking ties by highest ID."""
    decision = F.struct("migrieren", "decision_id", "reviewer", "decided_at")
    return (
        partial_overrides.groupBy(*ARTICLE_KEY)
        .agg(
            F.max_by(decision, F.struct("decided_at", "decision_id")).alias("winner"),
            F.sum("decision_count").alias("decision_count"),
            (F.max("contested") | (F.min("migrieren") != F.max("migrieren"))).alias(
                "contested"
            ),
        )
        .select(*ARTICLE_KEY, "winner.*", "decision_count", "contested")
    )
