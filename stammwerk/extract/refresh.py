"""Incrementally refresh the extracted article table from the source's change journal (CDC).

The latest change per key, including delete tombstones, is stored alongside the articles. As a result, journals can
be replayed, split into batches or merged out of order with the same outcome. Both tables are hash-bucketed by key,
and a merge reads and rewrites only the buckets affected by its journal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import lookup_join
from stammwerk.session import run_steps_concurrently
from stammwerk.sinks.publication import DraftRelease, Release, open_release
from stammwerk.sources.masterdata import ARTICLE_KEY, MASTER_COLUMNS

ARTICLES = "articles"
CHANGES = "latest_changes"
REJECTED = "rejected_changes"

BUCKETS = 16


def change_order() -> Column:
    """Return the ordering expression for changes to the same key. The highest value takes precedence."""
    return F.struct("changed_at", "change_id")


def is_delete() -> Column:
    return F.col("op") == "D"


def latest_changes(journal: DataFrame) -> DataFrame:
    """Return the latest change for each key, ignoring rows with a null key column."""
    payload = F.struct(*[name for name in journal.columns if name not in ARTICLE_KEY])
    return (
        journal.filter(all_not_null(ARTICLE_KEY))
        .groupBy(*ARTICLE_KEY)
        .agg(F.max_by(payload, change_order()).alias("change"))
        .select(*ARTICLE_KEY, "change.*")
    )


def apply_changes(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one upsert or delete per changed key, replacing or removing all existing rows for that key."""
    unchanged = lookup_join(
        articles, changes.select(*ARTICLE_KEY), ARTICLE_KEY, "left_anti"
    )
    return unchanged.unionByName(changes.filter(~is_delete()).select(*articles.columns))


def store_articles(
    articles: DataFrame, target: str, num_buckets: int = BUCKETS
) -> Release:
    """Initialize an article table at `target` from the master data columns of an extracted article table.

    More buckets mean less data is rewritten for a small journal. Aim for a few hundred MB per bucket.
    """
    draft = DraftRelease(articles.sparkSession, target)
    snapshot = articles.select(
        *MASTER_COLUMNS, F.lit(None).cast("long").alias("change_id")
    )
    draft.write_parts(ARTICLES, snapshot, _bucket_id(num_buckets))
    return draft.publish(buckets=num_buckets)


def merge_journal(journal: DataFrame, target: str) -> Release:
    """Merge changes into the stored `articles`. Changes with a null key column go to `rejected_changes`.

    The merge is published atomically, so a failure leaves the table unchanged.
    """
    base_release = open_release(journal.sparkSession, target, "article table")
    draft = DraftRelease(journal.sparkSession, target, base=base_release)
    bucket = _bucket_id(base_release.properties["buckets"])

    def merge_valid_changes() -> None:
        affected_buckets = {
            bucket_id
            for (bucket_id,) in journal.filter(all_not_null(ARTICLE_KEY))
            .select(bucket)
            .distinct()
            .collect()
        }
        all_changes = (
            journal.unionByName(draft.read_parts(CHANGES, affected_buckets))
            if CHANGES in base_release.datasets
            else journal
        )
        draft.write_parts(
            CHANGES, latest_changes(all_changes), bucket, replacing=affected_buckets
        )
        merged = apply_changes(
            draft.read_parts(ARTICLES, affected_buckets),
            draft.read_parts(CHANGES, affected_buckets),
        )
        draft.write_parts(ARTICLES, merged, bucket, replacing=affected_buckets)

    def write_rejected_changes() -> None:
        all_changes = (
            journal.unionByName(base_release.read(REJECTED))
            if REJECTED in base_release.datasets
            else journal
        )
        draft.write(REJECTED, all_changes.filter(~all_not_null(ARTICLE_KEY)).distinct())

    run_steps_concurrently(
        journal.sparkSession, merge_valid_changes, write_rejected_changes
    )
    return draft.publish()


def _bucket_id(num_buckets: int) -> Column:
    return F.pmod(
        F.xxhash64(*[F.col(name).cast("string") for name in ARTICLE_KEY]),
        F.lit(num_buckets),
    )
