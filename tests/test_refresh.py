from collections import Counter

import pytest
from pyspark.sql import functions as F

from stammwerk.errors import TABLE_FAILURES
from stammwerk.extract import refresh
from stammwerk.extract.diff import diff_by_key
from stammwerk.sinks.publication import open_release
from stammwerk.sources.masterdata import MasterData
from tests.support import collect_row_multiset, rows


def test_merge_applies_single_change_and_rewrites_one_bucket(spark, erp_dir, target):
    data = MasterData.open(spark, erp_dir)
    initial_release = refresh.store_articles(data.articles, target)
    change = (
        data.journal.filter("op = 'U'")
        .dropna(subset=["mandant", "artikelnummer"])
        .orderBy("change_id")
        .limit(1)
    )
    refresh.merge_journal(change, target)
    merged_release = open_release(spark, target)
    assert rows(merged_release.read("articles").select("change_id").dropna()) == rows(
        change, "change_id"
    )
    assert (
        len(
            set(merged_release.paths("articles"))
            - set(initial_release.paths("articles"))
        )
        == 1
    )
    assert (
        merged_release.datasets["articles"].rows
        == merged_release.read("articles").count()
    )


def test_failed_merge_leaves_table_unchanged(spark, erp_dir, target):
    data = MasterData.open(spark, erp_dir)
    original_rows = collect_row_multiset(
        refresh.store_articles(data.articles, target).read(refresh.ARTICLES)
    )
    failing_op = F.when(
        F.col("mandant").isNull(), F.raise_error("unreadable")
    ).otherwise(F.col("op"))
    with pytest.raises(TABLE_FAILURES):
        refresh.merge_journal(data.journal.withColumn("op", failing_op), target)
    assert (
        collect_row_multiset(open_release(spark, target).read(refresh.ARTICLES))
        == original_rows
    )


def test_diff_compares_row_sets_per_key(frame):
    schema = "k string, b string, a int"
    old_rows = [
        ("same", "x", 1),
        ("same", "x", 1),
        ("gone", "x", 1),
        ("edit", None, 1),
        ("swap", "x", 1),
        ("swap", "y", 2),
        (None, "x", 1),
    ]
    new_rows = [
        ("same", "x", 1),
        ("new", "x", 1),
        ("edit", "", 2),
        ("swap", "x", 2),
        ("swap", "y", 1),
    ]
    assert collect_row_multiset(
        diff_by_key(frame(schema, old_rows), frame(schema, new_rows), ["k"])
    ) == Counter(
        [
            ("gone", "removed", None),
            ("new", "added", None),
            ("edit", "changed", "a,b"),
            ("swap", "changed", ""),
        ]
    )
