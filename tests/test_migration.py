from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import functions as F

from stammwerk.migration import decisions, delivery, jobs
from stammwerk.sinks.publication import open_release
from stammwerk.sources.masterdata import MasterData
from stammwerk.statements import load_statement
from tests.support import (
    assert_matches_sql,
    collect_row_multiset,
    rows,
    measure_shuffle,
)


def test_merge_decisions_handles_overlapping_batches(spark, erp_dir, duck, target):
    data = MasterData.open(spark, erp_dir)
    bucket = F.pmod(F.hash("decision_id"), F.lit(3))
    for batch_filter in (bucket > 0, bucket < 2):
        release = decisions.merge_decisions(
            data.decisions.filter(batch_filter), data.articles, target
        )
    overrides_df = release.read(decisions.OVERRIDES)
    invalid_df = release.read(decisions.INVALID)

    assert_matches_sql(overrides_df, duck, load_statement("review_merge"))
    assert (
        overrides_df.agg(F.sum("decision_count")).first()[0] + invalid_df.count()
        == data.decisions.distinct().count()
    )
    assert {reason for (reason,) in rows(invalid_df, "reason")} == {
        "missing_key",
        "missing_time",
        "unclear_answer",
        "unknown_article",
    }


def test_decision_is_applied_for_late_arriving_article(spark, erp_dir, duck, target):
    data = MasterData.open(spark, erp_dir)
    decisions.merge_decisions(
        data.decisions, data.articles.filter("mandant <> 1"), target
    )
    release = decisions.merge_decisions(data.decisions, data.articles, target)
    assert_matches_sql(
        release.read(decisions.OVERRIDES), duck, load_statement("review_merge")
    )


def test_load_files_are_partitioned_by_tenant_and_status(spark, erp_dir, target):
    products = jobs.product_import(spark, erp_dir, target)
    release = open_release(spark, target)
    ready_df = products.filter("status = 'ready'")
    columns = ["mandant", "artikelnummer", "product_name", "sellable"]

    assert collect_row_multiset(
        release.read("ready"), *columns
    ) == collect_row_multiset(ready_df, *columns)
    partition_dirs = {
        path.name for path in Path(release.paths("ready")[0]).iterdir() if path.is_dir()
    }
    assert partition_dirs == {
        f"mandant={tenant}" for (tenant,) in rows(ready_df, "mandant")
    }
    assert collect_row_multiset(release.read("held"), "status") == Counter(
        {("held",): products.count() - ready_df.count()}
    )


def test_holding_bom_lines_avoids_shuffling_leaf_part_lines(spark, company_dir, target):
    """Synthetic assemblies 0 to 199 each contain parts 200 to 399. Part 399 has no name; 0 and 1 form a cycle."""
    company = MasterData.open(spark, company_dir)
    articles = spark.range(400).selectExpr(
        "1L AS mandant",
        "string(id) AS artikelnummer",
        "if(id < 399, 'Name', NULL) AS bezeichnung1",
    )
    articles = articles.withColumns(
        dict.fromkeys(["aktiv", "istverkaufsartikel"], F.lit(-1))
    )
    edges = spark.range(40_000).selectExpr("id div 200 AS a", "200 + id % 200 AS b")
    bom_lines = edges.union(spark.range(2).selectExpr("id", "1 - id")).selectExpr(
        "1L AS mandant",
        "string(a) AS stueckliste",
        "string(b) AS element",
        "1 AS menge",
    )
    tables = {name: table.limit(0) for name, table in company.tables().items()}
    for name, synthetic_df in (
        ("artikel", articles),
        ("artikelstueckliste", bom_lines),
    ):
        tables[name] = tables[name].unionByName(synthetic_df, allowMissingColumns=True)
    data = MasterData({name: partial(tables.get, name) for name in tables}, "Firma")
    unnamed_part_decision = spark.range(1).selectExpr(
        "1L AS mandant",
        "'399' AS artikelnummer",
        "'Ja' AS migrieren",
        "TIMESTAMP_NTZ'2026-09-01' AS decided_at",
    )
    review_decisions = company.decisions.limit(0).unionByName(
        unnamed_part_decision, allowMissingColumns=True
    )

    publish = partial(
        delivery.publish_delivery, data, review_decisions, target, date(2027, 1, 1)
    )
    assert 40_000 < measure_shuffle(spark, publish)["rows"] < 5 * 40_000
    release = open_release(spark, target)
    assert collect_row_multiset(release.read("bom_lines_held"), "reason") == {
        ("held_product",): 200,
        ("cycle",): 2,
    }
    assert release.datasets["bom_lines"].rows == 39_800
