"""Tests for data quality jobs with multiple outputs or approximate results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stammwerk.purchasing.jobs import approx_price_quantiles
from stammwerk.purchasing.prices import QUANTILES, estimate_price_quantiles
from stammwerk.quality import estimates, jobs, keys
from stammwerk.quality.articles import sample_articles_by_group
from stammwerk.sinks.publication import open_release
from stammwerk.sources.masterdata import ARTICLE_REFERENCES, MasterData
from stammwerk.statements import expand
from tests.support import assert_matches_sql, collect_row_multiset, rows

CONSTRAINTS_SCHEMA = (
    "constraint_id bigint, fk_name string, parent_table string, ref_table string, "
    "parent_columns array<string>, ref_columns array<string>"
)


def test_quarantine_splits_each_table_without_losing_rows(spark, erp_dir, duck, target):
    jobs.orphan_quarantine(spark, erp_dir, target)
    release = open_release(spark, target)
    for name, df in MasterData.open(spark, erp_dir).tables(ARTICLE_REFERENCES).items():
        accepted, quarantined = release.read(f"{name}_accepted"), release.read(
            f"{name}_quarantined"
        )
        reference_checks = [
            f"EXISTS (FROM artikel a WHERE a.mandant = t.mandant AND a.artikelnummer = t.{c})"
            for c in ARTICLE_REFERENCES[name]
        ]
        assert_matches_sql(
            accepted, duck, f"FROM {name} t WHERE {' AND '.join(reference_checks)}"
        )
        assert collect_row_multiset(accepted) + collect_row_multiset(
            quarantined, *df.columns
        ) == collect_row_multiset(df)
        assert all(reason for (reason,) in rows(quarantined, "quarantine_reason"))


def test_foreign_keys_with_mismatched_types_compare_as_strings(frame):
    tables = {
        "child": frame(
            "a string, b int", [("1", 9), ("x", 9), ("x", 9), (None, 1), ("1", 1)]
        ),
        "parent": frame("id decimal(9,2)", [(Decimal(1),), (Decimal(1),)]),
    }
    constraints = frame(
        CONSTRAINTS_SCHEMA,
        [
            (n, "fk", "child", "parent", [column], ["ID"])
            for n, column in enumerate(["A", "B", "lost"])
        ],
    )
    audit = keys.audit_constraints(constraints, tables)
    assert sorted(rows(audit, "constraint_id", *keys.CONSTRAINT_METRICS)) == [
        (0, 5, 1, 2, 1),
        (1, 5, 0, 3, 1),
        (2, 5, 5, 0, 0),
    ]
    assert sorted(rows(keys.count_orphans_per_table(constraints, tables))) == [
        ("child", 5, 3),
        ("parent", 2, 0),
    ]
    assert keys.audit_constraints(constraints, {}).dtypes == audit.dtypes


def test_cardinality_estimates_on_business_tables(spark, erp_dir, duck):
    exact_counts = duck.execute(
        expand(
            "SELECT delivered_name, name, count(value), count(DISTINCT value) FROM ${business_cells} GROUP BY ALL"
        )
    )
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    estimated = {
        row[:2]: row[2:] for row in rows(jobs.approx_column_cardinality(spark, erp_dir))
    }
    assert estimated == {
        column: (non_null, pytest.approx(distinct, rel=0.05, abs=2))
        for column, (non_null, distinct) in expected.items()
    }


def test_cardinality_estimates_handle_edge_cases(spark):
    df = spark.range(300_000).withColumns(
        {"empty_text": F.lit(""), "unfilled": F.lit(None).cast("binary")}
    )
    estimated = dict(
        rows(
            estimates.estimate_column_cardinality(spark, {"t": df}),
            "column_name",
            "approx_distinct",
        )
    )
    assert 285_000 <= estimated.pop("id") <= 300_000
    assert estimated == {"empty_text": 1, "unfilled": 0}
    assert collect_row_multiset(
        estimates.estimate_column_cardinality(spark, {"t": df.filter("id < 0")}),
        "filled_rows",
        "approx_distinct",
    ) == {(0, 0): 3}


def test_value_containment(spark, erp_dir, duck):
    expected_sql = """
        WITH v AS (
            SELECT *, count(*) OVER (PARTITION BY delivered_name, name) AS size
            FROM (SELECT DISTINCT delivered_name, name, value FROM ${business_cells} NATURAL JOIN ${business_columns}
                  WHERE is_text AND trim(value, ${white_space}) <> '')
        )
        SELECT p.delivered_name AS parent_table, p.name AS parent_column,
               r.delivered_name AS ref_table, r.name AS ref_column, count(*) / min(p.size) AS containment
        FROM v p JOIN v r ON r.value = p.value AND (r.delivered_name, r.name) <> (p.delivered_name, p.name)
        GROUP BY ALL HAVING containment >= 0.8
    """
    assert_matches_sql(
        jobs.approx_value_relationships(spark, erp_dir), duck, expand(expected_sql)
    )


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 10, "a:b")
        .when(bucket < 14, "rare")
        .when(bucket < 300, "")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(0, 200_000, 1, 4).select(
        F.lit(-1).alias("mandant"),
        value.alias("key"),
        F.lit(None).cast("string").alias("none"),
    )
    frequent_keys = estimates.find_frequent_keys(
        {"t": df}, [("t", "key"), ("t", "none")]
    )
    assert {row[:-1]: row[-1] for row in rows(frequent_keys)} == {
        ("t", "key", -1, "a:b"): pytest.approx(2_000, abs=1000),
        ("t", "key", -1, ""): pytest.approx(57_200, abs=1000),
    }


def test_frequent_keys_on_business_tables(spark, erp_dir, duck):
    estimated = {
        row[:-1]: row[-1] for row in rows(jobs.frequent_join_keys(spark, erp_dir))
    }
    for table, column in jobs.JOIN_KEY_COLUMNS:
        counts = duck.execute(
            f"SELECT mandant, {column}, count(*) FROM {table} GROUP BY ALL"
        ).fetchall()
        exact = {(table, column, *row[:2]): row[2] for row in counts if None not in row}
        total = sum(exact.values())
        assert all(
            key in estimated for key, count in exact.items() if count >= 0.01 * total
        )
        reported_keys = [key for key in estimated if key[:2] == (table, column)]
        assert all(
            exact[key] >= 0.005 * total
            and abs(estimated[key] - exact[key]) <= 0.005 * total
            for key in reported_keys
        )


def test_price_quantiles_are_input_values_within_rank_tolerance(spark, erp_dir, duck):
    grouped = duck.execute("""
        SELECT mandant, artikelgruppe, list(einzelpreis ORDER BY einzelpreis)
        FROM artikellieferant
        JOIN (SELECT mandant, artikelnummer, min(artikelgruppe) AS artikelgruppe FROM artikel GROUP BY 1, 2)
             USING (mandant, artikelnummer)
        WHERE einzelpreis > 0 GROUP BY ALL
        """)
    expected = {row[:2]: row[2] for row in grouped.fetchall()}
    quantile_rows = rows(approx_price_quantiles(spark, erp_dir))
    assert {row[:2]: row[2] for row in quantile_rows} == {
        group: len(prices) for group, prices in expected.items()
    }
    for tenant, group, count, *estimated in quantile_rows:
        prices, tolerance = expected[tenant, group], 0.01 * count + 1
        for price, quantile in zip(estimated, QUANTILES.values(), strict=True):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= quantile * count
                <= bisect_right(prices, price) + tolerance
            )


@pytest.mark.parametrize(
    "price", ["999999999999999.9999", "123456789012345.6789", "0.0001"]
)
def test_price_quantiles_preserve_decimal_precision(frame, price):
    articles = frame(
        "mandant int, artikelnummer string, artikelgruppe string", [(1, "A", None)]
    )
    supplier_links = frame(
        "mandant int, artikelnummer string, einzelpreis decimal(19,4)",
        [(1, "A", Decimal(price))],
    )
    assert rows(estimate_price_quantiles(articles, supplier_links)) == [
        (1, None, 1, *[Decimal(price)] * 3)
    ]


def test_sample_covers_all_strata_regardless_of_row_order(spark, erp_dir, duck):
    sample = jobs.review_sample(spark, erp_dir, seed=4)
    strata = sample.groupBy("mandant", "artikelgruppe", "stratum_size").agg(
        F.count("*").alias("drawn"), F.sum("weight").alias("weight")
    )
    expected_sql = """
        SELECT mandant, artikelgruppe, count(*) AS stratum_size, least(count(*), 5) AS drawn, count(*)::DOUBLE AS weight
        FROM (SELECT mandant, min(artikelgruppe) AS artikelgruppe FROM artikel
              WHERE mandant IS NOT NULL AND artikelnummer IS NOT NULL GROUP BY mandant, artikelnummer)
        GROUP BY ALL
    """
    assert_matches_sql(strata, duck, expected_sql)
    articles = MasterData.open(spark, erp_dir).articles
    assert collect_row_multiset(
        sample_articles_by_group(articles.union(articles).repartition(5), seed=4)
    ) == collect_row_multiset(sample)
    assert collect_row_multiset(
        sample_articles_by_group(articles, seed=5)
    ) != collect_row_multiset(sample)


def test_articles_are_sampled_uniformly(spark):
    article_number = (F.col("id") % 10).cast("string").alias("artikelnummer")
    articles = spark.range(20_000).select(
        F.floor(F.col("id") / 10).alias("mandant"),
        article_number,
        F.lit("G").alias("artikelgruppe"),
    )
    assert (
        list(
            collect_row_multiset(
                sample_articles_by_group(articles), "artikelnummer"
            ).values()
        )
        == [pytest.approx(1000, abs=90)] * 10
    )
