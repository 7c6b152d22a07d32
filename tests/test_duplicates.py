from collections import Counter

from pyspark.sql import functions as F

from stammwerk.duplicates import jobs, merge
from stammwerk.operators.joins import semi_join
from stammwerk.sinks.publication import open_release
from stammwerk.sources.masterdata import (
    ARTICLE_REFERENCES,
    MasterData,
    join_keys_to_article,
)
from tests.support import collect_row_multiset, rows

# Synthetic articles for one tenant: number, name, matchcode, manufacturer part number, unit, active, successor.
ARTICLES = [
    ("1", "Rückschlagklappe NS-7 4x50", "RK7", None, "Stk", 0, None),
    ("2", "rueckschlagklappe  NS 7 4X50", " rk7", "WZ-1", "stk.", -1, "1"),
    ("9991", "RÜCKSCHLAGKLAPPE NS7 4x50", "DIV", "wz-1", "STK", -1, None),
    ("other unit", "Rückschlagklappe NS-7 4x50", "RK7", None, "Satz", -1, "1"),
    ("other name", "Rückschlagklappe NS-7 4x60", "RK7", None, "Stk", -1, None),
    ("decimal a", "Rohr 1.5", "ROHR", None, "m", -1, None),
    ("decimal b", "Rohr 15", "ROHR", None, "m", -1, None),
    ("decimal c", "Rohr 1 - 5", "ROHR", None, "m", -1, None),
    ("placeholder a", "Sonderteil", "div", "-", "Stk", -1, None),
    ("placeholder b", "Sonderteil", "DIV", "-", "Stk", -1, None),
    ("unnamed a", " ", "SAME", None, "Stk", -1, None),
    ("unnamed b", None, "SAME", None, "Stk", -1, None),
    (None, "Rückschlagklappe NS-7 4x50", "RK7", None, "Stk", -1, None),
]


def test_merges_only_true_duplicates_without_duplicating_boms(frame, target):
    def create_tenant_df(schema: str, values: list):
        return frame(schema, values).withColumn("mandant", F.lit(1))

    articles = create_tenant_df(
        "artikelnummer string, bezeichnung1 string, matchcode string, hartikelnummer string, "
        "basismengeneinheit string, aktiv int, ersatzartikelnummer string",
        ARTICLES,
    ).selectExpr(
        "*",
        "0 AS artikelart",
        "0 AS isteinmalartikel",
        "CAST(NULL AS timestamp_ntz) AS geaendertam",
    )
    bom_lines = [
        ("1", "screw"),
        ("1", "9991"),
        ("9991", "screw"),
        ("pump", "1"),
        ("loop", "loop"),
        (None, "1"),
    ]
    tables = {
        "artikellieferant": create_tenant_df(
            "artikelnummer string", [("1",), ("1",), ("2",), (None,)]
        ),
        "vkpreise": create_tenant_df(
            "artikelnummer string", [("9991",), ("other unit",)]
        ),
        "artikelstueckliste": create_tenant_df(
            "stueckliste string, element string", bom_lines
        ),
    }
    merged = merge.merge_duplicates(articles, tables, target)

    assert sorted(rows(merged.read(merge.MERGES))) == [
        (1, "1", "2", 2, 0, 2, 2),
        (1, "9991", "2", 0, 1, 1, 1),
    ]
    successors = dict(
        rows(merged.read("artikel"), "artikelnummer", "ersatzartikelnummer")
    )
    assert successors.keys() == {row[0] for row in ARTICLES} - {"1", "9991"}
    assert (successors["2"], successors["other unit"]) == (None, "2")
    assert collect_row_multiset(merged.read("artikellieferant"), "artikelnummer") == {
        ("2",): 3,
        (None,): 1,
    }
    assert collect_row_multiset(merged.read("vkpreise"), "artikelnummer") == {
        ("2",): 1,
        ("other unit",): 1,
    }
    assert collect_row_multiset(
        merged.read("artikelstueckliste"), "stueckliste", "element"
    ) == Counter([("2", "screw"), ("pump", "2"), ("loop", "loop"), (None, "2")])
    assert sorted(
        rows(merged.read("bom_conflicts"), "old_stueckliste", "old_element", "conflict")
    ) == [
        ("1", "9991", "self_reference"),
        ("9991", "screw", "second_bom"),
    ]


def test_merge_preserves_row_counts_and_remaps_all_references(spark, erp_dir, target):
    merges = jobs.duplicate_merge(spark, erp_dir, target)
    merged = open_release(spark, target)
    assert (
        not merges.isEmpty()
        and semi_join(merges, merges, join_keys_to_article("survivor")).isEmpty()
    )
    for name, table in (
        MasterData.open(spark, erp_dir).tables(ARTICLE_REFERENCES).items()
    ):
        conflict_count = (
            merged.datasets["bom_conflicts"].rows if name == "artikelstueckliste" else 0
        )
        assert merged.read(name).count() + conflict_count == table.count()
        assert all(
            semi_join(merged.read(name), merges, join_keys_to_article(column)).isEmpty()
            for column in ARTICLE_REFERENCES[name]
        )
