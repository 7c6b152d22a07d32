"""Tests that compare job output with rows computed manually, independently of the jobs' SQL statements."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from stammwerk.errors import BrokenReferenceError, MissingInputError
from stammwerk.migration import delivery, jobs
from stammwerk.quality.cleansing import CLEANSED_TABLES
from stammwerk.quality.jobs import cleanse_master_data
from stammwerk.sinks.publication import get_latest_release, open_release
from stammwerk.sources.masterdata import MasterData
from tests.support import collect_row_multiset, rows

# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "successor_mapping": (
        "old_number new_number depth status",
        [
            *[("S02", "S01", 1, "resolved"), ("S03", "S01", 2, "resolved")],
            *[("X1", "GONE", 1, "dangling"), ("X2", None, None, "cycle")],
        ],
    ),
    "migration_scope": (
        "artikelnummer anzahllieferanten has_price has_bom reasons migrieren",
        [
            *[
                ("P1", 2, True, True, "", "Ja"),
                ("M1", 2, True, True, "", "Ja"),
                ("S01", 3, False, False, "", "Ja"),
            ],
            *[
                ("K1", 0, False, True, "", "Ja"),
                ("K2", 0, True, True, "", "Ja"),
                ("P1", 0, False, False, "", "Ja"),
            ],
            *[
                ("H1", 1, True, False, "unnamed", "Ja"),
                ("999", 0, False, False, "catch_all", "Nein"),
            ],
            *[
                ("S02", 0, False, False, "inactive", "Nein"),
                ("S03", 0, False, False, "inactive", "Nein"),
            ],
            *[
                ("X1", 1, False, True, "inactive", "Nein"),
                ("X2", 0, False, False, "one_off", "Nein"),
            ],
        ],
    ),
    "bom_where_used": (
        "element stueckliste menge line_count assembly_count",
        [
            *[
                ("M1", "P1", 2, 2, 1),
                ("S02", "P1", 4, 1, 1),
                ("H1", "P1", 1, 1, 1),
                ("X1", "M1", 1, 1, 1),
            ],
            *[
                ("S01", "M1", 2, 1, 2),
                ("S01", "K1", 0, 1, 2),
                (" s01", "M1", 1, 1, 1),
                ("X2", "X1", 8, 1, 1),
            ],
            *[("K2", "K1", 1, 1, 1), ("K1", "K2", 1, 1, 1)],
        ],
    ),
    "price_completeness": (
        "artikelnummer sales_prices purchase_prices price_class",
        [
            *[
                ("P1", 3, 1, "both"),
                ("M1", 1, 2, "both"),
                ("H1", 1, 1, "both"),
                ("K2", 1, 0, "sales_only"),
            ],
            *[("S01", 0, 3, "purchase_only"), ("X1", 0, 1, "purchase_only")],
            *[(number, 0, 0, "neither") for number in "S02 S03 K1 X2 999 P1".split()],
        ],
    ),
    "supplier_summary": (
        "lieferant link_count article_count min_price max_price avg_price min_order_links",
        [
            *[("A", 4, 3, 0, 50, 25.25, 2), ("B", 2, 1, 2, 100, 51, 0)],
            *[
                ("C", 1, 1, 7, 7, 7, 0),
                ("D", 1, 1, 3, 3, 3, 0),
                (" ", 1, 1, 9, 9, 9, 0),
            ],
        ],
    ),
    "group_hierarchy": (
        "artikelgruppe parent_group status depth group_path ebene2 direct_articles subtree_articles",
        [
            *[
                ("G1", None, "ok", 1, "G1", None, 2, 6),
                ("G11", "G1", "ok", 2, "G1/G11", "G11", 4, 4),
            ],
            *[
                ("G2", None, "ok", 1, "G2", None, 1, 1),
                ("C", "C", "cycle", None, None, None, 0, None),
            ],
        ],
    ),
    "duplicate_candidates": (
        "match_field match_value artikelnummer group_size",
        [("matchcode", "schr", "S01", 2), ("matchcode", "schr", "S02", 2)],
    ),
    "number_ranges": (
        "mandant number_format article_count first_used last_used",
        [
            *[
                (1, "S##", 3, "01", "03"),
                (1, "K#", 2, "1", "2"),
                (1, "X#", 2, "1", "2"),
                (1, "###", 1, "999", "999"),
            ],
            *[
                (1, "P#", 1, "1", "1"),
                (1, "M#", 1, "1", "1"),
                (1, "H#", 1, "1", "1"),
                (2, "P#", 1, "1", "1"),
            ],
        ],
    ),
    "cutover_prices": (
        "artikelnummer preisliste einzelpreis purchase_price margin",
        [
            ("P1", "L", 120, 9, 111),
            ("M1", None, 40, 50, -10),
            ("H1", "L", 9, 7, 2),
            ("K2", "L", 5, None, None),
        ],
    ),
    "price_outliers": (
        "lieferant einzelpreis median_price price_count direction",
        [("B", 100, 2, 3, "high")],
    ),
    "preferred_supplier": (
        "artikelnummer lieferant net_price supplier_count",
        [("S01", "B", 1, 2), ("M1", "A", 45, 1), ("H1", "C", 7, 1), ("X1", "D", 3, 1)],
    ),
    "number_bridge": (
        "mandant old_number route new_id",
        [
            *[
                (1, number, "self", new_id)
                for new_id, number in enumerate("H1 K1 K2 M1 P1 S01".split(), 1)
            ],
            *[
                (1, "S02", "successor", 6),
                (1, "S03", "successor", 6),
                (2, "P1", "self", 1),
            ],
            *[(1, number, "none", None) for number in ("X1", "X2", "999")],
        ],
    ),
    "part_number_lookup": (
        "search_key kind current_number hits",
        [
            *[
                (number, "article", number, 1)
                for number in "P1 P1 M1 H1 K1 K2 X1 X2 999".split()
            ],
            *[
                ("S01", "article", "S01", 2),
                ("S01", "supplier", "M1", 2),
                ("M1", "manufacturer", "M1", 1),
            ],
            *[("S02", "article", "S01", 1), ("S03", "article", "S01", 1)],
        ],
    ),
    "scope_conflicts": (
        "artikelnummer reasons min_depth direct_users",
        [("S02", "inactive", 1, 1), ("X1", "inactive", 1, 1), ("X2", "one_off", 2, 0)],
    ),
    "supplier_partner_scope": (
        "lieferant article_count migrating_articles sole_source_articles verdict",
        [
            ("A", 3, 3, 2, "required"),
            ("B", 1, 1, 0, "replaceable"),
            ("C", 1, 1, 1, "required"),
            ("D", 1, 0, 0, "drop"),
        ],
    ),
    "spare_parts_list": (
        "product spare_part min_depth is_wear_part order_number",
        [("P1", "S02", 1, True, "S01"), ("P1", "S01", 2, False, "S01")],
    ),
    "bom_import": (
        "stueckliste component status menge line_count replaced_lines",
        [
            *[
                ("P1", "M1", "ready", 2, 2, 0),
                ("P1", "S01", "ready", 4, 1, 1),
                ("P1", "H1", "ready", 1, 1, 0),
            ],
            *[
                ("M1", "S01", "ready", 2, 1, 0),
                ("K1", "K2", "ready", 1, 1, 0),
                ("K2", "K1", "ready", 1, 1, 0),
            ],
            *[("M1", " s01", "no_target", 1, 1, 0), ("M1", "X1", "no_target", 1, 1, 0)],
            ("K1", "S01", "bad_quantity", 0, 1, 0),
        ],
    ),
    "category_import": (
        "category category_name products status",
        [
            *[("G1", "Teile", 5, "ready"), ("G1/G11", "G11", 4, "ready")],
            *[("G2", "Rest", 0, "unused"), (None, "Kreis", 0, "cycle")],
        ],
    ),
    "supplier_terms_import": (
        "artikelnummer lieferant status",
        [
            *[
                ("S01", "A", "ready"),
                ("M1", "A", "ready"),
                *[("S01", "B", "conflicting_terms")] * 2,
            ],
            *[
                ("H1", "C", "held_product"),
                ("P1", " ", "no_supplier"),
                ("P1", "A", "no_price"),
            ],
        ],
    ),
    "tenant_conflicts": (
        "artikelnummer tenant_count name_count group_count unit_count has_conflict",
        [("P1", 2, 2, 1, 1, True)],
    ),
    "unit_inventory": (
        "spelling unit_key standard_spelling base_uses",
        [("Stk", "stk", "Stk", 3), ("stk.", "stk", "Stk", 1)],
    ),
    "schema_drift": (
        "column_name table_dbs column_dbs definitions usual_definition usual_dbs",
        [("nr", 3, 3, 2, "nchar(9)", 2), ("bild", 3, 1, 1, "image", 1)],
    ),
    "largest_tables": (
        "size_rank table_name row_count size_mb",
        [
            (1, "Ring", 1, 1),
            (2, "Artikel", 10, Decimal("0.3")),
            (3, "Preise", 11, Decimal("0.3")),
        ],
    ),
    "table_load_order": (
        "db_name table_name depends_on wave",
        [
            *[
                ("A", "Artikel", 0, 1),
                ("A", "Preise", 1, 2),
                ("A", "Ring", 1, None),
                ("A", "Kreis", 1, None),
            ],
            *[("B", "ARTIKEL", 0, 1), ("C", "Artikel", 0, 1)],
        ],
    ),
}


def test_migration_load_quarantines_invalid_rows(spark, company_dir, target):
    totals = jobs.migration_load(spark, company_dir, target)
    assert sorted(rows(totals.drop("load_table"))) == [
        *[
            (1, 1, 2, 2, None),
            (1, 2, 3, 0, None),
            (1, 3, 5, 1, None),
            (1, 4, 2, 1, 46),
            (1, 5, 3, 1, 165),
        ],
        (1, 6, 3, 6, 8),
        *[
            (2, 1, 0, 0, None),
            (2, 2, 0, 0, None),
            (2, 3, 1, 0, None),
            (2, 4, 0, 0, 0),
            (2, 5, 0, 0, 0),
        ],
        (2, 6, 0, 0, 0),
    ]
    release = open_release(spark, target)
    reasons = Counter(
        reason for (reason,) in rows(release.read("bom_lines_held"), "reason")
    )
    assert reasons == {"no_target": 2, "cycle": 2, "held_product": 1, "bad_quantity": 1}
    assert rows(release.read("products_held"), "artikelnummer", "reason") == [
        ("H1", "no_name")
    ]
    assert release.datasets[delivery.NUMBER_BRIDGE].rows == 12
    assert {path.name for path in Path(release.paths("products")[0]).glob("m*")} == {
        "mandant=1",
        "mandant=2",
    }

    load_tables = {name: release.read(name) for name in delivery.LOAD_TABLES}
    with pytest.raises(
        BrokenReferenceError, match="{'default_suppliers.lieferant': 1}"
    ):
        delivery.check_references(
            load_tables
            | {"partners": load_tables["partners"].filter("lieferant <> 'B'")}
        )


def test_review_package_writes_csv_files_with_headers(
    spark, company_dir, tmp_path, target
):
    with pytest.raises(MissingInputError, match="artikel"):
        jobs.review_package(spark, str(tmp_path), target, decisions_dir=company_dir)
    assert get_latest_release(spark, target) is None

    assert sorted(
        rows(jobs.review_package(spark, company_dir, target).drop("report"))
    ) == [
        *[(1, 4, 5, 2), (2, 12, 11, 23), (3, 10, 7, 0), (4, 12, 5, 0)],
        *[(5, 5, 8, 0), (6, 4, 11, 13), (7, 2, 5, 0), (8, 8, 8, 1)],
    ]
    files = list(
        Path(open_release(spark, target).paths("Migrationsliste")[0]).glob("*.csv")
    )
    assert files and all(
        file.read_text(encoding="utf-8").startswith('"mandant";"artikelnummer"')
        for file in files
    )


def test_cleansing_logs_all_changes_and_is_idempotent(spark, company_dir, target):
    change_log = cleanse_master_data(spark, company_dir, target)
    assert collect_row_multiset(
        change_log, "column_name", "old_value", "new_value", "repair"
    ) == Counter(
        [
            *[
                ("element", " s01", "S01", "reference"),
                ("basismengeneinheit", "stk.", "Stk", "unit"),
            ],
            *[
                ("bezeichnung1", "Motor  groß", "Motor groß", "name"),
                ("bezeichnung1", " ", None, "name"),
            ],
        ]
    )
    before, after = (
        MasterData.open(spark, path).tables(CLEANSED_TABLES)
        for path in (company_dir, target)
    )
    assert all(
        (after[name].dtypes, after[name].count()) == (df.dtypes, df.count())
        for name, df in before.items()
    )
    assert (
        sum(
            (collect_row_multiset(after[name]) - collect_row_multiset(df)).total()
            for name, df in before.items()
        )
        == 4
    )
    assert cleanse_master_data(spark, target).isEmpty()
