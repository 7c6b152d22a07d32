from collections import Counter
from dataclasses import replace

import pytest

from stammwerk.catalog.discovery import publish_schema_report
from stammwerk.catalog.keys import foreign_key_pairs
from stammwerk.catalog.relationships import relationship_catalog
from stammwerk.catalog.selection import explain_selection, selected_tables
from stammwerk.settings import DiscoveryRules, InferenceRules, SelectionRules
from tests.small_source import FakeSource
from tests.support import collect_row_multiset, rows, read_rows_in_file_order


@pytest.fixture(scope="module")
def catalog(spark):
    return FakeSource(spark).catalog()


def test_exclusions_apply_after_foreign_key_closure(catalog):
    assert dict(
        rows(
            explain_selection(catalog.tables, foreign_key_pairs(catalog)),
            "table_name",
            "reason",
        )
    ) == {
        "KHKArtikel": "seed",
        "KHKArtikelgruppen": "seed",
        "KHKArtikelLieferant": "seed",
        "KHKVKBelege": "excluded",
        "KHKKontokorrent": "linked",
        "KHKArtikelStatus": "excluded",
        "tKHKArtikel": "excluded",
        "KHKNummernkreise": "extra",
        "Sonstiges": "unrelated",
    }


@pytest.mark.parametrize(("mode", "count"), [("all", 9), ("khk", 8), ("entities", 5)])
def test_selection_modes(catalog, mode, count):
    assert (
        selected_tables(
            catalog.tables, foreign_key_pairs(catalog), SelectionRules(mode)
        ).count()
        == count
    )


def test_relationship_inference_covers_selected_tables_and_can_be_disabled(catalog):
    fk_pairs_df = foreign_key_pairs(catalog)
    selected_df = selected_tables(catalog.tables, fk_pairs_df)
    inferred_df = relationship_catalog(catalog, selected_df, fk_pairs_df).filter(
        "kind = 'inferred'"
    )
    assert sorted(rows(inferred_df, "parent_table", "ref_table", "ref_column")) == [
        ("KHKArtikel", "KHKArtikelLieferant", "Artikelnummer"),
        ("KHKArtikel", "KHKArtikelgruppen", "Artikelgruppe"),
        ("KHKArtikelLieferant", "KHKArtikel", "Artikelnummer"),
    ]
    assert collect_row_multiset(
        relationship_catalog(
            catalog, selected_df, fk_pairs_df, InferenceRules(enabled=False)
        ),
        "kind",
    ) == Counter({("declared",): 5})


def test_schema_report_is_sorted_and_lists_skipped_databases(catalog, target):
    rules = DiscoveryRules(expected_tables=("KHKKontokorrent",))
    report = publish_schema_report(
        replace(catalog, unreadable={"Archiv": "offline"}), target, rules
    )

    def read_column(dataset_name: str, column: str) -> list:
        return [
            row[column]
            for row in read_rows_in_file_order(report.paths(dataset_name)[0])
        ]

    assert read_column("Databases", "db_name") == ["Archiv", "Firma"]
    assert read_column("SkippedDatabases", "db_name") == ["Archiv"]
    assert read_column("Tables", "table_name") == [
        "KHKVKBelege",
        "KHKArtikel",
        "KHKKontokorrent",
        "KHKArtikelLieferant",
    ]
    assert read_column("RelevantTables", "row_count") == [1_280_060, 320]
    assert read_column("Columns", "pos") == [*range(1, 10), *range(1, 5), 1]
