"""Tests for the review reports, using synthetic tables and manually computed expected results."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stammwerk.errors import MissingColumnError, MissingInputError
from stammwerk.reports import bundle, listings
from stammwerk.reports.articles import format_article_list, enrich_articles
from stammwerk.sources.masterdata import MasterData
from tests.support import (
    collect_row_multiset,
    recorded_plans,
    read_rows_in_file_order,
    measure_shuffle,
)

ARTICLES = [
    (1, "A1", "Kompressor", "G1", -1, -1, 0, -1),
    (1, "A2", "Filter", "G1", 1, 0, -1, 0),
    (1, " 9991", "\t", "G9", 0, None, None, None),
    (1, "A4", None, None, None, -1, 0, -1),
    (1, "A5", "Ventil", "G2", 0, 0, -1, -1),
    (2, "A1", "Trockner", "G1", -1, 0, 0, -1),
]
GROUPS = [
    (1, "G1", "Anlagen"),
    (1, "G1", "Anlagen alt"),
    (1, "G2", None),
    (1, "G3", "Leer"),
    (1, None, "Ohne Code"),
    (2, "G1", "Geraete"),
]
SUPPLIER_LINKS = [
    (1, "ZZ", "L3"),
    (1, "A1", None),
    (1, "A1", "L1"),
    (1, "A1", "L1"),
    (1, "A2", "L1"),
]
BOM = [(1, "QQ", "A5", 4, 10), (1, "A1", "A2", 2, 10), (1, "A1", "XX", 1, None)]


@pytest.fixture(scope="module")
def data(frame) -> MasterData:
    def make_loader(schema: str, rows: list, null_columns: str = ""):
        return lambda: frame(schema, rows).select(
            "*",
            *[F.lit(None).cast("string").alias(name) for name in null_columns.split()],
        )

    loaders = {
        "artikel": make_loader(
            "Mandant int, Artikelnummer string, Bezeichnung1 string, Artikelgruppe string, IstVerkaufsartikel int, "
            "IstBestellartikel int, IstErsatzteil int, Aktiv int",
            ARTICLES,
            "Unwanted",
        ),
        "artikelgruppen": make_loader(
            "mandant int, artikelgruppe string, bezeichnung string",
            GROUPS,
            "vaterartikelgruppe gruppenebene hatuntergruppen",
        ),
        "artikellieferant": make_loader(
            "mandant int, artikelnummer string, lieferant string",
            SUPPLIER_LINKS,
            "bestellnummer bezeichnung1 einzelpreis rabattsatz mindestbestellmenge wiederbeschaffungszeit "
            "einkaufsmengeneinheit",
        ),
        "artikelstueckliste": make_loader(
            "mandant int, stueckliste string, element string, menge int, sortierung int",
            BOM,
        ),
    }
    return MasterData(loaders, "Firma")


@pytest.fixture(scope="module")
def written(data, tmp_path_factory):
    """Publish the report bundle and return a function that reads a report's rows in file order."""
    release = bundle.publish_bundle(
        data,
        "Firma",
        str(tmp_path_factory.mktemp("reports")),
        datetime(2026, 9, 1, 14, 5),
    )

    def read_report(report: str, *columns: str) -> list:
        rows = read_rows_in_file_order(release.paths(report)[0])
        return (
            [tuple(row[column] for column in columns) for row in rows]
            if columns
            else rows
        )

    return read_report


def test_overview(written):
    rows = written("Uebersicht", "Kennzahl", "Wert")
    assert rows[:4] == [
        ("Quelle: Firma", ""),
        ("Erstellt: 01.09.2026 14:05", ""),
        ("", ""),
        ("Gesamtzahl Artikel", "6"),
    ]
    assert [int(value) for _, value in rows[3:]] == [
        6,
        3,
        2,
        1,
        2,
        2,
        0,
        0,
        0,
        1,
        2,
        1,
        2,
        2,
        1,
        5,
        5,
        3,
    ]


def test_article_list_selects_available_report_columns(written):
    assert " ".join(written("Artikelstamm")[0]) == (
        "Artikelnummer Bezeichnung1 Artikelgruppe IstVerkaufsartikel IstBestellartikel IstErsatzteil Aktiv "
        "Warengruppe AnzahlLieferanten HatStueckliste"
    )
    columns = [
        "Artikelnummer",
        "Aktiv",
        "Warengruppe",
        "AnzahlLieferanten",
        "HatStueckliste",
    ]
    assert Counter(written("Artikelstamm", *columns)) == Counter(
        [
            ("A1", "Ja", "Anlagen", 3, "Ja"),
            ("A2", "Nein", "Anlagen", 1, "Nein"),
            (" 9991", "", None, 0, "Nein"),
            ("A4", "Ja", "Ohne Code", 0, "Nein"),
            ("A5", "Ja", None, 0, "Nein"),
            ("A1", "Ja", "Geraete", 0, "Nein"),
        ]
    )


def test_article_list_can_include_tenant_column(data):
    enriched = enrich_articles(
        data.articles, data.groups, data.supplier_links, data.bom
    )
    assert format_article_list(enriched, keep_tenant=True).columns == [
        "mandant",
        *format_article_list(enriched).columns,
    ]


def test_group_counts_span_tenants_and_sort_descending(written):
    assert written("Warengruppen", "AnzahlArtikel") == [
        (3,),
        (3,),
        (3,),
        (1,),
        (0,),
        (0,),
    ]


def test_groups_can_be_counted_per_tenant(data):
    counts = listings.build_group_listing(
        data.groups, data.articles, per_tenant=True
    ).filter("artikelgruppe = 'G1'")
    assert collect_row_multiset(counts, "anzahlartikel") == Counter([(2,), (2,), (1,)])


def test_bom_listing_keeps_orphans_and_sorts_nulls_first(written):
    assert written(
        "Stuecklisten",
        "Vater-Artikel",
        "Vater-Bezeichnung",
        "Komponente",
        "Komponenten-Bezeichnung",
    ) == [
        ("A1", "Kompressor", "XX", None),
        ("A1", "Kompressor", "A2", "Filter"),
        ("QQ", None, "A5", "Ventil"),
    ]


def test_bom_listing_fans_out_on_duplicate_article_keys(data, frame):
    duplicates = frame(
        "mandant int, artikelnummer string, bezeichnung1 string",
        [(1, "A1", None), (1, "A2", "Filter")],
    )
    articles = data.articles.select(*duplicates.columns).union(duplicates)
    listing = listings.build_bom_listing(data.bom.filter("element = 'A2'"), articles)
    names = collect_row_multiset(
        listing, "vater_bezeichnung", "komponenten_bezeichnung"
    )
    assert names == {("Kompressor", "Filter"): 2, (None, "Filter"): 2}


def test_bundle_enriches_once_and_builds_bom_listing_from_single_scan(
    spark, erp_dir, target
):
    with recorded_plans() as plans:
        bundle.publish_bundle(MasterData.open(spark, erp_dir), "Firma", target)
    assert sum("is_bom_line" in plan for plan in plans) == 1
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("element#" in scan for scan in scans) == 1
    assert not [plan for plan in plans if "explode(array(stueckliste" in plan]


def test_supplier_listing_keeps_orphans_and_sorts_nulls_last(written):
    assert written("Lieferanten_je_Artikel", "Artikel-Bezeichnung", "Lieferant") == [
        ("Kompressor", "L1"),
        ("Kompressor", "L1"),
        ("Kompressor", None),
        ("Filter", "L1"),
        (None, "L3"),
    ]


def test_listings_share_shuffle_between_name_lookup_and_sort(spark, data):
    articles = spark.range(100).selectExpr(
        "1 AS mandant", "string(id) AS artikelnummer", "'Name' AS bezeichnung1"
    )

    def generate_large_df(template_df):
        synthetic_columns = {
            name: (F.col("id") % 100).cast("string") for name in template_df.columns
        } | {"mandant": F.lit(1)}
        return spark.range(0, 20_000, 1, 2).withColumns(synthetic_columns)

    bom_shuffle = measure_shuffle(
        spark,
        lambda: listings.build_bom_listing(
            generate_large_df(data.bom), articles
        ).collect(),
    )
    supplier_shuffle = measure_shuffle(
        spark,
        lambda: listings.build_supplier_listing(
            generate_large_df(data.supplier_links), articles
        ).collect(),
    )
    assert (bom_shuffle["rows"] // 20_000, supplier_shuffle["rows"] // 20_000) == (2, 1)


@pytest.mark.parametrize(
    "column", ["mandant", "artikelnummer", "artikelgruppe", "bezeichnung1"]
)
def test_missing_column_error_includes_column_name(data, column):
    with pytest.raises(MissingColumnError, match=column):
        enrich_articles(
            data.articles.drop(column), data.groups, data.supplier_links, data.bom
        )


def test_reports_require_completed_extract(spark, tmp_path, target):
    with pytest.raises(MissingInputError, match="no finished extract"):
        bundle.publish_reports(spark, str(tmp_path), target)
