"""Publish the five review reports together from a single snapshot of the data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stammwerk.extract.store import Extract
from stammwerk.operators.lineage import materialize
from stammwerk.reports.articles import format_article_list, enrich_articles
from stammwerk.reports.listings import (
    build_bom_listing,
    build_group_listing,
    build_supplier_listing,
)
from stammwerk.reports.overview import compute_overview_metrics, build_overview_sheet
from stammwerk.session import run_steps_concurrently
from stammwerk.sinks.publication import DraftRelease, Release
from stammwerk.sources.masterdata import MasterData

REPORT_NAMES = (
    "Uebersicht",
    "Artikelstamm",
    "Warengruppen",
    "Stuecklisten",
    "Lieferanten_je_Artikel",
)

# German column headings, grouped by report. Each column name is the lowercased heading with '-' replaced by '_'.
HEADINGS = """
    Kennzahl Wert

    Artikelnummer Bezeichnung1 Bezeichnung2 Matchcode Artikelgruppe Artikelart Stuecklistentyp
    IstVerkaufsartikel IstBestellartikel IstErsatzteil IstVerschleissteil IstFertigungsartikel IstUnterbaugruppe
    IstEinmalartikel Ersatzartikelnummer Hersteller HArtikelnummer Zeichnungsnummer Basismengeneinheit
    Verkaufsmengeneinheit Lagermengeneinheit Lagerfuehrung Chargenpflicht Aktiv Warennummer Ursprungsland
    Warengruppe AnzahlLieferanten HatStueckliste

    Bezeichnung VaterArtikelgruppe Gruppenebene HatUntergruppen AnzahlArtikel

    Vater-Artikel Vater-Bezeichnung Komponente Komponenten-Bezeichnung Menge Sortierung

    Artikel-Bezeichnung Lieferant Lieferanten-Bestellnr Lief-Bezeichnung1 Einzelpreis Rabattsatz
    Mindestbestellmenge Wiederbeschaffungszeit Einkaufsmengeneinheit
""".split()


def with_german_headings(report: DataFrame) -> DataFrame:
    headings = {heading.lower().replace("-", "_"): heading for heading in HEADINGS}
    return report.toDF(*[headings[name] for name in report.columns])


def publish_bundle(
    data: MasterData,
    source_name: str,
    target: str,
    created_at: datetime | None = None,
    format: str = "parquet",
) -> Release:
    """Replace the five reports at `target`. `created_at` appears in the overview header and defaults to now.

    Articles are enriched once and reused for the overview and the article list. The listings are written concurrently.
    """
    articles = data.articles
    groups = data.groups
    links = data.supplier_links
    bom = data.bom
    draft = DraftRelease(articles.sparkSession, target)

    def write_report(name: str, report: DataFrame) -> None:
        draft.write(name, with_german_headings(report), format)

    def write_article_reports() -> None:
        enriched = materialize(enrich_articles(articles, groups, links, bom))
        overview = build_overview_sheet(
            compute_overview_metrics(enriched, groups, links, bom),
            source_name,
            created_at or datetime.now(),
        )
        run_steps_concurrently(
            draft.spark,
            lambda: write_report("Uebersicht", overview),
            lambda: write_report("Artikelstamm", format_article_list(enriched)),
        )

    run_steps_concurrently(
        draft.spark,
        write_article_reports,
        lambda: write_report("Warengruppen", build_group_listing(groups, articles)),
        lambda: write_report("Stuecklisten", build_bom_listing(bom, articles)),
        lambda: write_report(
            "Lieferanten_je_Artikel", build_supplier_listing(links, articles)
        ),
    )
    return draft.publish()


def publish_reports(
    spark: SparkSession,
    extract_path: str,
    target: str,
    created_at: datetime | None = None,
    format: str = "parquet",
) -> Release:
    """Rebuild the reports at `target` from a completed extract, as 'parquet' or as 'csv' for spreadsheets."""
    extract = Extract.open(spark, extract_path)
    return publish_bundle(
        MasterData.from_release(extract.release),
        extract.database,
        target,
        created_at,
        format,
    )
