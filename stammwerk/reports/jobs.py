"""Report jobs that run on a delivered folder or a completed extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.articles import current_rows
from stammwerk.operators.frames import get_table_shapes
from stammwerk.reports import articles, bundle, listings, overview
from stammwerk.session import new_scratch_path
from stammwerk.sinks.publication import publish_table
from stammwerk.sources.masterdata import MasterData

SPREADSHEET_COLUMNS = "mandant artikelnummer bezeichnung1 artikelgruppe ursprungsland aktiv gewicht langtext".split()


def article_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every article row with readable flags, its group name, its supplier count and a BOM flag."""
    return articles.format_article_list(
        _get_enriched_articles(MasterData.open(spark, data_dir))
    )


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 summary and data-quality metrics for the article data."""
    data = MasterData.open(spark, data_dir)
    return overview.compute_overview_metrics(
        _get_enriched_articles(data), data.groups, data.supplier_links, data.bom
    )


def group_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product groups with their article counts, largest first."""
    data = MasterData.open(spark, data_dir)
    return listings.build_group_listing(data.groups, data.articles)


def bom_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the single-level bills of materials with assembly and component names."""
    data = MasterData.open(spark, data_dir)
    return listings.build_bom_listing(data.bom, data.articles)


def supplier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each article's suppliers with their part numbers, prices and purchasing terms."""
    data = MasterData.open(spark, data_dir)
    return listings.build_supplier_listing(data.supplier_links, data.articles)


def dedupe_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles, keeping the most recently modified row per key."""
    return current_rows(
        MasterData.open(spark, data_dir).articles,
        ["bezeichnung1", "artikelgruppe", "aktiv"],
    )


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Publish the five review reports and return their row and column counts."""
    data = MasterData.open(spark, data_dir)
    release = bundle.publish_bundle(
        data, data.origin, target or new_scratch_path(spark, "reports"), created_at
    )
    shapes = get_table_shapes(
        spark, {name: release.read(name) for name in bundle.REPORT_NAMES}
    )
    return shapes.select(
        F.array_position(F.lit(list(bundle.REPORT_NAMES)), F.col("table_name"))
        .cast("int")
        .alias("pos"),
        F.col("table_name").alias("report"),
        "row_count",
        "column_count",
    )


def review_csv_roundtrip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the articles as CSV for spreadsheet users, and read the files back."""
    export_df = MasterData.open(spark, data_dir).articles.select(*SPREADSHEET_COLUMNS)
    return publish_table("Artikel", export_df, target, "csv")


def _get_enriched_articles(data: MasterData) -> DataFrame:
    return articles.enrich_articles(
        data.articles, data.groups, data.supplier_links, data.bom
    )
