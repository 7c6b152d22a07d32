"""Supplier and price jobs on a delivered folder or a completed extract."""

from pyspark.sql import DataFrame, SparkSession

from stammwerk.purchasing import prices, suppliers
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sources.masterdata import MasterData


def price_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the articles that lack a purchase price, a sales price or both."""
    data = MasterData.open(spark, data_dir)
    return prices.compute_price_coverage(
        data.articles, data.sales_prices, data.supplier_links
    )


def cutover_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the sales prices that are valid at go-live, with their margins."""
    data = MasterData.open(spark, data_dir)
    return prices.get_prices_as_of(
        settings.go_live, data.articles, data.sales_prices, data.supplier_links
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase prices that are off by an order of magnitude, such as prices entered per 100 units."""
    return prices.price_outliers(MasterData.open(spark, data_dir).supplier_links)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase price quantiles per product group."""
    data = MasterData.open(spark, data_dir)
    return prices.estimate_price_quantiles(data.articles, data.supplier_links)


def supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's articles, prices and minimum orders."""
    return suppliers.summarize_suppliers(
        MasterData.open(spark, data_dir).supplier_links
    )


def preferred_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each article's cheapest supplier after discount as its default supplier."""
    data = MasterData.open(spark, data_dir)
    return suppliers.select_cheapest_offers(data.supplier_links, data.articles)


def supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of suppliers whose product ranges largely overlap, as candidates for merging."""
    return suppliers.find_overlapping_suppliers(
        MasterData.open(spark, data_dir).supplier_links
    )
