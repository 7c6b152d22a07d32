"""Migration jobs that run on a delivered folder or a completed extract."""

from pyspark.sql import DataFrame, SparkSession

from stammwerk.migration import (
    categories,
    decisions,
    delivery,
    harmonisation,
    load_tables,
    numbers,
    scope,
)
from stammwerk.migration.review_lists import summarize_package, publish_review_lists
from stammwerk.migration.successors import resolve_successor_chains
from stammwerk.session import new_scratch_path
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sinks.publication import publish_table
from stammwerk.sources.masterdata import MasterData


def successor_mapping(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish the mapping from each retired article number to its final successor."""
    mapping = resolve_successor_chains(MasterData.open(spark, data_dir).articles)
    return publish_table("successor_mapping", mapping, target, format)


def review_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the reviewer decisions, upsert them into the stored overrides, and return the updated overrides."""
    data = MasterData.open(spark, data_dir)
    target = target or new_scratch_path(spark, "overrides")
    return decisions.merge_decisions(data.decisions, data.articles, target).read(
        decisions.OVERRIDES
    )


def migration_scope(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish the migration list with each article's outcome, exclusion reasons and manual override."""
    data = MasterData.open(spark, data_dir)
    migration_list = scope.build_migration_list(
        data.articles, data.decisions, data.supplier_links, data.sales_prices, data.bom
    )
    return publish_table("migration_list", migration_list, target, format)


def scope_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find excluded articles that a migrating product depends on at any BOM level."""
    data = MasterData.open(spark, data_dir)
    return scope.find_excluded_dependencies(
        scope.determine_migration_scope(data.articles, data.decisions), data.bom
    )


def supplier_partner_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which suppliers must become partners in the target system and which can be dropped."""
    data = MasterData.open(spark, data_dir)
    return scope.classify_suppliers(
        scope.determine_migration_scope(data.articles, data.decisions),
        data.supplier_links,
    )


def number_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the article number ranges in use, to decide which sequences carry over."""
    return numbers.number_ranges(MasterData.open(spark, data_dir).articles)


def number_bridge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Assign sequential IDs to the migrating articles and publish the crosswalk for all old numbers."""
    data = MasterData.open(spark, data_dir)
    crosswalk = numbers.number_bridge(
        numbers.resolve_migration_targets(data.articles, data.decisions)
    )
    return publish_table("number_bridge", crosswalk, target, format)


def part_number_lookup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Publish a lookup table from every known alias of an article to its current article number."""
    data = MasterData.open(spark, data_dir)
    alias_lookup = numbers.build_alias_lookup(
        data.articles, data.supplier_links, resolve_successor_chains(data.articles)
    )
    return publish_table(
        "part_number_lookup",
        alias_lookup.sortWithinPartitions("search_key"),
        target,
        format,
    )


def group_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-group tree with direct and subtree article counts."""
    data = MasterData.open(spark, data_dir)
    return categories.with_article_counts(
        categories.build_group_tree(data.groups), data.articles
    )


def category_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the category load files per tenant: the groups used by ready products, plus their ancestors."""
    data = MasterData.open(spark, data_dir)
    category_rows = load_tables.build_category_rows(
        categories.build_group_tree(data.groups),
        data.groups,
        _get_migrating_products(data),
    )
    return load_tables.publish_load_files(
        category_rows, target or new_scratch_path(spark, "categories"), "left_out"
    )


def supplier_terms_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the purchase terms of the migrating articles as load files per tenant, rejecting invalid terms."""
    data = MasterData.open(spark, data_dir)
    terms = load_tables.build_supplier_term_rows(
        data.supplier_links, _get_migrating_products(data)
    )
    return load_tables.publish_load_files(
        terms, target or new_scratch_path(spark, "supplier-terms"), "rejected"
    )


def product_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the product load files per tenant, writing incomplete products to `held`."""
    data = MasterData.open(spark, data_dir)
    products = load_tables.build_product_rows(
        _get_migrating_products(data),
        categories.build_group_tree(data.groups),
        data.bom,
    )
    return load_tables.publish_load_files(
        products, target or new_scratch_path(spark, "products"), "held"
    )


def bom_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the BOM load files per tenant, rejecting invalid lines."""
    data = MasterData.open(spark, data_dir)
    lines = load_tables.build_bom_rows(
        data.bom, numbers.resolve_migration_targets(data.articles, data.decisions)
    )
    return load_tables.publish_load_files(
        lines, target or new_scratch_path(spark, "bom-lines"), "rejected"
    )


def migration_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    decisions_dir: str | None = None,
) -> DataFrame:
    """Publish all load files as one delivery, checked for referential integrity, and return its control totals."""
    data = MasterData.open(spark, data_dir)
    reviewer_decisions = MasterData.open(spark, decisions_dir or data_dir).decisions
    release = delivery.publish_delivery(
        data,
        reviewer_decisions,
        target or new_scratch_path(spark, "delivery"),
        settings.go_live,
    )
    return release.read(delivery.CONTROL_TOTALS)


def review_package(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decisions_dir: str | None = None,
) -> DataFrame:
    """Publish the eight review lists as CSV from a single snapshot, and return summary statistics for each."""
    data = MasterData.open(spark, data_dir)
    reviewer_decisions = MasterData.open(spark, decisions_dir or data_dir).decisions
    package = publish_review_lists(
        data, reviewer_decisions, target or new_scratch_path(spark, "review-lists")
    )
    return summarize_package(package)


def tenant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the article numbers shared across tenants and flag conflicting attributes."""
    return harmonisation.tenant_conflicts(MasterData.open(spark, data_dir).articles)


def unit_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling of a unit of measure, with a proposed standard spelling."""
    data = MasterData.open(spark, data_dir)
    return harmonisation.summarize_unit_spellings(data.articles, data.supplier_links)


def _get_migrating_products(data: MasterData) -> DataFrame:
    return load_tables.get_migrating_products(data.articles, data.decisions)
