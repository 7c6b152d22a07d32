"""Data-quality jobs that run on a delivered folder. Jobs that need no catalog also accept a completed extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.catalog.keys import foreign_key_pairs, foreign_keys, unique_keys
from stammwerk.catalog.relationships import inferred_relationships
from stammwerk.catalog.selection import selected_tables
from stammwerk.extract.store import Extract
from stammwerk.quality import articles, cleansing, estimates, keys, profile, quarantine
from stammwerk.session import new_scratch_path
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sinks.publication import get_latest_release
from stammwerk.sources.base import Catalog
from stammwerk.sources.folders import (
    DeliveredFolder,
    to_delivered_name,
    is_delivered_as,
)
from stammwerk.sources.masterdata import ARTICLE_REFERENCES, BUSINESS_TABLES, MasterData

JOIN_KEY_COLUMNS = [
    ("artikel", "artikelgruppe"),
    ("artikellieferant", "artikelnummer"),
    ("artikellieferant", "lieferant"),
    ("artikelstueckliste", "element"),
]


def article_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data-quality issues of each article as a worklist for cleansing."""
    data = MasterData.open(spark, data_dir)
    return articles.find_article_issues(data.articles, data.groups)


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate defect counts by tenant and product group, with subtotals."""
    data = MasterData.open(spark, data_dir)
    return articles.count_defects_by_group(data.articles, data.supplier_links)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Take a reproducible sample of five articles per product group for spot checks."""
    return articles.sample_articles_by_group(
        MasterData.open(spark, data_dir).articles, seed=seed
    )


def orphan_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine rows with no matching article, and list their article numbers with suggested corrections."""
    data = MasterData.open(spark, data_dir)
    target = target or new_scratch_path(spark, "quarantine")
    release = quarantine.quarantine_orphans(
        data.articles, data.tables(ARTICLE_REFERENCES), target
    )
    return release.read(quarantine.ORPHANS)


def cleanse_master_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply safe corrections to references, units and names, publish the tables, and return the change log."""
    tables = MasterData.open(spark, data_dir).tables(cleansing.CLEANSED_TABLES)
    return cleansing.cleanse(
        tables, target or new_scratch_path(spark, "cleansed")
    ).read(cleansing.CHANGE_LOG)


def constraint_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows of the business tables that violate each declared foreign key, in a delivery or an extract."""
    if get_latest_release(spark, data_dir):
        extract = Extract.open(spark, data_dir)
        return keys.audit_constraints(extract.constraints(), extract.tables())
    source = DeliveredFolder(spark, data_dir)
    catalog = source.catalog(settings.database)
    same_db_pairs = foreign_key_pairs(catalog).filter(
        F.col("ref_db_name") == F.col("db_name")
    )
    return keys.audit_constraints(
        foreign_keys(same_db_pairs), _load_business_tables(source, catalog)
    )


def key_uniqueness_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the declared keys of the business tables are unique."""
    source = DeliveredFolder(spark, data_dir)
    catalog = source.catalog(settings.database)
    return keys.audit_unique_keys(
        unique_keys(catalog), _load_business_tables(source, catalog)
    )


def inferred_relationship_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the inferred relationships between business tables against the data."""
    source = DeliveredFolder(spark, data_dir)
    catalog = source.catalog(settings.database)
    selected = selected_tables(
        catalog.tables, foreign_key_pairs(catalog), settings.selection
    )
    inferred = inferred_relationships(
        catalog, selected.filter(is_delivered_as(BUSINESS_TABLES)), settings.inference
    )
    pairs = [
        ((row.parent_table, row.parent_column), (row.ref_table, row.ref_column))
        for row in inferred.collect()
    ]
    return profile.check_relationships(
        spark, _load_business_tables(source, catalog), pairs
    )


def column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every business column for completeness, cardinality and strings that exceed the declared length."""
    catalog = DeliveredFolder(spark, data_dir).catalog(settings.database)
    declared_columns = catalog.tables.filter(is_delivered_as(BUSINESS_TABLES)).join(
        catalog.columns, "object_id"
    )
    max_lengths = {
        (to_delivered_name(table), column.lower()): max_len
        for table, column, max_len in declared_columns.select(
            "table_name", "column_name", "max_len"
        ).collect()
    }
    return profile.profile_columns(
        spark, MasterData.open(spark, data_dir).tables(), max_lengths
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every business column to identify candidate keys and constant columns."""
    return estimates.estimate_column_cardinality(
        spark, MasterData.open(spark, data_dir).tables()
    )


def approx_value_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string columns whose values are contained in another column, regardless of column names."""
    return estimates.find_inclusion_dependencies(
        spark, MasterData.open(spark, data_dir).tables()
    )


def frequent_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys among components, suppliers, articles and product groups."""
    tables = MasterData.open(spark, data_dir).tables(
        {table for table, _ in JOIN_KEY_COLUMNS}
    )
    return estimates.find_frequent_keys(tables, JOIN_KEY_COLUMNS)


def _load_business_tables(
    source: DeliveredFolder, catalog: Catalog
) -> dict[str, DataFrame]:
    """Load the business tables, keyed by their catalog names."""
    names = (
        catalog.tables.filter(is_delivered_as(BUSINESS_TABLES))
        .select("table_name")
        .collect()
    )
    return {name: source.table(to_delivered_name(name)) for (name,) in names}
