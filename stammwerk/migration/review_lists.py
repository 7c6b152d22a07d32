"""Export the eight lists that business users review in a spreadsheet to validate a migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.bom.structure import direct_where_used
from stammwerk.duplicates.candidates import find_shared_codes
from stammwerk.migration.categories import build_group_tree, with_article_counts
from stammwerk.migration.numbers import number_ranges
from stammwerk.migration.scope import build_migration_list
from stammwerk.migration.successors import resolve_successor_chains
from stammwerk.operators.frames import quoted, union_by_name
from stammwerk.purchasing.prices import compute_price_coverage
from stammwerk.purchasing.suppliers import summarize_suppliers
from stammwerk.session import run_concurrently
from stammwerk.sinks.publication import DraftRelease, Release
from stammwerk.sources.masterdata import BUSINESS_TABLES, MasterData


def publish_review_lists(
    data: MasterData, decisions: DataFrame, target: str
) -> Release:
    """Replace the package at `target` with the eight review lists as CSV. Empty lists still get a header row.

    All source tables are opened up front, so that every list reflects the same snapshot.
    """
    data.require(BUSINESS_TABLES)
    articles = data.articles
    links = data.supplier_links
    builders = {
        "Artikelnummern_Mapping": lambda: resolve_successor_chains(articles),
        "Migrationsliste": lambda: build_migration_list(
            articles, decisions, links, data.sales_prices, data.bom
        ),
        "Verwendungsnachweis": lambda: direct_where_used(data.bom, articles),
        "Preise_Vollstaendigkeit": lambda: compute_price_coverage(
            articles, data.sales_prices, links
        ),
        "Lieferanten": lambda: summarize_suppliers(links),
        "Warengruppen": lambda: with_article_counts(
            build_group_tree(data.groups), articles
        ),
        "Duplikate_Kandidaten": lambda: find_shared_codes(articles),
        "Nummernkreise": lambda: number_ranges(articles),
    }
    draft = DraftRelease(articles.sparkSession, target)
    run_concurrently(
        draft.spark, lambda name: draft.write(name, builders[name](), "csv"), builders
    )
    return draft.publish(reading_order=list(builders))


def summarize_package(package: Release) -> DataFrame:
    """Read back each list and return its position, row count, column count and null count."""

    def summarize_list(pos: int, name: str) -> DataFrame:
        df = package.read(name)
        return df.agg(
            F.lit(pos).alias("pos"),
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            sum(F.count_if(quoted(column).isNull()) for column in df.columns).alias(
                "empty_values"
            ),
        )

    return union_by_name(
        summarize_list(*entry)
        for entry in enumerate(package.properties["reading_order"], 1)
    )
