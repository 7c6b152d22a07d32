"""Publish all load tables as one delivery, built from a single snapshot and checked for referential integrity."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.errors import BrokenReferenceError
from stammwerk.migration import load_tables, numbers
from stammwerk.migration.categories import build_group_tree
from stammwerk.migration.load_tables import READY, is_ready
from stammwerk.migration.scope import classify_suppliers
from stammwerk.operators.frames import union_by_name, sum_or_zero
from stammwerk.operators.graph import strong_components, within
from stammwerk.operators.joins import lookup_join, anti_join
from stammwerk.operators.lineage import materialize
from stammwerk.purchasing.prices import get_prices_as_of
from stammwerk.purchasing.suppliers import select_cheapest_offers
from stammwerk.session import run_concurrently, run_steps_concurrently
from stammwerk.sinks.publication import DraftRelease, Release
from stammwerk.sources.masterdata import (
    ARTICLE_KEY,
    BUSINESS_TABLES,
    TENANT,
    MasterData,
    join_keys_to_article,
)

# Tables in load order, each mapped to the column summed for its control total.
LOAD_TABLES = {
    "categories": None,
    "partners": None,
    "products": None,
    "default_suppliers": "net_price",
    "sales_prices": "einzelpreis",
    "bom_lines": "menge",
}
# Foreign keys: (table, column) -> (referenced table, referenced column).
REFERENCES = {
    ("categories", "parent_group"): ("categories", "artikelgruppe"),
    ("products", "category"): ("categories", "category"),
    ("default_suppliers", "lieferant"): ("partners", "lieferant"),
    ("default_suppliers", "artikelnummer"): ("products", "artikelnummer"),
    ("sales_prices", "artikelnummer"): ("products", "artikelnummer"),
    ("bom_lines", "stueckliste"): ("products", "artikelnummer"),
    ("bom_lines", "component"): ("products", "artikelnummer"),
}
# Product columns that the other load tables need but that are not part of the product load file.
PRODUCT_ATTRIBUTES = ("artikelgruppe", "migrieren")
NUMBER_BRIDGE = "number_bridge"
CONTROL_TOTALS = "control_totals"


def publish_delivery(
    data: MasterData,
    decisions: DataFrame,
    target: str,
    go_live: date,
    format: str = "csv",
) -> Release:
    """Atomically replace the delivery at `target`.

    For each of `LOAD_TABLES`, ready rows are partitioned by tenant and all other rows go to `<table>_held` with a
    `reason`. The delivery also includes `number_bridge` and `control_totals`. The files are read back and checked
    for referential integrity before anything is published.
    """
    spark = decisions.sparkSession
    data.require(BUSINESS_TABLES)
    (products, tree), routes = run_steps_concurrently(
        spark,
        lambda: _materialize_products_and_tree(data, decisions),
        lambda: numbers.resolve_migration_targets(data.articles, decisions),
    )
    draft = DraftRelease(spark, target)
    builders = _get_table_builders(data, products, tree, routes, go_live)

    def write_table(name: str) -> None:
        df = builders[name]()
        draft.write(
            name, df.filter(is_ready()).drop("status"), format, partition_by=TENANT
        )
        draft.write(
            f"{name}_held",
            df.filter(~is_ready()).withColumnRenamed("status", "reason"),
            format,
        )

    run_steps_concurrently(
        spark,
        lambda: run_concurrently(spark, write_table, reversed(LOAD_TABLES)),
        lambda: draft.write(NUMBER_BRIDGE, numbers.number_bridge(routes), format),
    )
    run_steps_concurrently(
        spark,
        lambda: check_references({name: draft.read(name) for name in LOAD_TABLES}),
        lambda: draft.write(
            CONTROL_TOTALS,
            _compute_control_totals(draft, products.select(*TENANT).distinct()),
            format,
        ),
    )
    return draft.publish()


def check_references(tables: Mapping[str, DataFrame]) -> None:
    """Raise if a load table references a category, supplier or product that is not loaded for the same tenant."""
    orphans = union_by_name(
        anti_join(
            tables[table].dropna(subset=column),
            tables[ref_table],
            within(TENANT, **{column: ref_column}),
        ).select(F.lit(f"{table}.{column}").alias("reference"))
        for (table, column), (ref_table, ref_column) in REFERENCES.items()
    )
    if counts := dict(sorted(orphans.groupBy("reference").count().collect())):
        raise BrokenReferenceError(
            f"These load files name things that are not loaded, in so many rows: {counts}"
        )


def _materialize_products_and_tree(
    data: MasterData, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the products and group tree. Product rows are built first, while still partitioned by article."""
    tree = materialize(build_group_tree(data.groups))
    migrating = load_tables.get_migrating_products(data.articles, decisions)
    return (
        materialize(
            load_tables.build_product_rows(
                migrating, tree, data.bom, PRODUCT_ATTRIBUTES
            )
        ),
        tree,
    )


def _get_table_builders(
    data: MasterData,
    products: DataFrame,
    tree: DataFrame,
    routes: DataFrame,
    go_live: date,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per load table. Each produces materialized rows whose `status` is 'ready' or a hold reason."""
    inherited_status = (
        F.when(is_ready(), READY).otherwise("held_product").alias("status")
    )
    product_status = products.select(*ARTICLE_KEY, inherited_status)
    detailed_status = (
        F.when(is_ready(), READY)
        .when(F.col("product_name").isNull(), "no_name")
        .otherwise("no_number")
    )
    partners = classify_suppliers(products, data.supplier_links).filter(
        F.col("verdict") != "drop"
    )
    offers = select_cheapest_offers(data.supplier_links, products)
    prices = get_prices_as_of(go_live, products, data.sales_prices, data.supplier_links)
    return {
        "categories": lambda: materialize(
            load_tables.build_category_rows(tree, data.groups, products)
        ),
        "partners": lambda: materialize(partners.withColumn("status", F.lit(READY))),
        "products": lambda: products.drop(*PRODUCT_ATTRIBUTES).withColumn(
            "status", detailed_status
        ),
        "default_suppliers": lambda: materialize(
            lookup_join(offers, product_status, ARTICLE_KEY, "inner")
        ),
        "sales_prices": lambda: materialize(
            lookup_join(prices, product_status, ARTICLE_KEY, "inner")
        ),
        "bom_lines": lambda: _hold_cyclic_lines(
            _propagate_product_holds(data.bom, routes, products)
        ),
    }


def _propagate_product_holds(
    bom: DataFrame, routes: DataFrame, products: DataFrame
) -> DataFrame:
    """Materialize the BOM lines, holding those whose assembly or component is held.

    `is_nested` flags ready lines whose component has its own BOM.
    """
    product_flags = products.select(
        *ARTICLE_KEY, (~is_ready()).alias("is_held"), "has_bom"
    ).filter("is_held OR has_bom")
    flagged_routes = materialize(
        lookup_join(
            routes, product_flags, join_keys_to_article("target_number")
        ).fillna(False, ["is_held", "has_bom"])
    )
    has_held_product = F.col("stueckliste_is_held") | F.col("component_is_held")
    return materialize(
        load_tables.build_bom_rows(bom, flagged_routes, ["is_held", "has_bom"])
        .withColumn(
            "status",
            F.when(is_ready() & has_held_product, "held_product").otherwise(
                F.col("status")
            ),
        )
        .withColumn("is_nested", is_ready() & F.col("component_has_bom"))
        .drop(
            "stueckliste_is_held",
            "stueckliste_has_bom",
            "component_is_held",
            "component_has_bom",
        )
    )


def _hold_cyclic_lines(lines: DataFrame) -> DataFrame:
    """Hold BOM lines on a cycle, i.e. those whose assembly and component share a strongly connected component.

    Only nested lines can be cyclic, so the many leaf lines skip the joins and are not materialized again.
    """
    nested, non_nested = (
        lines.filter(F.col("is_nested") == is_nested).drop("is_nested")
        for is_nested in (True, False)
    )
    edges = nested.select(
        *TENANT, F.col("stueckliste").alias("src"), F.col("component").alias("dst")
    )
    scc_labels = materialize(
        strong_components(edges, TENANT).select(*TENANT, "node", "component")
    )
    for endpoint in ("stueckliste", "component"):
        nested = lookup_join(
            nested,
            scc_labels.toDF(*TENANT, endpoint, f"{endpoint}_tangle"),
            [*TENANT, endpoint],
        )
    status = F.when(
        F.col("stueckliste_tangle") == F.col("component_tangle"), "cycle"
    ).otherwise(F.col("status"))
    return non_nested.union(
        materialize(nested.withColumn("status", status).select(*non_nested.columns))
    )


def _compute_control_totals(draft: DraftRelease, tenants: DataFrame) -> DataFrame:
    """Compute ready and held row counts and the sum over ready rows per tenant and table, from the written files."""

    def compute_table_totals(load_order: int, name: str) -> DataFrame:
        sum_column = LOAD_TABLES[name]
        amount = (
            (F.col(sum_column) if sum_column else F.lit(None))
            .cast("decimal(38,4)")
            .alias("amount")
        )
        df = draft.read(name).select(*TENANT, F.lit(True).alias("ready"), amount)
        for other_df in (
            draft.read(f"{name}_held").select(*TENANT, F.lit(False).alias("ready")),
            tenants,
        ):
            df = df.unionByName(other_df, allowMissingColumns=True)
        return df.groupBy(*TENANT).agg(
            F.lit(load_order).alias("load_order"),
            F.lit(name).alias("load_table"),
            F.count_if("ready").alias("ready_rows"),
            F.count_if(~F.col("ready")).alias("held_rows"),
            (sum_or_zero("amount") if sum_column else F.sum("amount")).alias(
                "control_total"
            ),
        )

    return union_by_name(
        compute_table_totals(*entry) for entry in enumerate(LOAD_TABLES, 1)
    ).join(tenants, TENANT, "left_semi")
