"""Load tables for the target system, split into rows that are ready to load and rows that need review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.flags import is_set
from stammwerk.functions.text import empty_to_null, is_blank, strip
from stammwerk.migration.categories import group_path, sum_over_subtrees
from stammwerk.migration.scope import (
    is_migrating,
    determine_migration_scope,
    with_bom_flag,
)
from stammwerk.operators.graph import within
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.purchasing.prices import has_valid_discount, has_valid_price
from stammwerk.session import run_steps_concurrently
from stammwerk.sinks.publication import DraftRelease
from stammwerk.sources.masterdata import ARTICLE_KEY, GROUP_KEY, TENANT

READY = "ready"
TERM_KEY = [*ARTICLE_KEY, "lieferant", "mindestbestellmenge", "einkaufsmengeneinheit"]


def is_ready() -> Column:
    return F.col("status") == READY


def get_migrating_products(articles: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one product per migrating article under its original number, 'held' if its name or number is blank."""
    aggregations = {
        "product_name": empty_to_null(strip(F.min("bezeichnung1"))),
        "artikelart": F.min("artikelart"),
        "artikelgruppe": F.min("artikelgruppe"),
        "sellable": F.max(is_set("istverkaufsartikel")),
        "purchasable": F.max(is_set("istbestellartikel")),
    }
    status = F.when(
        F.col("product_name").isNull() | is_blank("artikelnummer"), "held"
    ).otherwise(READY)
    return (
        determine_migration_scope(articles, decisions, **aggregations)
        .filter(is_migrating())
        .withColumn("status", status)
    )


def build_product_rows(
    products: DataFrame,
    tree: DataFrame,
    bom: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Map the output of `get_migrating_products` to the target schema, appending `passthrough_columns`."""
    categories = tree.select(*GROUP_KEY, group_path().alias("category"))
    article_type = F.col("artikelart")
    return lookup_join(with_bom_flag(products, bom), categories, GROUP_KEY).select(
        *ARTICLE_KEY,
        "product_name",
        F.when(article_type == 1, "service")
        .when(article_type == 2, "combination")
        .otherwise("goods")
        .alias("product_type"),
        *[
            "sellable",
            "purchasable",
            "has_bom",
            "category",
            "status",
            *passthrough_columns,
        ],
    )


def build_category_rows(
    tree: DataFrame, groups: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one category per product group, with the count of ready `products` in its subtree.

    Categories must be loaded in ascending `depth` order. Groups with status 'cycle' cannot be loaded, and 'unused'
    groups can be skipped. A missing name falls back to the group code.
    """
    product_counts = products.filter(is_ready()).groupBy(*GROUP_KEY).count()
    names = groups.groupBy(*GROUP_KEY).agg(
        F.min(empty_to_null(strip("bezeichnung"))).alias("name")
    )
    status = (
        F.when(F.col("lineage").isNull(), "cycle")
        .when(F.col("products").isNull(), "unused")
        .otherwise(READY)
    )
    return (
        tree.join(
            sum_over_subtrees(
                tree.join(product_counts, GROUP_KEY), "count", "products"
            ),
            GROUP_KEY,
            "left",
        )
        .join(names, GROUP_KEY)
        .select(
            *GROUP_KEY,
            group_path().alias("category"),
            F.coalesce("name", "artikelgruppe").alias("category_name"),
            "parent_group",
            F.array_size("lineage").alias("depth"),
            F.coalesce("products", F.lit(0)).alias("products"),
            status.alias("status"),
        )
    )


def build_supplier_term_rows(
    supplier_links: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the deduplicated purchase terms of the migrating products. `status` is 'ready' or a rejection reason.

    Ready terms belong to a ready product and are unique on `TERM_KEY`: otherwise valid terms that share a key are all
    marked 'conflicting_terms'. A retired article's terms are not moved to its successor, which is a different product.
    """
    rejection_reason = (
        F.when(is_blank("lieferant"), "no_supplier")
        .when(~F.coalesce(has_valid_price(), F.lit(False)), "no_price")
        .when(~has_valid_discount(), "bad_discount")
        .when(~is_ready(), "held_product")
    )
    terms = lookup_join(
        supplier_links.distinct(),
        products.select(*ARTICLE_KEY, "status"),
        ARTICLE_KEY,
        "inner",
    )
    terms = materialize(terms.withColumn("status", rejection_reason.otherwise(READY)))
    duplicate_keys = (
        terms.filter(is_ready())
        .groupBy(*TERM_KEY)
        .agg(F.count("*").alias("_rivals"))
        .filter(F.col("_rivals") > 1)
    )
    status = F.when(
        is_ready() & F.col("_rivals").isNotNull(), "conflicting_terms"
    ).otherwise(F.col("status"))
    return (
        lookup_join(terms, duplicate_keys, TERM_KEY, nulls_match=True)
        .withColumn("status", status)
        .drop("_rivals")
    )


def build_bom_rows(
    bom: DataFrame, routes: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Build the BOM lines of migrating assemblies, replacing retired components and merging duplicate components.

    `attributes` are columns of `routes` that describe the target article. Each is added as `stueckliste_<attribute>`
    and `component_<attribute>` to avoid further joins. The assembly is joined last with a regular join, so that the
    aggregation can reuse its partitioning.
    """

    def prefix_attributes(endpoint: str) -> list[Column]:
        return [
            F.col(attribute).alias(f"{endpoint}_{attribute}")
            for attribute in attributes
        ]

    migrating = routes.filter(F.col("route") == "self")
    assemblies = migrating.select(
        "mandant",
        F.col("old_number").alias("stueckliste"),
        *prefix_attributes("stueckliste"),
    )
    components = routes.select(
        "mandant", "old_number", "target_number", *prefix_attributes("component")
    )
    passthrough_columns = [
        f"{endpoint}_{attribute}"
        for endpoint in ("stueckliste", "component")
        for attribute in attributes
    ]
    target = F.col("target_number")
    element = F.col("element")
    status = (
        F.when(target.isNull(), "no_target")
        .when(target == F.col("stueckliste"), "self_reference")
        .when(F.col("menge") > 0, READY)
        .otherwise("bad_quantity")
    )
    return (
        lookup_join(bom, components, within(TENANT, element="old_number"))
        .withColumns(
            {
                "component": F.coalesce(target, element),
                "status": status,
                "is_replaced": target != element,
            }
        )
        .join(assemblies, ["mandant", "stueckliste"])
        .groupBy("mandant", "stueckliste", "component", "status", *passthrough_columns)
        .agg(
            F.sum("menge").alias("menge"),
            F.min("sortierung").alias("sortierung"),
            F.count("*").alias("line_count"),
            F.count_if("is_replaced").alias("replaced_lines"),
        )
    )


def publish_load_files(
    df: DataFrame, target: str, reject_table: str, format: str = "csv"
) -> DataFrame:
    """Replace the load files at `target`: a `ready` table partitioned by tenant, and `reject_table` for all other rows.

    Returns all rows, materialized once. They are not shuffled by tenant, so a large tenant is written in parallel.
    """
    df = materialize(df)
    draft = DraftRelease(df.sparkSession, target)
    run_steps_concurrently(
        df.sparkSession,
        lambda: draft.write(
            READY, df.filter(is_ready()).drop("status"), format, partition_by=TENANT
        ),
        lambda: draft.write(reject_table, df.filter(~is_ready()), format),
    )
    draft.publish()
    return df
