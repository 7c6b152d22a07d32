"""Selection of a database's master-data tables by name and foreign-key reachability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.catalog.keys import foreign_key_pairs
from stammwerk.functions.text import contains_any, starts_with_any
from stammwerk.operators.graph import both_directions, hop_distances
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.settings import DEFAULTS, SelectionRules
from stammwerk.sources.base import Catalog

DATABASE = ["db_name"]


def entity_closure(
    tables: DataFrame, fk_pairs: DataFrame, rules: SelectionRules = DEFAULTS.selection
) -> DataFrame:
    """Return the tables reachable from a seed table via foreign keys in either direction, with the distance in `hops`.

    Each `node` is a lowercase table name within one database, regardless of schema.
    """
    nodes = tables.select("db_name", F.lower("table_name").alias("node"))
    seeds = nodes.filter(
        contains_any(F.col("node"), _lowercase_names(rules.seed_keywords))
    )
    edges = fk_pairs.filter(F.col("db_name") == F.col("ref_db_name")).select(
        "db_name",
        F.lower("parent_table").alias("src"),
        F.lower("ref_table").alias("dst"),
    )
    return hop_distances(both_directions(edges, DATABASE), seeds, DATABASE)


def explain_selection(
    tables: DataFrame, fk_pairs: DataFrame, rules: SelectionRules = DEFAULTS.selection
) -> DataFrame:
    """Flag whether the 'khk' and 'entities' modes select each table, and add the `reason` for the latter.

    Exclusions are applied after computing the closure, so tables reachable only via an excluded one are still selected.
    """
    table_name = F.col("node")
    is_excluded = contains_any(
        table_name, _lowercase_names(rules.excluded_fragments)
    ) | starts_with_any(table_name, _lowercase_names(rules.excluded_prefixes))
    reason = (
        F.when(table_name.isin(_lowercase_names(rules.extra_tables)), "extra")
        .when(F.col("hops").isNull(), "unrelated")
        .when(is_excluded, "excluded")
        .when(F.col("hops") == 0, "seed")
        .otherwise("linked")
    )
    with_hops = lookup_join(
        tables.withColumn("node", F.lower("table_name")),
        entity_closure(tables, fk_pairs, rules),
        ["db_name", "node"],
    )
    return with_hops.withColumn("reason", reason).select(
        *tables.columns,
        _is_khk_table().alias("in_khk"),
        F.col("reason").isin("extra", "seed", "linked").alias("in_entities"),
        "reason",
    )


def selected_tables(
    tables: DataFrame, fk_pairs: DataFrame, rules: SelectionRules = DEFAULTS.selection
) -> DataFrame:
    """Filter `tables` according to the configured selection mode."""
    if rules.mode == "entities":
        return (
            explain_selection(tables, fk_pairs, rules)
            .filter("in_entities")
            .select(*tables.columns)
        )
    return tables.filter(_is_khk_table()) if rules.mode == "khk" else tables


def materialize_selection(
    catalog: Catalog, rules: SelectionRules = DEFAULTS.selection
) -> tuple[DataFrame, DataFrame]:
    """Return the selected tables and foreign-key pairs, both materialized for jobs that read them repeatedly."""
    fk_pairs = materialize(foreign_key_pairs(catalog))
    return materialize(selected_tables(catalog.tables, fk_pairs, rules)), fk_pairs


def _is_khk_table() -> Column:
    return F.lower("table_name").contains("khk")


def _lowercase_names(names: tuple[str, ...]) -> list[str]:
    return [name.lower() for name in names]
