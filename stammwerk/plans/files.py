"""Extraction pipeline for a folder of files without a catalog."""

from pyspark.sql import DataFrame

from stammwerk.catalog.keys import foreign_key_pairs
from stammwerk.catalog.relationships import relationship_catalog
from stammwerk.catalog.selection import explain_selection
from stammwerk.extract import store
from stammwerk.extract.tables import describe_tables
from stammwerk.extract.writer import attach_constraints, write_extract
from stammwerk.operators.lineage import materialize
from stammwerk.quality.keys import count_orphans_per_table
from stammwerk.settings import DEFAULTS, InferenceRules, SelectionRules
from stammwerk.sources.folders import PlainFolder


def extract_folder(
    folder: PlainFolder,
    rules: SelectionRules,
    target: str,
    inference: InferenceRules = DEFAULTS.inference,
) -> DataFrame:
    """Extract a folder's entity tables using its declared keys, and attach those keys as constraints.

    Returns one row per source table with the `reason` it was selected or excluded and, if it was copied, its
    `row_count` and the number of `orphan_rows` that violate an attached foreign key.
    """
    catalog = folder.catalog(PlainFolder.DATABASE)
    fk_pairs = materialize(foreign_key_pairs(catalog))
    selection_report = materialize(explain_selection(catalog.tables, fk_pairs, rules))
    selected = selection_report.filter("in_entities")
    relationships = relationship_catalog(catalog, selected, fk_pairs, inference)
    tables = describe_tables(catalog, selected)
    write_extract(
        folder.spark, folder.read, catalog.database, tables, target, relationships
    )
    extract = attach_constraints(folder, target)
    orphan_counts = count_orphans_per_table(
        extract.read(store.CONSTRAINTS), extract.tables()
    )
    return selection_report.select("table_name", "reason").join(
        orphan_counts, "table_name", "left"
    )
