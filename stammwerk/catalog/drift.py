"""Schema drift detection across company databases that should share the same schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.joins import lookup_join
from stammwerk.operators.ordering import first_per_key
from stammwerk.sources.base import Catalog

COLUMN_KEY = ["table_name", "column_name"]


def schema_drift(catalog: Catalog, schema: str = "dbo") -> DataFrame:
    """Return columns that are missing or defined differently in some databases, with their most common definition.

    The comparison is case-insensitive.
    """
    tables = catalog.tables.filter(F.col("schema_name") == schema).withColumn(
        "table_name", F.lower("table_name")
    )
    length_suffix = F.concat(F.lit("("), F.col("max_len").cast("string"), F.lit(")"))
    columns = tables.join(catalog.columns, "object_id").select(
        "db_name",
        "table_name",
        F.lower("column_name").alias("column_name"),
        F.concat_ws("", F.lower("data_type"), length_suffix).alias("definition"),
    )

    db_count = F.count_distinct("db_name")
    dbs_per_table = tables.groupBy("table_name").agg(db_count.alias("table_dbs"))
    dbs_per_column = columns.groupBy(*COLUMN_KEY).agg(db_count.alias("column_dbs"))
    dbs_per_definition = columns.groupBy(*COLUMN_KEY, "definition").agg(
        db_count.alias("dbs")
    )
    most_common = first_per_key(
        dbs_per_definition,
        COLUMN_KEY,
        [-F.col("dbs"), "definition"],
        definitions=F.count("*"),
    )
    most_common = most_common.withColumnsRenamed(
        {"definition": "usual_definition", "dbs": "usual_dbs"}
    )
    return (
        lookup_join(
            dbs_per_column.join(most_common, COLUMN_KEY),
            dbs_per_table,
            ["table_name"],
            "inner",
        )
        .filter((F.col("column_dbs") < F.col("table_dbs")) | (F.col("definitions") > 1))
        .select(
            *COLUMN_KEY,
            "table_dbs",
            "column_dbs",
            "definitions",
            "usual_definition",
            "usual_dbs"
        )
    )
