"""Discovery and extraction for tables in a Spark catalog, which provides no keys or storage statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.catalog.discovery import user_databases, user_tables
from stammwerk.extract.store import Extract
from stammwerk.extract.writer import extract_database
from stammwerk.operators.frames import create_local_dataframe, quoted, union_by_name
from stammwerk.session import run_steps_concurrently
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sinks.publication import Release, publish
from stammwerk.sources.warehouse import Warehouse

RESULT_SCHEMA = "table_name string, status string, row_count bigint, null_values bigint"


@dataclass(frozen=True)
class WarehouseRun:
    """Run result: an `inventory` of `Databases` and `Tables`, and an `extract` with its tables, failures and size."""

    inventory: Release
    extract: Extract

    def outcomes(self) -> DataFrame:
        """Return each table's status: 'exported' (with row and null counts), 'failed' or 'not_selected'.

        A database without tables has one row, with the status 'no_tables'.
        """
        spark = self.inventory.spark
        failed = create_local_dataframe(
            spark,
            [(name, "failed", None, None) for name in self.extract.failed_tables],
            RESULT_SCHEMA,
        )

        def compute_table_stats(name: str, df: DataFrame) -> DataFrame:
            null_count = sum(
                F.count_if(quoted(column).isNull()) for column in df.columns
            )
            return df.agg(
                F.lit(name), F.lit("exported"), F.count("*"), null_count
            ).toDF(*failed.columns)

        selected = union_by_name(
            [
                failed,
                *[
                    compute_table_stats(name, df)
                    for name, df in self.extract.tables().items()
                ],
            ]
        )
        default_status = F.when(F.col("table_name").isNull(), "no_tables").otherwise(
            "not_selected"
        )
        return (
            self.inventory.read("Databases")
            .join(self.inventory.read("Tables"), "db_name", "left")
            .join(
                selected.withColumn("db_name", F.lit(self.extract.database)),
                ["db_name", "table_name"],
                "left",
            )
            .withColumn("status", F.coalesce("status", default_status))
        )


def extract_warehouse(
    source: Warehouse, database: str, output: str, settings: Settings = DEFAULTS
) -> WarehouseRun:
    """Write an `inventory` of all databases and an `extract` of the selected tables in `database` under `output`."""
    catalog = source.catalog()
    listings = {
        "Databases": user_databases(catalog, settings.discovery),
        "Tables": user_tables(catalog, settings.discovery).select(
            "db_name", "table_name"
        ),
    }
    inventory, extract = run_steps_concurrently(
        source.spark,
        lambda: publish(listings, f"{output}/inventory"),
        lambda: extract_database(source, database, f"{output}/extract", settings),
    )
    return WarehouseRun(inventory, extract)
