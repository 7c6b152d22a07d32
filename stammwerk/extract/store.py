"""Read a published extract. Extracts are self-describing, so no access to the source is needed."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.errors import MissingInputError
from stammwerk.operators.frames import quote_identifier, create_local_dataframe
from stammwerk.sinks.publication import Release, open_release

TABLES = "_tables"
COLUMNS = "_columns"
RELATIONSHIPS = "_relationships"
JOIN_COLUMNS = "_join_columns"
FAILURES = "_failures"
CONSTRAINTS = "_constraints"
MANIFESTS = (TABLES, COLUMNS, RELATIONSHIPS, JOIN_COLUMNS, FAILURES, CONSTRAINTS)
CONSTRAINT_SCHEMA = (
    "constraint_id bigint, fk_name string, parent_table string, ref_table string, "
    "parent_columns array<string>, ref_columns array<string>"
)


@dataclass(frozen=True)
class Extract:
    release: Release

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Extract":
        release = open_release(spark, path, "extract")
        if TABLES not in release.datasets:
            raise MissingInputError(
                f"{path} is not an extract: its manifest {TABLES} is missing."
            )
        return cls(release)

    @property
    def database(self) -> str:
        return self.release.properties["database"]

    @property
    def table_names(self) -> list[str]:
        """The names of the exported tables, as they appear in the source catalog."""
        return [name for name in self.release.datasets if name not in MANIFESTS]

    @property
    def failed_tables(self) -> list[str]:
        return self.release.properties["failed_tables"]

    def read(self, name: str) -> DataFrame:
        """Read an exported table or a manifest."""
        return self.release.read(name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.table_names}

    def constraints(self) -> DataFrame:
        """Return the attached foreign keys, or an empty DataFrame if none have been attached."""
        if CONSTRAINTS in self.release.datasets:
            return self.read(CONSTRAINTS)
        return create_local_dataframe(self.release.spark, [], CONSTRAINT_SCHEMA)

    def exported_among(self, catalog_tables: DataFrame) -> DataFrame:
        """Filter the source catalog's table list to the tables exported in this extract."""
        exported_tables = self.read(TABLES).select(
            F.col("schema").alias("schema_name"), F.col("table").alias("table_name")
        )
        return catalog_tables.join(
            exported_tables, ["schema_name", "table_name"], "left_semi"
        )

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query restricted to the exported tables and manifests.

        The query is analyzed in an isolated session, so it cannot access or conflict with the caller's views.
        """
        spark = self.release.spark
        isolated_release = replace(self.release, spark=spark.newSession())
        for key, value in (
            spark.conf.getAll | {"spark.sql.runSQLOnFiles": "false"}
        ).items():
            if spark.conf.isModifiable(key):
                isolated_release.spark.conf.set(key, value)
        allowed_files = set()
        for name in isolated_release.datasets:
            df = isolated_release.read(name)
            df.createTempView(quote_identifier(name))
            allowed_files.update(df.inputFiles())

        result = isolated_release.spark.sql(query)
        if not allowed_files.issuperset(result.inputFiles()):
            raise MissingInputError(
                f"The query reads a table that is not part of the extract at {isolated_release.target}."
            )
        # A union uses the session of its left operand, so this binds the result to the caller's session.
        return spark.createDataFrame([], result.schema).limit(0).union(result)

    def size_mb(self) -> float:
        """Return the total size of all tables and manifests in MB (1,000,000 bytes)."""
        return self.release.size_in_bytes() / 1e6

    def summary(self) -> dict[str, int]:
        """Return the summary metrics recorded when the extract was written."""
        datasets = self.release.datasets
        return {
            "tables_exported": datasets[TABLES].rows,
            "tables_failed": datasets[FAILURES].rows,
            **self.release.properties["relationships"],
            "join_columns": datasets[JOIN_COLUMNS].rows,
        }

    def constraint_summary(self) -> dict[str, int]:
        """Return counts of the attached constraints and their child tables, referenced tables and column pairs."""
        if CONSTRAINTS not in self.release.datasets:
            raise MissingInputError(
                f"No constraints have been attached to the extract at {self.release.target}."
            )
        return self.release.properties["constraints"]
