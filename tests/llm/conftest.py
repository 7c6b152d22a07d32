import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA
from tests.support import session_conf


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: each costs a Python task, and three give the same coverage as eight."""
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for multi-partition DataFrames of (id, text) rows, with extra columns to test name conflicts."""

    def build_documents(data, schema: str = DOCUMENT_SCHEMA):
        df = frame(schema, data).repartition(3)
        return df.withColumns(
            {
                name: F.lit(name)
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return build_documents


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.001")
