import os
from pathlib import Path

import pytest

from stammwerk.operators.frames import create_local_dataframe
from stammwerk.session import build_session
from tests.odd_rows import write_sample_with_edge_cases
from tests.small_company import write_company
from tests.support import open_in_duckdb


@pytest.fixture(scope="session")
def spark():
    # Disable the JVM's optimizing JIT compiler: with tiny tables, startup time matters more than peak throughput.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def erp_dir(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample with edge-case rows added to every business table."""
    return write_sample_with_edge_cases(
        samples / "sf0.001", tmp_path_factory.mktemp("erp")
    )


@pytest.fixture(scope="session")
def company_dir(samples, tmp_path_factory) -> str:
    return write_company(samples / "sf0.001", tmp_path_factory.mktemp("company"))


@pytest.fixture(scope="session")
def duck(erp_dir):
    return open_in_duckdb(erp_dir)


@pytest.fixture(scope="session")
def frame(spark):
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
