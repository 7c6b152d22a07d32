"""Test helpers for comparing results and inspecting query plans."""

from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(rows(df, *columns))


def read_rows_in_file_order(data_dir: str) -> list[dict]:
    files = sorted(Path(data_dir.removeprefix("file:")).glob("part-*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plans of intermediate results and published datasets written by any thread."""
    plans = []

    def wrap_write(write):
        def record_and_write(writer: DataFrameWriter, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return record_and_write

    wrappers = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "save")
    }
    with patch.multiple(DataFrameWriter, **wrappers):
        yield plans


def measure_shuffle(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Return an action's shuffle write `rows` and `bytes`, with auto-broadcast disabled to simulate large tables."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    jvm_context.listenerBus().waitUntilEmpty()
    shuffle_metrics = Counter()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
    return shuffle_metrics


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def open_in_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that columns and rows match the DuckDB query result, ignoring row order and float rounding error."""
    expected = connection.execute(query)
    assert actual_df.columns == [column[0] for column in expected.description]

    def sort_key(row: tuple) -> list:
        return [
            (
                (0,)
                if value is None
                else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
            )
            for value in row
        ]

    def to_approx(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert sorted(rows(actual_df), key=sort_key) == [
        to_approx(row) for row in sorted(expected.fetchall(), key=sort_key)
    ]
