"""Helpers for running NumPy functions inside Spark tasks, on slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from stammwerk.session import new_scratch_path
from stammwerk.storage import Folder

# Text is processed in slices of about this size, so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Spark's default of 10,000 rows makes document batches far larger than needed, both in JVM direct memory and in
# Python. This limit is applied on first use unless the session already configures it.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

type Columns = Mapping[str, np.ndarray | pa.Array | list]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that every operator expects."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a generator function to the non-empty Arrow batches of each partition."""
    func, arrow_schema = _prepare_worker_step(df.sparkSession, func), _arrow_schema(
        schema
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of a DataFrame with a `text` column to any number of output rows."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to any number of output rows. The caller must ensure that group sizes are bounded."""
    func, arrow_schema = _prepare_worker_step(df.sparkSession, func), _arrow_schema(
        schema
    )

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames and process only the keys present in both."""
    func, arrow_schema = _prepare_worker_step(left.sparkSession, func), _arrow_schema(
        schema
    )

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (left_group.num_rows and right_group.num_rows):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(func(left_group, right_group), arrow_schema)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Create a UDF over a text column and optional extra columns. `func` maps Arrow arrays to one value per row."""
    func, arrow_type = _prepare_worker_step(spark, func), to_arrow_type(
        DataType.fromDDL(result_type)
    )

    def run(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*[column[row_slice] for column in columns])
            for row_slice in _slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Marked nondeterministic only to stop Spark from evaluating the UDF again in a second worker for every filter.
    return F.arrow_udf(run, result_type).asNondeterministic()


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_BYTES` of `text` each. A single text is never split."""
    return (
        batch[row_slice] for batch in batches for row_slice in _slices(batch["text"])
    )


def bucket_count(spark: SparkSession, row_count: int, rows_per_bucket: int) -> int:
    """Return the number of buckets needed for `rows_per_bucket`, and at least two per shuffle partition."""
    return max(
        -(-row_count // rows_per_bucket),
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    return runs_to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def runs_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the values between each pair of consecutive bounds as one binary value."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def binary_to_rows(
    column: pa.Array | pa.ChunkedArray, dtype: str, width: int
) -> np.ndarray:
    """Decode a binary column into a matrix. Inverse of `rows_to_binary`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(
        len(column), width
    )


def _slices(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _prepare_worker_step(spark: SparkSession, func: Callable) -> Callable:
    """Prepare a function to run on executors.

    Each Python worker caches the first copy of the function it receives, including any state it has loaded, and
    reuses it for later tasks of the same step. The cached copy is evicted when the worker runs a different step.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    step_id = uuid.uuid4().hex
    return lambda *args: _worker_cache(step_id).setdefault(step_id, func)(*args)


@lru_cache(maxsize=1)
def _worker_cache(step_id: str) -> dict[str, Callable]:
    return {}


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip on shared storage, so it need not be installed there."""
    package = Path(__file__).parent.parent
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
