"""DataFrame helpers for column selection, unions and unpivoting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stammwerk.errors import MissingColumnError


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df` (case-insensitive), in the requested order."""
    available = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() in available]


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    found = existing_columns(df, required)
    missing = [name for name in required if name not in found]
    if missing:
        raise MissingColumnError(
            f"The {table_name} table lacks the required column(s): {', '.join(missing)}"
        )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. A balanced tree of unions keeps planning fast for hundreds of inputs."""
    dfs = list(dfs)
    if len(dfs) <= 2:
        return reduce(DataFrame.unionByName, dfs)
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(union_by_name(dfs[middle:]))


def repartition_evenly(df: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Distribute rows across all shuffle partitions before a step with a high per-row cost.

    Adaptive query execution (AQE) sizes partitions by bytes, which would leave most cores idle during such a step.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *unique_key
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of metadata.

    Using Arrow embeds the rows in the query plan, so no Python task runs.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def compute_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute global aggregates in a single pass and return one (`item`, `amount`) row for each."""
    totals = df.agg(
        *[aggregate.cast("long").alias(name) for name, aggregate in aggregates.items()]
    )
    return totals.unpivot([], [quoted(name) for name in aggregates], "item", "amount")


def get_table_shapes(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name`, exact `row_count` and `column_count`."""
    empty_df = create_local_dataframe(
        spark, [], "table_name string, row_count bigint, column_count int"
    )
    shapes = [
        df.agg(F.lit(name), F.count("*"), F.lit(len(df.columns)))
        for name, df in tables.items()
    ]
    return union_by_name(
        [shape.toDF(*empty_df.columns) for shape in shapes] or [empty_df]
    )
