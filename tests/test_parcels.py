"""Test clustering tables for lookups, using synthetic rows."""

import pytest

from stammwerk.extract.writer import cluster_for_lookups
from tests.support import rows, measure_shuffle

VALUE_EXPRESSIONS = [
    "id % 2 = 0",
    "tinyint(id % 100)",
    "9223372036854775807 - id",
    "float(id / 7)",
    "double('NaN')",
    "-0.0D",
    "CAST('1234567890123456789012345678.0123456789' AS decimal(38,10))",
    "repeat(' ä😀', int(id % 3))",
    "string(X'FF00')",
    "X'00FF'",
    "DATE'0001-01-01'",
    "TIMESTAMP'2026-10-25 02:30:00.000001'",
    "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'",
]


def test_clustering_shuffles_less_than_half_the_bytes_of_repartition(spark):
    columns = [f"concat('value ', pmod(hash(id, {n}), 5)) AS c{n}" for n in range(12)]
    df = spark.range(0, 50_000, 1, 2).selectExpr("id", *columns)
    repartition_metrics = measure_shuffle(spark, df.repartition("id").toArrow)
    clustering_metrics = measure_shuffle(
        spark, cluster_for_lookups(df, ["id"])[0].toArrow
    )
    assert 0 < clustering_metrics["bytes"] < repartition_metrics["bytes"] / 2
