"""Helpers for edge tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within(scope: Sequence[str], **key_mapping: str) -> dict[str, str]:
    """Build join keys that match the given columns within the same scope."""
    return {**{name: name for name in scope}, **key_mapping}


def both_directions(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return every edge and its reverse, distinguished by the boolean column `forward`."""
    forward = F.struct(F.col("src"), F.col("dst"), F.lit(True).alias("forward"))
    backward = F.struct(
        F.col("dst").alias("src"),
        F.col("src").alias("dst"),
        F.lit(False).alias("forward"),
    )
    return edges.select(*scope, F.inline(F.array(forward, backward)))
