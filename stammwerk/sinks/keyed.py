"""A merge-on-read table with one current row per key, for jobs that update a few keys at a time.

Upserts append their rows, so their cost scales with the batch size, and reads select the latest row per key.
Periodically, an upsert compacts all batches into one. Upserts are idempotent from a reader's perspective.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.ordering import first_per_key
from stammwerk.sinks.publication import DraftRelease, get_latest_release, open_release

ROWS = "rows"
COMPACTION_THRESHOLD = 16


def upsert(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    fold_after: int = COMPACTION_THRESHOLD,
) -> None:
    """Insert or replace the rows of `df`, which must be unique on `keys`. Key matching is null-safe."""
    release = get_latest_release(df.sparkSession, target)
    draft = DraftRelease(df.sparkSession, target, base=release)
    batch_df = df.withColumn(
        "_batch", F.lit(release.number if release else 0).cast("long")
    )
    if release and len(release.datasets[ROWS].folders) >= fold_after:
        draft.write(
            ROWS, _get_latest_records(release.read(ROWS).unionByName(batch_df), keys)
        )
    else:
        draft.append(ROWS, batch_df)
    draft.publish(keys=list(keys))


def read_current(spark: SparkSession, target: str) -> DataFrame:
    release = open_release(spark, target, "keyed table")
    return _get_latest_records(release.read(ROWS), release.properties["keys"]).drop(
        "_batch"
    )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_key(df, keys, [-F.col("_batch")])
