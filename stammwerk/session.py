"""Spark session setup, shared scratch paths and concurrent execution of independent Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stammwerk.errors import SettingsError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE replace a sort-merge join with a shuffled hash join when every build-side partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("stammwerk").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used yet, below the shared folder named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder: on a cluster the
    executors could not see each other's files there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp())
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/stammwerk-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def run_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = CONCURRENT_JOBS,
) -> list[R]:
    """Submit one Spark action per item to a thread pool, in order, so small jobs do not leave the cluster idle.

    The first error cancels any pending items and is re-raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_steps_concurrently[R](spark: SparkSession, *steps: Callable[[], R]) -> list[R]:
    """Run independent steps concurrently and return their results. Each step submits its own Spark jobs."""
    return run_concurrently(spark, lambda step: step(), steps)
