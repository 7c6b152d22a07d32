"""Lineage truncation by materializing DataFrames in the shared scratch directory.

A materialized table survives executor loss. Unlike a checkpoint, it also gives the optimizer accurate size
statistics, so iterative algorithms broadcast tables once they become small and estimation errors do not compound.
"""

from pyspark.sql import Column, DataFrame, Observation

from stammwerk.session import new_scratch_path


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and return a scan of the result."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(frame: DataFrame, measure: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with the integer aggregate `measure` (0 if null).

    The aggregate is observed during the write, which avoids a separate job.
    """
    observation = Observation()
    materialized = materialize(frame.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"] or 0
