"""Resolution of pointer chains (successor, parent) to their terminal nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import union_by_name
from stammwerk.operators.graph.edges import within
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize, materialize_measured

JUMPS_PER_PASS = 3


def follow_chains(
    edges: DataFrame, scope: Sequence[str], *, keep_trail: bool = False
) -> DataFrame:
    """Find the terminal node of each chain, given edges with one `dst` per `src`.

    Returns one row per `src` with `ended`, the terminal node `dst`, the number of `steps` to it and, if `keep_trail`
    is set, the `trail` of nodes after `src`. For a chain that enters a cycle, `ended` is false and the other three
    columns are null.

    Pointer jumping quadruples the distance covered in each iteration, so a chain of a million steps takes ten
    iterations. Chain lengths are contiguous: if no chain ends at the maximum distance covered, none ends beyond
    it, and all unresolved chains lead into cycles. Each iteration materializes only previously unresolved chains.
    """
    chains = edges.select(
        *scope,
        "src",
        "dst",
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("ended")
    )
    if keep_trail:
        chains = chains.withColumn("trail", F.array("dst"))
    chains = latest = materialize(chains)

    resolved, stride, max_steps = [], 1, 0
    while max_steps == stride - 1:
        unresolved = latest.filter(~F.col("ended"))
        for _ in range(JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, chains, scope)
        latest, max_steps = materialize_measured(
            unresolved, F.max(F.when(F.col("ended"), F.col("steps")))
        )
        chains = union_by_name([*resolved, latest])
        resolved.append(latest.filter("ended"))
        stride *= JUMPS_PER_PASS + 1

    result_cols = ["dst", "steps", "trail"] if keep_trail else ["dst", "steps"]
    return chains.withColumns(
        {name: F.when(F.col("ended"), F.col(name)) for name in result_cols}
    )


def _jump_pointers(df: DataFrame, chains: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Extend each row with the known part of the chain that starts at its `dst`."""
    state_cols = [name for name in chains.columns if name not in (*scope, "src")]
    successors = chains.select(*scope, "src", F.struct(*state_cols).alias("onward"))
    updates = {
        "dst": F.coalesce("onward.dst", "dst"),
        "steps": F.col("steps") + F.coalesce("onward.steps", F.lit(0)),
        "ended": F.coalesce("onward.ended", F.lit(True)),
    }
    if "trail" in state_cols:
        updates["trail"] = F.coalesce(F.concat("trail", "onward.trail"), "trail")
    return (
        lookup_join(df, successors, within(scope, dst="src"))
        .withColumns(updates)
        .drop("onward")
    )
