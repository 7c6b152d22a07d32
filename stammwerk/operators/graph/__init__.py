"""Graph algorithms implemented as iterative joins and aggregations.

Edge tables have `src` and `dst` columns, and node tables have a `node` column. Both also include the `scope`
columns, such as a tenant or a database, that identify which graph a row belongs to. None of these may be null.

Work is partitioned by node, never by scope, so one large graph uses the whole cluster. Every algorithm runs to
convergence without a depth limit and materializes each iteration in the shared scratch directory.
"""

from stammwerk.operators.graph.chains import follow_chains
from stammwerk.operators.graph.components import connected_components, strong_components
from stammwerk.operators.graph.edges import both_directions, within
from stammwerk.operators.graph.paths import (
    hop_distances,
    shortest_paths,
    weighted_paths,
)
from stammwerk.operators.graph.waves import RolledUp, dependency_waves

__all__ = [
    "RolledUp",
    "both_directions",
    "connected_components",
    "dependency_waves",
    "follow_chains",
    "hop_distances",
    "shortest_paths",
    "strong_components",
    "weighted_paths",
    "within",
]
