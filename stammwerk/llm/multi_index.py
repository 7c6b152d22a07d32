"""Euclidean nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, and each pair of centroids defines a cell. A query probes cells in
order of their summed distance, and the candidates found there are reranked using the original vectors.

Input DataFrames have `vec_id` and `embedding` columns. Rows with a null id are ignored, as are vectors that are null,
are all zeros, contain a null or non-finite component, or do not have the most common dimension.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.fitting import bounded_sample
from stammwerk.llm.tasks import Columns, map_batches, map_cogroups
from stammwerk.operators.lineage import materialize, materialize_measured
from stammwerk.operators.ordering import top_n_per_group

SAMPLE_ROWS = 50_000
TARGET_RECALL = 0.97
ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
KMEANS_PASSES = 12
CALIBRATION_QUERIES = 200
CALIBRATION_NEIGHBOURS = 10
TILE_ENTRIES, TILE_QUERIES = 4096, 1024


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vector dimensions."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first_half, self.first), _nearest_centroids(
            second_half, self.second
        )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index, with all valid vectors and their cell assignments materialized in `entries`.

    `cell_entries` counts the distinct entries per cell and `cell_vectors` the distinct vectors. A query probes cells
    until they cover `scan_share` of all distinct vectors, so duplicate vectors do not exhaust its scan budget.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_entries: np.ndarray
    cell_vectors: np.ndarray
    scan_share: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        recall: float = TARGET_RECALL,
    ) -> "MultiIndex":
        """Fit the codebooks on at most `sample_rows` vectors, then index all valid vectors.

        `scan_share` is calibrated on the sample to reach `recall` relative to brute-force search. It is small for
        clustered data and close to 0.5 for unstructured vectors.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimension, count = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        valid_vectors = materialize(
            valid_vectors.filter(F.size("embedding") == dimension).distinct()
        )

        sample_table = bounded_sample(valid_vectors, "vec_id", sample_rows).toArrow()
        sample = np.random.default_rng(0).permutation(
            np.unique(_to_matrix(sample_table, dimension), axis=0)
        )
        num_centroids = int(
            np.clip(np.sqrt(count / ENTRIES_PER_CELL), 1, MAX_CENTROIDS)
        )
        codebooks = Codebooks(
            *[
                _k_means(half, num_centroids)
                for half in np.hsplit(sample, [dimension // 2])
            ]
        )

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            first_codes, second_codes = codebooks.cells(_to_matrix(batch, dimension))
            return {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "first": first_codes,
                "second": second_codes,
            }

        schema = "vec_id long, embedding array<double>, first int, second int"
        entries = materialize(
            map_batches(valid_vectors, partial(map, assign_cells), schema)
        )
        cell_stats = entries.groupBy("first", "second").agg(
            F.count("*"), F.count_distinct(F.xxhash64("embedding"))
        )
        first_codes, second_codes, *counts = (
            column.to_numpy() for column in cell_stats.toArrow().columns
        )
        cell_sizes = np.zeros(
            (2, len(codebooks.first), len(codebooks.second)), np.int64
        )
        cell_sizes[:, first_codes, second_codes] = counts
        return cls(
            entries,
            codebooks,
            *cell_sizes,
            _scan_fraction_for_recall(sample, codebooks, recall),
        )

    def search(
        self, queries: DataFrame, k: int = 10, scan_share: float | None = None
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

        The query's own id is excluded. The score is the exact double-precision distance, with ties broken by smaller
        id. Query ids should be unique; duplicate rows count once. A `scan_share` of 1 probes every cell and is exact.

        Entries and queries are cogrouped into tiles of bounded size. Each tile pairs a partition of one first-half
        centroid's entries with a block of the queries that probe that centroid.
        """
        dimension = self.codebooks.first.shape[1] + self.codebooks.second.shape[1]
        queries = (
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == dimension)
            .distinct()
        )
        budget = (
            self.scan_share if scan_share is None else scan_share
        ) * self.cell_vectors.sum()
        layout = queries.sparkSession.sparkContext.broadcast(
            (self.codebooks, self.cell_entries, self.cell_vectors)
        )
        schema = "query_id long, embedding array<double>, visits array<struct<first: int, seconds: array<int>>>"
        routes = materialize(
            map_batches(
                queries,
                partial(_route_queries, layout, dimension, budget, k + 1),
                schema,
            )
        )
        visits = routes.select("query_id", "embedding", F.inline("visits"))

        # Safe to broadcast: at most MAX_CENTROIDS rows.
        block_counts = visits.groupBy("first").agg(
            F.ceil(F.count("*") / TILE_QUERIES).alias("block")
        )
        partition_counts = self.entries.groupBy("first").agg(
            F.ceil(F.count("*") / TILE_ENTRIES).alias("part")
        )
        tile_counts = F.broadcast(
            materialize(block_counts.join(partition_counts, "first"))
        )

        def assign_tiles(
            rows: DataFrame, id_column: str, salt_column: str, replica_column: str
        ) -> DataFrame:
            rows = rows.join(tile_counts, "first").withColumn(
                salt_column, F.pmod(F.xxhash64(id_column), F.col(salt_column))
            )
            return rows.withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )

        candidates = map_cogroups(
            assign_tiles(visits, "query_id", "block", "part"),
            assign_tiles(self.entries, "vec_id", "part", "block"),
            ["first", "part", "block"],
            partial(_rerank, dimension, k),
            "query_id long, vec_id long, score double",
        )
        ranked = top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return recall@k: the fraction of the queries' true `k` nearest neighbours that `search` finds."""
        ground_truth, total = materialize_measured(
            self.search(queries, k, scan_share=1), F.count("*")
        )
        hits = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_semi"
        )
        return hits.count() / total if total else 1.0


def cells_by_distance(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all centroid pairs by ascending summed distance. The heap holds only the frontier of the sorted grid."""
    rows = np.argsort(first, kind="stable").tolist()
    columns = np.argsort(second, kind="stable").tolist()
    row_costs = first[rows].tolist()
    column_costs = second[columns].tolist()
    frontier = [(row_costs[0] + column_costs[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row], columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_costs[row + 1] + column_costs[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_costs[row] + column_costs[column + 1], row, column + 1)
            )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return typed.filter(is_finite & F.exists("embedding", lambda value: value != 0))


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    embeddings = (
        rows["embedding"].combine_chunks()
        if isinstance(rows, pa.Table)
        else rows["embedding"]
    )
    return embeddings.flatten().to_numpy().reshape(rows.num_rows, dimension)


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        np.sum(vectors**2, axis=1)[:, None]
        - 2 * vectors @ others.T
        + np.sum(others**2, axis=1)
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // TILE_ENTRIES + 1)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first `count` pre-shuffled points. Empty clusters keep their centroid."""
    centroids = points[:count].copy() if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(KMEANS_PASSES):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            centroids[sizes > 0, axis] = (
                np.bincount(labels, values, len(centroids))[sizes > 0]
                / sizes[sizes > 0]
            )
    return centroids


def _scan_fraction_for_recall(
    sample: np.ndarray, codebooks: Codebooks, recall: float
) -> float:
    """Estimate the fraction of the sample to scan to reach `recall`, using a subset of its vectors as queries."""
    if len(sample) <= CALIBRATION_NEIGHBOURS + 1:
        return 1.0
    (first_codes, second_codes), squared_norms, scan_fractions = (
        codebooks.cells(sample),
        np.sum(sample**2, axis=1),
        [],
    )
    queries = sample[:CALIBRATION_QUERIES]
    for query_index, (query, first_distances, second_distances) in enumerate(
        zip(queries, *codebooks.distances(queries), strict=True)
    ):
        distances = squared_norms - 2 * (sample @ query)
        distances[query_index] = np.inf
        neighbours = np.argpartition(distances, CALIBRATION_NEIGHBOURS)[
            :CALIBRATION_NEIGHBOURS
        ]
        cell_distances = first_distances[first_codes] + second_distances[second_codes]
        scan_fractions.append(
            np.mean(cell_distances <= cell_distances[neighbours, None], axis=1)
        )
    return float(np.quantile(scan_fractions, recall))


def _route_queries(
    layout: Broadcast,
    dimension: int,
    budget: float,
    least_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the non-empty cells to probe for each query, as second-half centroids grouped by first-half centroid."""
    codebooks, cell_entries, cell_vectors = layout.value
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(TILE_QUERIES):
            routes = []
            for first_distances, second_distances in zip(
                *codebooks.distances(_to_matrix(batch, dimension)), strict=True
            ):
                visits, num_entries, num_vectors = {}, 0, 0
                for cell in cells_by_distance(first_distances, second_distances):
                    if cell_entries[cell]:
                        visits.setdefault(cell[0], []).append(cell[1])
                        num_entries = num_entries + cell_entries[cell]
                        num_vectors = num_vectors + cell_vectors[cell]
                    if num_vectors >= budget and num_entries >= least_entries:
                        break
                routes.append(list(visits.items()))
            yield {
                "query_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "visits": routes,
            }


def _rerank(dimension: int, k: int, visits: pa.Table, entries: pa.Table) -> Columns:
    """Select candidates with per-cell matrix products, allowing for rounding error, then rerank by exact distance."""
    queries = _to_matrix(visits, dimension)
    vectors = _to_matrix(entries, dimension)
    query_ids = visits["query_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    cells = entries["second"].to_numpy()
    second_codes = visits["seconds"].combine_chunks()
    query_indices = second_codes.value_parent_indices().to_numpy()
    probed_cells = second_codes.flatten().to_numpy()

    approx_distances = np.full((len(queries), len(vectors)), np.inf)
    for cell in np.unique(cells):
        rows = query_indices[probed_cells == cell]
        columns = np.flatnonzero(cells == cell)
        approx_distances[np.ix_(rows, columns)] = _squared_distances(
            queries[rows], vectors[columns]
        )
    approx_distances[query_ids[:, None] == vec_ids] = np.inf
    tolerance = 1e-12 * (
        np.sum(queries**2, axis=1).max() + np.sum(vectors**2, axis=1).max()
    )

    results, kth = [], min(k, len(vectors)) - 1
    for query, query_id, estimates in zip(
        queries, query_ids, approx_distances, strict=True
    ):
        threshold = np.partition(estimates, kth)[kth] + tolerance
        candidates = np.flatnonzero(np.isfinite(estimates) & (estimates <= threshold))
        scores = np.sqrt(np.sum((vectors[candidates] - query) ** 2, axis=1))
        top_k = np.lexsort((vec_ids[candidates], scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), vec_ids[candidates[top_k]], scores[top_k])
        )
    return dict(
        zip(
            ("query_id", "vec_id", "score"),
            map(np.concatenate, zip(*results, strict=True)),
            strict=True,
        )
    )
