"""An exact Jaccard self-join on word shingles, using PartEnum signatures for candidate generation.

Texts are split into words on ASCII whitespace, with A to Z lowercased, and represented as sets of distinct shingles.
A text shorter than the shingle size yields one shingle. Null texts, texts without words and rows with a null `doc_id`
never match. Rows with the same id are treated as one document, which can match on any of its texts.

Documents with identical sets form an equivalence class, represented in the join by its smallest id. Filters only
prune pairs that are provably below the threshold, and every link is verified against the original texts.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.llm.partenum import Bands, ShingleSets
from stammwerk.llm.shared_keys import find_shared_keys
from stammwerk.llm.sieve import semi_join_ids, anti_join_ids
from stammwerk.llm.tasks import Columns, select_id_and_text, map_texts, rows_to_binary
from stammwerk.operators.graph import both_directions, connected_components
from stammwerk.operators.joins import lookup_join, tiled_join
from stammwerk.operators.lineage import materialize, materialize_measured
from stammwerk.operators.ordering import top_n_per_group

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Number of group leaders each set is compared with before the exhaustive step. Affects performance, never the result.
LEADERS_TRIED = 2
BITMAP_BITS = 1024
TILE_SETS = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents when the Jaccard similarity of their shingle sets is at least `percent` / 100."""

    documents: DataFrame
    percent: int = SIMILARITY_PERCENT
    shingle_words: int = SHINGLE_WORDS
    tile_sets: int = TILE_SETS

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise SettingsError(
                "percent must be from 1 to 100, and a shingle needs at least one word."
            )

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` (the smallest id with the same set) for each input row."""
        classes, _ = self._classes
        return classes

    def links(self) -> DataFrame:
        """Return all links between classes as `class_id` < `other_id`, with `intersection` and `union` sizes."""
        singletons = self._groups.select(
            "key", "doc_id", F.col("doc_id").alias("component")
        )
        return self._links_across(singletons).withColumnRenamed("doc_id", "class_id")

    def link_counts(self) -> DataFrame:
        """Return `doc_id`, `class_id` and `n_links` (the number of other documents linked to it) for each input row.

        Exact duplicates are counted by class size, never paired. An id with several sets counts in each class.
        """
        non_empty = self.classes().filter(F.col("n_shingles") > 0)
        class_sizes = materialize(
            non_empty.groupBy("class_id").agg(
                F.count_distinct("doc_id").alias("members")
            )
        )
        edges = both_directions(
            self.links().selectExpr("class_id AS src", "other_id AS dst").distinct(), []
        )
        neighbour_sizes = lookup_join(
            edges, class_sizes, {"dst": "class_id"}, "inner"
        ).selectExpr("src AS class_id", "members")
        duplicate_counts = class_sizes.selectExpr("class_id", "members - 1")
        totals = (
            neighbour_sizes.union(duplicate_counts)
            .groupBy("class_id")
            .agg(F.sum("members").alias("n_links"))
        )
        return lookup_join(
            self.classes().drop("n_shingles"), totals, ["class_id"]
        ).fillna({"n_links": 0})

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the smallest reachable id) and `class_id` for each input row.

        To avoid all-pairs comparison within a near-duplicate cluster, each set is first compared with the leaders of
        its signatures, which connects most of the cluster in linear time. Only unconnected sets are then compared.
        """
        votes = (
            self._groups.filter(F.col("doc_id") != F.col("leader"))
            .groupBy("doc_id", "leader")
            .sum("votes")
        )
        top_leaders = top_n_per_group(
            votes, ["doc_id"], [F.desc("sum(votes)"), "leader"], LEADERS_TRIED, "place"
        )
        seed_components = _find_components(
            self._verified(
                top_leaders.selectExpr("doc_id", "leader AS other_id"), self._candidates
            )
        )

        members = _map_to_component_ids(
            self._groups.select("key", "doc_id", F.col("doc_id").alias("component")),
            "component",
            seed_components,
        )
        cross_links = _map_to_component_ids(
            _map_to_component_ids(
                self._links_across(members), "doc_id", seed_components
            ),
            "other_id",
            seed_components,
        )
        result = self.classes().select(
            "doc_id", "n_shingles", F.col("class_id").alias("component_id"), "class_id"
        )
        return _map_to_component_ids(
            _map_to_component_ids(result, "component_id", seed_components),
            "component_id",
            _find_components(cross_links),
        )

    def keep_one_per_component(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest id per component. All columns are preserved."""
        assignments = (
            self.components()
            .dropna()
            .groupBy("doc_id")
            .agg(F.min("component_id").alias("first"), F.count("*"))
        )
        is_canonical = F.col("doc_id") == F.col("first")
        duplicate_ids, num_repeated_ids = materialize_measured(
            assignments.filter(~is_canonical | (F.col("count(1)") > 1)),
            F.count_if(is_canonical),
        )
        unique_docs = anti_join_ids(self.documents, duplicate_ids)
        if not num_repeated_ids:
            return unique_docs
        repeated_by_id = semi_join_ids(
            self.documents, duplicate_ids.filter(is_canonical)
        ).groupBy("doc_id")
        return unique_docs.union(
            repeated_by_id.agg(
                F.min_by(F.struct("*"), F.struct("text")).alias("row")
            ).select("row.*")
        )

    @cached_property
    def _texts(self) -> DataFrame:
        return select_id_and_text(self.documents).filter(F.col("doc_id").isNotNull())

    @cached_property
    def _classes(self) -> tuple[DataFrame, int]:
        """The equivalence classes and the total shingle count of their representatives."""
        schema = "doc_id long, n_shingles long, fingerprint binary"
        fingerprints = materialize(
            map_texts(
                select_id_and_text(self.documents),
                partial(_fingerprint_batch, self.shingle_words),
                schema,
            )
        )
        min_ids = (
            fingerprints.filter(F.col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"))
        )
        class_id = F.when(F.col("doc_id") >= F.col("first"), F.col("first")).otherwise(
            F.col("doc_id")
        )
        classes = lookup_join(fingerprints, min_ids, ["fingerprint"]).select(
            "doc_id", "n_shingles", class_id.alias("class_id")
        )
        return materialize_measured(
            classes,
            F.sum(F.when(F.col("doc_id") == F.col("class_id"), F.col("n_shingles"))),
        )

    @cached_property
    def _groups(self) -> DataFrame:
        """The groups of sets that share a signature, as rows of `key` and `doc_id`.

        Signatures with identical members are deduplicated, and `votes` holds their count. A group's `leader` is the
        member with the highest centrality, i.e. the one whose signatures are the most widely shared.
        """
        members = materialize(self._telling_signatures())
        signatures = members.groupBy("key").agg(
            F.count("*").alias("size"),
            F.struct(F.bit_xor(F.xxhash64("doc_id")), F.sum(F.hash("doc_id"))).alias(
                "membership"
            ),
            F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("leader"),
        )
        distinct_groups = (
            signatures.filter(F.col("size") > 1)
            .groupBy("size", "membership", "leader")
            .agg(F.min("key").alias("key"), F.count("*").alias("votes"))
        )
        return materialize(
            lookup_join(
                members.drop("centrality"),
                distinct_groups.drop("size", "membership"),
                ["key"],
                "inner",
            )
        )

    def _telling_signatures(self) -> DataFrame:
        """Return each class's shared signatures, pruning the most frequent ones up to each band's spare count."""
        classes, num_shingles = self._classes
        duplicate_ids = (
            classes.groupBy("doc_id")
            .agg(F.max("class_id").alias("own"))
            .filter(F.col("own") != F.col("doc_id"))
        )
        representatives = anti_join_ids(self._texts, materialize(duplicate_ids))
        bands = Bands.of(self.percent)
        shared_signatures = materialize(
            find_shared_keys(
                representatives,
                partial(_signature_keys, bands, self.shingle_words),
                num_shingles,
            )
        )

        band_window = Window.partitionBy("doc_id", "tag").orderBy(
            F.desc("count"), "key"
        )
        full_band_window = band_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            lookup_join(
                shared_signatures,
                shared_signatures.groupBy("key").count(),
                ["key"],
                "inner",
            )
            .withColumns(
                {
                    "place": F.row_number().over(band_window),
                    "centrality": F.sum("count").over(full_band_window),
                }
            )
            .filter(F.col("place") > F.lit(bands.spare.tolist())[F.col("tag")])
            .select("key", "doc_id", "centrality")
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        return materialize(semi_join_ids(self._texts, self._groups).distinct())

    def _links_across(self, members: DataFrame) -> DataFrame:
        """Return all links between sets that share a `key` but differ in `component`."""
        mixed_members = materialize(_filter_multi_component_groups(members))
        texts = materialize(semi_join_ids(self._candidates, mixed_members))
        profiled_members = materialize(
            _filter_multi_component_groups(
                mixed_members.join(self._profiles(texts), "doc_id")
            )
        )
        return self._verified(
            _candidate_pairs(profiled_members, self.percent, self.tile_sets), texts
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Return `size`, parity `bitmap` and `common` (the number of shingles shared with any other text) per text.

        Texts that share too few shingles to match, such as the many that share just a passage, are pruned before pairing.
        """
        schema = "doc_id long, size long, bitmap array<long>"
        sketches = map_texts(texts, partial(_sketch_batch, self.shingle_words), schema)
        sketches, num_shingles = materialize_measured(sketches, F.sum("size"))
        shared_shingles = find_shared_keys(
            texts, partial(_shingle_keys, self.shingle_words), num_shingles
        )
        profiles = sketches.join(
            shared_shingles.groupBy("doc_id").agg(F.count("*").alias("common")),
            "doc_id",
        )
        return materialize(
            profiles.filter(100 * F.col("common") >= self.percent * F.col("size"))
        )

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. `other_id` is joined last because a leader may be a hot key."""
        other_texts = texts.toDF("other_id", "other_text")
        text_pairs = lookup_join(
            lookup_join(pairs, texts, ["doc_id"], "inner"),
            other_texts,
            ["other_id"],
            "inner",
        )
        schema = "doc_id long, other_id long, intersection long, union long"
        overlaps = map_texts(
            text_pairs, partial(_compute_overlaps, self.shingle_words), schema
        )
        meets_threshold = (F.col("union") > 0) & (
            100 * F.col("intersection") >= self.percent * F.col("union")
        )
        return overlaps.filter(meets_threshold).distinct()


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep only the members of groups that span more than one component."""
    mixed_keys = (
        members.groupBy("key")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return lookup_join(members, mixed_keys, ["key"], "left_semi")


def _candidate_pairs(members: DataFrame, percent: int, tile_size: int) -> DataFrame:
    """Return the cross-component pairs within each group that pass the count and bitmap filters.

    Two kinds of pairs are never generated: pairs within a group's largest component, and pairs where both sets
    share too few shingles to match a set of their own size, such as pages generated from the same template.
    The rest are compared with a tiled join, so that a group of any size is distributed across the cluster.
    """
    component_sizes = members.groupBy("key", "component").count()
    largest = component_sizes.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    outside_largest = materialize(
        lookup_join(members, largest, ["key"], "inner").filter(
            F.col("component") != F.col("largest")
        )
    )

    can_match_same_size = (100 + percent) * F.col("common") >= 2 * percent * F.col(
        "size"
    )
    left = outside_largest.withColumn("seeks_all", can_match_same_size)
    right = members.withColumn(
        "seeks_all",
        F.explode(F.array_distinct(F.array(F.lit(True), ~can_match_same_size))),
    )
    join_keys = ["key", "seeks_all"]
    profile = F.struct("*")
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
        for word in range(BITMAP_BITS // 64)
    )
    return (
        tiled_join(
            left.select(*join_keys, profile.alias("a")),
            right.select(*join_keys, profile.alias("b")),
            join_keys,
            tile_size,
        )
        .filter("a.component < b.component OR b.component = a.largest")
        .filter(
            f"{100 + percent} * least(a.common, b.common) >= {percent} * (a.size + b.size)"
        )
        .filter(
            f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"
        )
        .selectExpr(
            "least(a.doc_id, b.doc_id) AS doc_id",
            "greatest(a.doc_id, b.doc_id) AS other_id",
        )
        .distinct()
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("doc_id").alias("src"), F.col("other_id").alias("dst"))
    return materialize(
        connected_components(edges, []).select(
            "node", F.col("component").alias("smallest")
        )
    )


def _map_to_component_ids(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in `column` with the smallest id in its component."""
    joined = lookup_join(df, components, {column: "node"})
    return joined.withColumn(column, F.coalesce("smallest", column)).drop("smallest")


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    sets = ShingleSets.of(batch["text"], shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.sizes,
        "fingerprint": rows_to_binary(sets.fingerprints()),
    }


def _signature_keys(
    bands: Bands, shingle_words: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    signatures, doc_indices, band_ids = bands.signatures(
        ShingleSets.of(batch["text"], shingle_words)
    )
    return signatures, batch["doc_id"].to_numpy()[doc_indices], band_ids


def _shingle_keys(shingle_words: int, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    sets = ShingleSets.of(batch["text"], shingle_words)
    return (
        sets.features,
        batch["doc_id"].to_numpy()[sets.owners],
        np.zeros(len(sets.features), np.int8),
    )


def _sketch_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    sets = ShingleSets.of(batch["text"], shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "size": sets.sizes,
        "bitmap": list(sets.parity_bitmaps(BITMAP_BITS)),
    }


def _compute_overlaps(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    def extract_shingles(text: str | None) -> set[tuple[bytes, ...]]:
        words = (text or "").encode().lower().split()
        return set(
            zip(
                *[words[offset:] for offset in range(min(shingle_words, len(words)))],
                strict=False,
            )
        )

    intersections, unions = [], []
    for text, other_text in zip(
        batch["text"].to_pylist(), batch["other_text"].to_pylist(), strict=True
    ):
        shingles = extract_shingles(text)
        other_shingles = extract_shingles(other_text)
        intersections.append(len(shingles & other_shingles))
        unions.append(len(shingles) + len(other_shingles) - intersections[-1])
    return {
        "doc_id": batch["doc_id"],
        "other_id": batch["other_id"],
        "intersection": intersections,
        "union": unions,
    }
