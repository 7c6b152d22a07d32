"""Find benchmark items in documents, allowing for a few word substitutions, insertions or deletions.

An item allowed `k` edits is split into `k + 1` pieces, at least one of which must match exactly. The pieces are
looked up by hash, and the text around each hit is verified with Myers' bit-parallel edit distance (1999).
Edit distance is word-level; case, whitespace and punctuation are ignored. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.llm.sieve import anti_join_ids
from stammwerk.llm.tasks import Columns, select_id_and_text, map_texts
from stammwerk.llm.words import (
    WordSpans,
    hash_ngrams,
    tokenize_alphanumeric,
    concat_ranges,
)
from stammwerk.operators.frames import union_by_name, sum_or_zero
from stammwerk.operators.lineage import materialize

ERROR_PERCENT = 20
# The benchmark is searched in blocks of about this much text, to limit how much is collected and broadcast at once.
BLOCK_BYTES = 32 << 20
PRESENCE_BITS = 22

MATCHES_SCHEMA = "doc_id long, item_id long, distance int, start int, end int"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and matching item, allowing edits to at most `error_percent` of the item's words.

    Columns are `doc_id`, `item_id`, the minimum edit `distance`, and the code point offsets `start` and `end` of the
    first span at that distance. Items and texts that are null or have no words never match. Duplicate items count
    once. There is no minimum item length, so filter out trivial items such as "yes" beforehand.
    """
    if not 0 <= error_percent < 100:
        raise SettingsError("error_percent must be at least 0 and below 100.")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    n_blocks = (
        items.agg(sum_or_zero(F.octet_length("text"))).first()[0] // block_bytes + 1
    )

    def search_block(block: int) -> DataFrame:
        subset = items.filter(
            F.col("text").isNotNull()
            & (F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block)
        )
        index = documents.sparkSession.sparkContext.broadcast(
            PieceIndex.of(subset.distinct().toArrow(), error_percent)
        )
        matches = materialize(
            map_texts(
                select_id_and_text(documents),
                partial(_match_batch, index),
                MATCHES_SCHEMA,
            )
        )
        index.unpersist()
        return matches

    return union_by_name(search_block(block) for block in range(n_blocks))


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Return each document row's `doc_id`, a `contaminated` flag, and its `matches` sorted by item.

    Matches are joined null-safely on `doc_id`, so rows with the same id, including null, share their matches.
    """
    matches = find_benchmark_items(documents, benchmark, error_percent)
    sorted_matches = F.array_sort(
        F.collect_set(F.struct("item_id", "distance", "start", "end"))
    )
    matches_by_doc = matches.groupBy(F.col("doc_id").alias("found_id")).agg(
        sorted_matches.alias("matches")
    )
    return (
        documents.select("doc_id")
        .join(matches_by_doc, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select(
            "doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, keeping all columns."""
    matches = find_benchmark_items(documents, benchmark, error_percent)
    if not matches.filter(F.col("doc_id").isNull()).isEmpty():
        documents = documents.filter(F.col("doc_id").isNotNull())
    return anti_join_ids(documents, matches)


@dataclass(frozen=True)
class PieceIndex:
    """An index over a block of benchmark items, storing their word hashes and their pieces sorted by hash."""

    item_ids: list[int]
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    piece_sizes: list[int]
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, error_percent: int) -> "PieceIndex":
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        max_edits = words.counts * error_percent // 100
        piece_counts = np.where(words.counts > 0, max_edits + 1, 0)
        item_idx = np.repeat(np.arange(len(max_edits)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        offsets, stops = (
            idx * words.counts[item_idx] // piece_counts[item_idx]
            for idx in (piece_idx, piece_idx + 1)
        )

        sizes = np.unique(stops - offsets).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for size in sizes:
            mask = stops - offsets == size
            hashes[mask] = hash_ngrams(words.hashes, size)[
                words.bounds[item_idx[mask]] + offsets[mask]
            ]
        prefix_bitmap = np.zeros(1 << PRESENCE_BITS, bool)
        prefix_bitmap[hashes >> (64 - PRESENCE_BITS)] = True
        order = np.argsort(hashes)
        pieces = hashes[order], item_idx[order], offsets[order]
        return cls(
            items["item_id"].to_pylist(),
            words.hashes,
            words.bounds,
            max_edits,
            sizes,
            *pieces,
            prefix_bitmap
        )

    def item_words(self, item: int) -> list[int]:
        return self.words[self.bounds[item] : self.bounds[item + 1]].tolist()

    def regions(self, words: WordSpans) -> dict[tuple[int, int], list[list[int]]]:
        """Return the disjoint candidate word ranges for each (document, item) pair with a matching piece."""
        merged = defaultdict(list)
        for doc, item, start, stop in sorted(
            {hit for size in self.piece_sizes for hit in self._hits(words, size)}
        ):
            regions = merged[doc, item]
            if regions and start <= regions[-1][1]:
                regions[-1][1] = max(regions[-1][1], stop)
            else:
                regions.append([start, stop])
        return merged

    def _hits(self, words: WordSpans, size: int) -> Iterator[tuple[int, int, int, int]]:
        ngrams = hash_ngrams(words.hashes, size)
        positions = np.flatnonzero(
            self.present[(ngrams >> (64 - PRESENCE_BITS)).view(np.int64)]
        )
        lower, upper = (
            np.searchsorted(self.piece_hashes, ngrams[positions], side)
            for side in ("left", "right")
        )
        positions, pieces = np.repeat(positions, upper - lower), concat_ranges(
            lower, upper - lower
        )
        docs = np.searchsorted(words.bounds, positions, "right") - 1
        items = self.piece_items[pieces]
        aligned = positions - self.piece_offsets[pieces]
        max_edits = self.budgets[items]
        starts = np.maximum(aligned - max_edits, words.bounds[docs])
        stops = np.minimum(
            aligned + self.bounds[items + 1] - self.bounds[items] + max_edits,
            words.bounds[docs + 1],
        )
        return zip(
            docs.tolist(), items.tolist(), starts.tolist(), stops.tolist(), strict=True
        )


def best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the end offset of the first such span.

    Each column of the distance matrix is encoded as two bit vectors that mark its positive and negative deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _match_batch(shared_index: Broadcast, batch: pa.RecordBatch) -> Columns:
    index = shared_index.value
    words = tokenize_alphanumeric(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    matches = {name: [] for name in ("doc_id", "item_id", "distance", "start", "end")}
    for (doc, item), regions in index.regions(words).items():
        pattern = index.item_words(item)
        candidates = [
            (best_match(pattern, words.hashes[offset:stop].tolist()), offset)
            for offset, stop in regions
        ]
        (distance, match_end), offset = min(
            candidates, key=lambda candidate: candidate[0][0]
        )
        if distance <= index.budgets[item]:
            _, match_length = best_match(
                pattern[::-1], words.hashes[offset : offset + match_end][::-1].tolist()
            )
            stop = offset + match_end - words.bounds[doc]
            ((start, end),) = words.character_spans(
                doc, np.array([[stop - match_length, stop]])
            ).tolist()
            row = doc_ids[doc], index.item_ids[item], distance, start, end
            for column, value in zip(matches.values(), row, strict=True):
                column.append(value)
    return matches
