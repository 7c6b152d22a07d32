"""Deduplicate long passages across documents using a sparse suffix array.

A word is removed if it is in a window of `min_words` words that also occurs in a document with a smaller `doc_id`,
so the first occurrence is kept. Words are split on ASCII whitespace and compared exactly (by hash).

1. Suffixes are sampled only at minimiser positions, about one word in eighteen.
2. A suffix whose seed (its first `seed_words` words) occurs nowhere else cannot match, and is dropped.
3. The rest are bucketed by seed and sorted. Adjacent suffixes are compared, and matches are extended left and right.
4. A skewed seed with very many suffixes is split into blocks. The first occurrence of each window in a block is then
   compared across blocks by fingerprint, so the result is the same.

Null texts, short texts and rows with a null id are left unchanged. Rows that share an id count as one document.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.llm.sieve import split_by_id_bitmap
from stammwerk.llm.suffix_array import extend_matches, minimisers
from stammwerk.llm.tasks import (
    Columns,
    binary_to_rows,
    bucket_count,
    select_id_and_text,
    map_groups,
    map_texts,
    rows_to_binary,
    make_text_udf,
)
from stammwerk.llm.words import tokenize_whitespace
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize, materialize_measured

SUFFIXES_PER_BUCKET = 1 << 15
WORD_TYPE = "<u4"
WHITE_SPACE = " \t\n\v\f\r"

# The join key includes the text hash, so that rows which share an id never get each other's positions.
TEXT_KEY = ["doc_id", "text_hash"]
PASSAGES_TYPE = "array<struct<start: int, end: int, words: int>>"


@dataclass(frozen=True)
class RepeatSearch:
    """Finds and removes duplicate passages. `within_documents` also removes repeats within the same document."""

    min_words: int = 50
    seed_words: int = 16
    within_documents: bool = False
    block_suffixes: int = 512

    def __post_init__(self):
        if not 0 < self.seed_words < self.min_words:
            raise SettingsError(
                "seed_words must be at least 1 and less than min_words."
            )

    def cut(self, documents: DataFrame, report_col: str | None = None) -> DataFrame:
        """Remove duplicate passages and their trailing whitespace from `text`, preserving all rows and columns.

        `report_col` names a column to add or replace, which lists the removed passages with their code point offsets
        in the original text and their word counts. Only texts that contain a repeat are shuffled.
        """
        spans = self._spans(
            select_id_and_text(documents)
            .dropna()
            .withColumn("text_hash", F.xxhash64("text"))
        )
        text = F.col("text").cast("string")
        keyed = documents.select(
            "doc_id", F.xxhash64(text).alias("text_hash"), F.struct("*").alias("row")
        )
        candidates, unmatched = split_by_id_bitmap(keyed, spans)

        remove_udf = make_text_udf(
            documents.sparkSession,
            _remove_spans,
            f"struct<text: string, passages: {PASSAGES_TYPE}>",
        )
        deduped = candidates.join(spans, TEXT_KEY, "left").select(
            "row", remove_udf("row.text", "spans").alias("cut")
        )
        result = deduped.select(
            F.col("row").withField("text", F.col("cut.text")).alias("row"),
            "cut.passages",
        ).union(unmatched.select("row", F.array().cast(PASSAGES_TYPE)))
        if report_col:
            result = result.select(
                F.col("row").withField(report_col, F.col("passages")).alias("row")
            )
        return result.select("row.*")

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return the word ranges to remove from each text with repeats. Ranges may overlap."""
        suffixes, count = self._shared_suffixes(texts)
        bucket = F.pmod(
            F.xxhash64("seed", "block"),
            bucket_count(texts.sparkSession, count, SUFFIXES_PER_BUCKET),
        )
        schema = "doc_id long, text_hash long, first int, stop int, fingerprint binary"
        candidates = materialize(
            map_groups(
                suffixes.withColumn("bucket", bucket), ["bucket"], self._compare, schema
            )
        )

        unresolved = candidates.filter(F.col("fingerprint").isNotNull())
        sort_key = (
            F.struct("doc_id", "first") if self.within_documents else F.col("doc_id")
        )
        earliest = unresolved.groupBy("fingerprint").agg(
            F.min(sort_key).alias("earliest")
        )
        cross_block = (
            lookup_join(unresolved, earliest, ["fingerprint"], "inner")
            .filter(sort_key > F.col("earliest"))
            .drop("earliest")
        )
        duplicates = candidates.filter(F.col("fingerprint").isNull()).unionByName(
            cross_block
        )
        return materialize(
            duplicates.groupBy(*TEXT_KEY).agg(
                F.collect_list(F.array("first", "stop")).alias("spans")
            )
        )

    def _shared_suffixes(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return the sampled suffixes whose seed also occurs elsewhere, with their context words, and their count."""
        schema = "doc_id long, text_hash long, seed long, position int, fewest_before int, most_before int"
        anchors = materialize(map_texts(texts, self._anchors, schema))
        is_shared = (
            F.count("*") > 1
            if self.within_documents
            else F.min("doc_id") < F.max("doc_id")
        )
        seeds = anchors.groupBy("seed").agg(
            is_shared.alias("shared"),
            F.ceil(F.count("*") / self.block_suffixes).alias("blocks"),
        )
        block = F.when(
            F.col("blocks") > 1,
            F.pmod(F.xxhash64("doc_id", "position"), F.col("blocks")),
        )
        anchor = F.struct(
            "seed", block.alias("block"), "position", "fewest_before", "most_before"
        )
        shared_anchors, count = materialize_measured(
            lookup_join(anchors, seeds.filter("shared"), ["seed"], "inner")
            .groupBy(*TEXT_KEY)
            .agg(F.collect_set(anchor).alias("anchors")),
            F.sum(F.size("anchors")),
        )
        candidates, _ = split_by_id_bitmap(texts, shared_anchors)
        schema += ", block long, suffix binary, prefix binary"
        return (
            map_texts(
                candidates.join(shared_anchors, TEXT_KEY), self._surroundings, schema
            ),
            count,
        )

    def _anchors(self, batch: pa.RecordBatch) -> Columns:
        words = tokenize_whitespace(batch["text"])
        positions, seeds, min_before, max_before = minimisers(
            words, self.seed_words, self.min_words
        )
        doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
        return {
            **{name: batch[name].take(doc_idx) for name in TEXT_KEY},
            "seed": seeds,
            "position": positions - words.bounds[doc_idx],
            "fewest_before": min_before,
            "most_before": max_before,
        }

    def _surroundings(self, batch: pa.RecordBatch) -> Columns:
        """Extract the word hashes before and after each anchor, zeroing those outside all of its windows."""
        words = tokenize_whitespace(batch["text"])
        anchors = batch["anchors"].flatten()
        doc_idx = np.repeat(
            np.arange(batch.num_rows), batch["anchors"].value_lengths().to_numpy()
        )
        columns = {field.name: anchors.field(field.name) for field in anchors.type}
        prefix_len = self.min_words - self.seed_words
        padded = np.pad(words.hashes.astype(WORD_TYPE), (prefix_len, self.min_words))
        positions = words.bounds[doc_idx] + columns["position"].to_numpy()
        context = sliding_window_view(padded, prefix_len + self.min_words)[positions]

        offsets = np.arange(-prefix_len, self.min_words)
        min_before, max_before = (
            columns[name].to_numpy()[:, None]
            for name in ("fewest_before", "most_before")
        )
        context *= (offsets >= -max_before) & (offsets < self.min_words - min_before)
        return {
            **{name: batch[name].take(doc_idx) for name in TEXT_KEY},
            **columns,
            "suffix": rows_to_binary(context[:, prefix_len:]),
            "prefix": rows_to_binary(context[:, prefix_len - 1 :: -1]),
        }

    def _compare(self, bucket: pa.Table) -> Columns:
        """Return one span per anchor with duplicate windows, and a fingerprint per window to check across blocks."""
        bucket = bucket.sort_by([("doc_id", "ascending"), ("position", "ascending")])
        doc_ids, positions, min_before, max_before = (
            bucket[name].to_numpy()
            for name in ("doc_id", "position", "fewest_before", "most_before")
        )
        suffixes = binary_to_rows(bucket["suffix"], WORD_TYPE, self.min_words)
        prefixes = binary_to_rows(
            bucket["prefix"], WORD_TYPE, self.min_words - self.seed_words
        )
        has_block = bucket["block"].is_valid().to_numpy()

        # All windows of an anchor overlap in its seed, so its duplicate windows form one contiguous span.
        starts = positions.copy()
        stops = positions.copy()
        unresolved = []
        for offset, anchors, earliest in extend_matches(
            suffixes, prefixes, min_before, max_before
        ):
            is_duplicate = doc_ids[earliest] < doc_ids[anchors]
            if self.within_documents:
                is_duplicate |= positions[earliest] < positions[anchors]
            duplicates = anchors[is_duplicate]
            starts[duplicates] = positions[duplicates] - offset
            stops[duplicates] = np.maximum(
                stops[duplicates], starts[duplicates] + self.min_words
            )

            pending = anchors[~is_duplicate & has_block[anchors]]
            windows = np.hstack(
                [
                    prefixes[pending, :offset][:, ::-1],
                    suffixes[pending, : self.min_words - offset],
                ]
            )
            for row, start, window in zip(
                pending.tolist(),
                (positions[pending] - offset).tolist(),
                windows,
                strict=True,
            ):
                fingerprint = hashlib.blake2b(window.tobytes(), digest_size=16).digest()
                unresolved.append((row, start, start + self.min_words, fingerprint))

        resolved = np.flatnonzero(stops > starts)
        rows, pending_starts, pending_stops, fingerprints = (
            zip(*unresolved, strict=True) if unresolved else [()] * 4
        )
        return {
            **{
                name: bucket[name].take(np.append(resolved, rows).astype(int))
                for name in TEXT_KEY
            },
            "first": [*starts[resolved].tolist(), *pending_starts],
            "stop": [*stops[resolved].tolist(), *pending_stops],
            "fingerprint": [*[None] * len(resolved), *fingerprints],
        }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[dict]:
    words, results = tokenize_whitespace(texts), []
    for text_idx, (text, text_spans) in enumerate(
        zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    ):
        if not text_spans:
            results.append({"text": text, "passages": []})
            continue
        merged = _merge_spans(text_spans)
        starts, ends = words.character_spans(text_idx, merged).T.tolist()
        segments = [
            text[end:start].lstrip(WHITE_SPACE)
            for end, start in zip(ends, [*starts[1:], None], strict=True)
        ]
        passages = list(
            zip(starts, ends, np.diff(merged).ravel().tolist(), strict=True)
        )
        results.append(
            {"text": "".join([text[: starts[0]], *segments]), "passages": passages}
        )
    return results


def _merge_spans(spans: list[list[int]]) -> np.ndarray:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return np.array(merged)
