"""Storage for a corpus as one stream of token ids, in grammar-compressed shards that support random access.

A store is a release (`stammwerk.sinks.publication`) of two Parquet datasets:

    shards   one row per shard of whole documents: the shard id, `doc_ids`, `token_counts` and the `Grammar` arrays.
             Each array is encoded as a one-byte item width followed by the items in little-endian order.
    index    one row per shard: its `start` offset in the token stream and its token count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.llm.grammar import Grammar, compress
from stammwerk.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    runs_to_binary,
    text_slices,
)
from stammwerk.llm.tokens import ID_TYPE, DocumentEncoder
from stammwerk.llm.words import counts_to_offsets
from stammwerk.operators.ordering import with_running_total
from stammwerk.sinks.publication import DraftRelease, Release, open_release

SHARD_TOKENS = 1 << 20
GRAMMAR_ARRAYS = [field.name for field in fields(Grammar)]
SHARDS_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, token_counts array<long>, "
    + ", ".join(f"{name} binary" for name in GRAMMAR_ARRAYS)
)


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Token ids are returned as binary values of little-endian unsigned 32-bit integers."""

    release: Release

    @classmethod
    def open(cls, spark: SparkSession, target: str) -> "TokenStore":
        return cls(open_release(spark, target, "token store"))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`, including the end id."""
        shards = self.release.read("shards").join(
            self.release.read("index").drop("n_tokens"), "shard"
        )
        return map_batches(
            shards,
            _decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def read_range(self, first: int, stop: int) -> DataFrame:
        """Read the stream range [`first`, `stop`), as one row of `start` and `ids` per overlapping shard."""
        overlaps = F.greatest("start", F.lit(first)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(stop)
        )
        index_df = self.release.read("index").filter(overlaps).drop("n_tokens")
        min_shard, max_shard = index_df.agg(F.min("shard"), F.max("shard")).first()
        shards = (
            self.release.read("shards")
            .filter(F.col("shard").between(min_shard, max_shard))
            .join(index_df, "shard")
        )
        decode = partial(_decode_range, first, stop)
        return map_batches(
            shards.select("start", *GRAMMAR_ARRAYS), decode, "start long, ids binary"
        )


def write_token_store(
    documents: DataFrame,
    target: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and publish the ids to `target` in ascending `doc_id` order.

    A shard is closed after the first document that brings it to `shard_tokens`. Null text is stored as empty text.
    No rows are dropped: null ids sort first, and rows with duplicate ids are ordered by text.
    """
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    draft = DraftRelease(documents.sparkSession, target)
    encode_shards = partial(
        _encode_shards, DocumentEncoder(tokenizer_path, end_id), shard_tokens
    )
    draft.write("shards", map_batches(sorted_df, encode_shards, SHARDS_SCHEMA))

    sizes = with_running_total(
        draft.read("shards").select("shard", "n_tokens"),
        [],
        "shard",
        F.col("n_tokens"),
        "end",
    )
    draft.write(
        "index",
        sizes.select(
            "shard", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens"
        ),
    )
    return TokenStore(draft.publish(end_id=end_id))


def _encode_shards(
    encoder: DocumentEncoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield compressed shards. Shard ids increase across and within range partitions and are stable on task retry."""
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, shard in enumerate(
        _fill_shards(encoder, shard_tokens, batches), first_shard_id
    ):
        doc_ids, docs = zip(*shard, strict=True)
        ids = np.concatenate(docs)
        grammar = compress(ids)
        row = {
            "shard": shard_id,
            "n_tokens": len(ids),
            "doc_ids": doc_ids,
            "token_counts": [len(doc) for doc in docs],
        }
        row |= {name: _pack(getattr(grammar, name)) for name in GRAMMAR_ARRAYS}
        yield {name: [value] for name, value in row.items()}


def _fill_shards(
    encoder: DocumentEncoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    shard, token_count = [], 0
    for batch in text_slices(batches):
        ids, bounds = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]), strict=True
        ):
            shard.append((doc_id, token_ids))
            token_count += len(token_ids)
            if token_count >= shard_tokens:
                yield shard
                shard, token_count = [], 0
    if shard:
        yield shard


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for row, grammar in _iter_grammars(batches):
        counts = np.array(row["token_counts"])
        bounds = counts_to_offsets(counts)
        ids = runs_to_binary(grammar.expand().astype(ID_TYPE), bounds)
        yield {
            "doc_id": row["doc_ids"],
            "start": row["start"] + bounds[:-1],
            "n_tokens": counts,
            "ids": ids,
        }


def _decode_range(
    first: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row, grammar in _iter_grammars(batches):
        start = max(first, row["start"])
        ids = grammar.expand(start - row["start"], stop - row["start"])
        yield {"start": [start], "ids": [ids.astype(ID_TYPE).tobytes()]}


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (row,) = batch.slice(row_idx, 1).to_pylist()
            yield row, Grammar(*[_unpack(row[name]) for name in GRAMMAR_ARRAYS])


def _pack(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[1:], f"<u{packed[0]}")
