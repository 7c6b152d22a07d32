"""Find the few hash keys shared by multiple documents among billions of unique ones."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stammwerk.llm.tasks import (
    Columns,
    bucket_count,
    map_batches,
    map_groups,
    text_slices,
)
from stammwerk.llm.words import mix64

KEYS_PER_BUCKET = 1 << 20
KEYS_PER_FLUSH = 1 << 20

BLOCKS_SCHEMA = "target long, home long, repeated boolean, keys array<int>, doc_ids array<long>, tags array<tinyint>"

# Maps a batch of documents to 64-bit keys, each with its `doc_id` and a tag from 0 to 127.
type KeyFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_shared_keys(
    documents: DataFrame, keys_of: KeyFunction, expected_keys: int
) -> DataFrame:
    """Return `key`, `doc_id` and `tag` for every occurrence of a key that occurs more than once.

    Keys are hashed into buckets and shuffled as arrays, which is much cheaper than one row per key. A key is truncated
    to its bucket plus 32 bits, so about one in 4,000 collides with another; there are no false negatives.

    A hot key cannot skew its bucket: when a task sees a key repeatedly, only the first occurrence is sent to its home
    bucket. The others are already known to be shared, and are sent to a bucket that is salted per flush.
    """
    buckets = bucket_count(documents.sparkSession, expected_keys, KEYS_PER_BUCKET)
    blocks = map_batches(
        documents, partial(_bucket_keys, keys_of, buckets), BLOCKS_SCHEMA
    )
    return map_groups(
        blocks, ["target"], _filter_shared_keys, "key long, doc_id long, tag tinyint"
    )


def _bucket_keys(
    keys_of: KeyFunction, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer = []
    for batch in text_slices(batches):
        buffer.append(keys_of(batch))
        if sum(len(keys) for keys, _, _ in buffer) >= KEYS_PER_FLUSH:
            yield _build_blocks(buffer, buckets)
            buffer = []
    if buffer:
        yield _build_blocks(buffer, buckets)


def _build_blocks(buffer: list[tuple[np.ndarray, ...]], buckets: int) -> Columns:
    keys, doc_ids, tags = (
        np.concatenate(column) for column in zip(*buffer, strict=True)
    )
    home_buckets = ((keys >> 32) * np.uint64(buckets) >> 32).view(np.int64)
    duplicate_idx = _duplicate_indices(keys)
    _, first_idx = np.unique(keys[duplicate_idx], return_index=True)
    unique, first, subsequent = range(3)
    kinds = np.full(len(keys), unique)
    kinds[duplicate_idx], kinds[duplicate_idx[first_idx]] = subsequent, first

    block_ids = (home_buckets * 3 + kinds).astype(np.min_scalar_type(3 * buckets))
    order = np.argsort(block_ids, kind="stable")
    block_ids = block_ids[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    home_buckets, kinds = np.divmod(block_ids[starts], 3)
    salt = int(mix64(doc_ids[:1].view(np.uint64)).sum()) % buckets
    arrays = {
        "keys": keys.astype(np.int32),
        "doc_ids": doc_ids,
        "tags": tags.astype(np.int8),
    }
    return {
        "target": np.where(
            kinds == subsequent, (home_buckets + salt) % buckets, home_buckets
        ),
        "home": home_buckets,
        "repeated": kinds != unique,
        **{
            name: pa.ListArray.from_arrays([*starts, len(keys)], values[order])
            for name, values in arrays.items()
        },
    }


def _filter_shared_keys(blocks: pa.Table) -> Columns:
    list_arrays = {
        name: blocks[name].combine_chunks() for name in ("keys", "doc_ids", "tags")
    }
    keys, doc_ids, tags = (
        values.flatten().to_numpy() for values in list_arrays.values()
    )
    sizes = list_arrays["keys"].value_lengths().to_numpy()
    keys = np.repeat(blocks["home"].to_numpy() << 32, sizes) | keys.view(np.uint32)
    is_shared = np.repeat(blocks["repeated"].to_numpy(), sizes)
    is_shared[_duplicate_indices(keys)] = True
    return {
        "key": keys[is_shared],
        "doc_id": doc_ids[is_shared],
        "tag": tags[is_shared],
    }


def _duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur more than once. Uses `sort`, which is many times faster than `argsort`."""
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    bitmap = np.zeros(1 << 22, bool)
    bitmap[duplicates.view(np.int64) & (len(bitmap) - 1)] = True
    candidates = np.flatnonzero(bitmap[keys.view(np.int64) & (len(bitmap) - 1)])
    return candidates[
        duplicates.take(np.searchsorted(duplicates, keys[candidates]), mode="clip")
        == keys[candidates]
    ]
