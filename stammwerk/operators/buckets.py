"""MinHash LSH candidate generation in a single shuffle with a fixed number of bytes per set.

Each set emits one small entry per band. The entry includes a bitmap of the set, so false positives are filtered out
in the task that compares the bucket. Their number grows quadratically with the input, and they are never shuffled.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of entries per shard. Buckets are distributed across shards, and a task loads one shard at a time.
SHARD_ENTRIES = 2**19
# Up to this bucket size, comparing all bitmaps pairwise is cheaper than shuffling the members' tokens.
COMPARED_MEMBERS = 8192

ENTRY_DTYPE = np.dtype(
    [
        ("bits", "<u8", 2),
        ("id", "<i8"),
        ("key", "<u4"),
        ("size", "<i4"),
        ("crowded", "?"),
    ],
    align=True,
)
RESULT_SCHEMA = pa.schema(
    {"id": pa.int64(), "other_id": pa.int64(), "size": pa.int32(), "bucket": pa.int64()}
)


def find_lsh_candidates(
    sets: DataFrame,
    count: int,
    scope: Sequence[str],
    banding: tuple[int, int],
    threshold: float,
    max_candidates: int,
) -> DataFrame:
    """Find sets that share an LSH band and may reach the similarity `threshold`.

    `sets` has `count` rows, each with an `id` and hashed `tokens`. An output row is either a candidate pair
    (`id`, `other_id`) or a member of a hot bucket (`id`, `size`, `bucket`). A bucket is hot if it is too large for
    one task, or if a member has more than `max_candidates` candidates in it. All members of a hot bucket are
    returned so that the caller can pair them with a fallback strategy.
    """
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=banding, dtype=np.uint64) | 1
    )
    shards = max(1, math.ceil(count * len(multipliers) / SHARD_ENTRIES))

    def build_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_payloads(batch, multipliers, shards, max_candidates)
            for batch in batches
            if batch.num_rows
        )

    def compare_payloads(payloads: pa.Table) -> pa.Table:
        return _compare_shard(payloads, threshold, max_candidates)

    return (
        sets.select("id", "tokens", F.xxhash64(F.lit(0), *scope).alias("salt"))
        .mapInArrow(build_payloads, "shard bigint, detour bigint, entries binary")
        .groupBy("shard", "detour")
        .applyInArrow(
            compare_payloads, "id bigint, other_id bigint, size int, bucket bigint"
        )
    )


def _build_shard_payloads(
    batch: pa.RecordBatch, multipliers: np.ndarray, shards: int, max_candidates: int
) -> pa.RecordBatch:
    """Build the LSH entries for a batch of sets and pack them into one row per `shard` and `detour`.

    A bucket that is already hot within this batch sends only one entry to its shard's main group, as a marker.
    Its other entries are salted with a batch-specific `detour` key, so that no single group receives a huge bucket.
    """
    tokens = batch["tokens"].flatten().to_numpy().view(np.uint64)
    offsets = batch["tokens"].offsets.to_numpy()
    token_starts = offsets[:-1] - offsets[0]
    set_entries = np.zeros(len(batch), ENTRY_DTYPE)
    set_entries["id"], set_entries["size"] = batch["id"].to_numpy(), np.diff(offsets)
    for word, bits in enumerate(set_entries["bits"].T):
        bits[:] = np.bitwise_xor.reduceat(
            ((tokens >> 6 & 1) == word).astype(np.uint64) << (tokens & 63), token_starts
        )

    signatures = np.tile(
        batch["salt"].to_numpy().view(np.uint64), (len(multipliers), 1)
    )
    for signature, band_multipliers in zip(signatures, multipliers, strict=True):
        for multiplier in band_multipliers:
            signature += np.minimum.reduceat(tokens * multiplier, token_starts)
    buckets = (signatures.ravel() % (shards << 32)).astype(np.int64)
    order = np.argsort(buckets)
    buckets = buckets[order]
    entries = set_entries.take(order % len(batch))
    bucket_starts, bucket_sizes = _find_runs(buckets)
    entries["key"], entries["crowded"] = buckets.astype(np.uint32), np.repeat(
        bucket_sizes > max_candidates, bucket_sizes
    )
    is_salted = entries["crowded"].copy()
    is_salted[bucket_starts] = False

    payloads = []
    for batch_salt, indices in (
        (None, np.flatnonzero(~is_salted)),
        (int(set_entries["id"][0]), np.flatnonzero(is_salted)),
    ):
        shard_ids = buckets[indices] >> 32
        for start, length in zip(*_find_runs(shard_ids), strict=True):
            packed = _pack_entries(entries.take(indices[start : start + length]))
            payloads.append(
                {"shard": shard_ids[start], "detour": batch_salt, "entries": packed}
            )
    schema = pa.schema(
        {"shard": pa.int64(), "detour": pa.int64(), "entries": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(payloads, schema)


def _compare_shard(
    payloads: pa.Table, threshold: float, max_candidates: int
) -> pa.Table:
    """Compare bitmaps within each bucket of a shard and return the candidate pairs and hot bucket members.

    Each token flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """
    entries = _unpack_entries(payloads["entries"].to_pylist())
    entries = entries.take(np.argsort(entries["key"]))
    bucket_starts, bucket_sizes = _find_runs(entries["key"])
    bucket_index = np.repeat(np.arange(len(bucket_starts)), bucket_sizes)
    is_hot = np.logical_or.reduceat(entries["crowded"], bucket_starts) | (
        bucket_sizes > COMPARED_MEMBERS
    )
    max_offsets = (bucket_starts + bucket_sizes - 1)[bucket_index] - np.arange(
        len(entries)
    )
    (low, high), set_sizes = entries["bits"].T.copy(), entries["size"].astype(np.int64)
    # The epsilon prevents rounding errors from rejecting a pair that is exactly at the threshold.
    max_diff_ratio = (1 - threshold) / (1 + threshold) + 1e-9

    pairs, candidate_counts = [np.empty((2, 0), np.int32)], np.zeros(
        len(entries), np.int32
    )
    active = np.flatnonzero(~is_hot[bucket_index])
    offset = 1
    while len(active := active[max_offsets[active] >= offset]):
        a, b = active, active + offset
        hamming_distance = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
            high[a] ^ high[b]
        )
        size_a, size_b = set_sizes[a], set_sizes[b]
        matches = a[
            np.maximum(hamming_distance, abs(size_a - size_b))
            <= (size_a + size_b) * max_diff_ratio
        ]
        pairs.append(np.array([matches, matches + offset], np.int32))
        candidate_counts[matches] += 1
        if len(over_limit := matches[candidate_counts[matches] > max_candidates]):
            is_hot[bucket_index[over_limit]] = True
            active = active[~is_hot[bucket_index[active]]]
        offset += 1

    pairs = np.hstack(pairs)
    ids, other_ids = (
        entries["id"][side] for side in pairs[:, ~is_hot[bucket_index[pairs[0]]]]
    )
    hot_entries = entries[is_hot[bucket_index]]
    hot_buckets = hot_entries["key"].astype(np.int64) | (
        payloads["shard"][0].as_py() << 32
    )
    paired = [ids, other_ids, pa.nulls(len(ids)), pa.nulls(len(ids))]
    unpaired = [
        hot_entries["id"].copy(),
        pa.nulls(len(hot_entries)),
        hot_entries["size"].copy(),
        hot_buckets,
    ]
    return pa.concat_tables(
        pa.table(columns, schema=RESULT_SCHEMA) for columns in (paired, unpaired)
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(sorted_values.astype(np.int64), prepend=-1))
    return starts, np.diff(starts, append=len(sorted_values))


def _pack_entries(entries: np.ndarray) -> bytes:
    """Serialize entries as byte planes (byte stream split), so that near-constant bytes compress well."""
    return entries.view(np.uint8).reshape(-1, ENTRY_DTYPE.itemsize).T.tobytes()


def _unpack_entries(payloads: Iterable[bytes]) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(ENTRY_DTYPE.itemsize, -1)
            for payload in payloads
        ]
    )
    return planes.T.copy().view(ENTRY_DTYPE).ravel()
