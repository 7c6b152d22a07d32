import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stammwerk.errors import SettingsError
from stammwerk.llm import queries
from stammwerk.llm.sharding import assign_shards, write_shards
from tests.support import collect_row_multiset, recorded_plans, rows

POINTS_SCHEMA = "doc_id long, source string, x int, y double, size long, copy_of long"


def get_shard_sizes(sharded_df) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in rows(sharded_df, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_partitions_grid_into_quadrants_without_python_udfs(documents, target):
    input_df = documents(
        [
            (20 * x + y, "a", x, y * 1000.0, 1, None)
            for x in range(20)
            for y in range(20)
        ],
        POINTS_SCHEMA,
    )
    with recorded_plans() as plans:
        sharded_df = assign_shards(input_df, ["source", "x", "y"], target_bytes=100)
        output = write_shards(input_df, sharded_df, ["x", "y"], target)
    assert sorted((shard, *x, *y) for shard, x, y in rows(output.read("boxes"))) == [
        (0, 0, 9, 0, 9000),
        (1, 0, 9, 10_000, 19_000),
        (2, 10, 19, 0, 9000),
        (3, 10, 19, 10_000, 19_000),
    ]
    assert collect_row_multiset(
        output.read("documents"), "doc_id", "shard", "row"
    ) == collect_row_multiset(sharded_df, "doc_id", "shard", "row")
    assert plans and not [
        plan
        for plan in plans
        if "Python" in plan or "Arrow" in plan or "NestedLoop" in plan
    ]


def test_splits_hot_keys_and_colocates_small_duplicate_groups(documents):
    rng = random.Random(1)
    records = [(n, "hot", 7, 7.0, 10, -1) for n in range(1000)]
    records += [
        (n, rng.choice(["a", "b", None]), rng.randrange(9), None, 10, n // 4)
        for n in range(1000, 3000)
    ]
    sharded_df = assign_shards(
        documents(records, POINTS_SCHEMA),
        ["source", "x", "y"],
        shards=5,
        group="copy_of",
    )
    assert get_shard_sizes(sharded_df) == pytest.approx([6000] * 5, abs=40)
    split_groups_df = (
        sharded_df.groupBy("copy_of")
        .agg(F.count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert rows(split_groups_df, "copy_of") == [(-1,)]


def test_handles_edge_case_inputs_and_requires_shard_count_or_size(documents):
    records = [
        (None,) * 6,
        *[(1, "a", 1, float("nan"), 5, 1)] * 2,
        (2, "", 0, float("inf"), 0, 1),
    ]
    sharded_df = assign_shards(
        documents(records, POINTS_SCHEMA), ["source", "y"], shards=8
    )
    assert sum(get_shard_sizes(sharded_df)) == 10 and collect_row_multiset(
        sharded_df.filter("shard < 8"), "doc_id"
    ) == {(None,): 1, (1,): 2, (2,): 1}
    assert assign_shards(documents([], POINTS_SCHEMA), ["x"], shards=2).isEmpty()
    with pytest.raises(SettingsError):
        assign_shards(documents([], POINTS_SCHEMA), ["x"])


def test_sample_corpus_shards_are_complete_and_balanced(spark, samples):
    sample_dir = str(samples / "sf0.01")
    sharded_df = queries.document_shards(spark, sample_dir)
    input_df = queries.read_table(spark, sample_dir, "documents")
    texts = [
        (doc_id, text.encode()) for doc_id, text in rows(input_df, "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert collect_row_multiset(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = get_shard_sizes(sharded_df)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.05)
