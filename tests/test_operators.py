import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stammwerk.operators import joins, ordering
from stammwerk.operators.frames import union_by_name
from tests.support import collect_row_multiset, get_physical_plan, rows, session_conf

# Lower the thresholds so that small test datasets behave like terabyte-scale tables on a cluster.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
NUM_ROWS = 60_000


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with session_conf(spark, LARGE_TABLE_CONF):
        yield spark.range(0, NUM_ROWS, 1, 16).withColumn(
            "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        )


def get_max_partition_rows(df) -> int:
    return max(
        Counter(
            row[-1] for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_null_keys_match_only_in_null_safe_joins(frame):
    left = frame("k string", [("a",), ("b",), (None,)])
    right = frame("r string", [("a",), ("a",), (None,)])
    join_keys = {"k": "r"}
    assert dict(rows(joins.with_child_count(left, right, join_keys, "n"))) == {
        "a": 2,
        "b": 0,
        None: 0,
    }
    assert dict(
        rows(joins.with_child_count(left, right, join_keys, "n", nulls_match=True))
    ) == {"a": 2, "b": 0, None: 1}
    assert collect_row_multiset(
        joins.with_existence_flag(left, right, join_keys, "f")
    ) == Counter([("a", True), ("b", False), (None, False)])
    assert rows(joins.semi_join(left, right, join_keys)) == [("a",)]
    assert collect_row_multiset(joins.anti_join(left, right, join_keys)) == Counter(
        [("b",), (None,)]
    )


def test_lookup_splits_hot_key_that_skews_plain_join(hot_rows):
    plain_join_df = hot_rows.join(hot_rows.groupBy("key").count(), "key", "left")
    assert get_max_partition_rows(plain_join_df) > NUM_ROWS / 3
    assert (
        get_max_partition_rows(
            joins.with_child_count(hot_rows, hot_rows, ["key"], "count")
        )
        < NUM_ROWS / 8
    )


def test_skew_safe_sort_distributes_identical_rows_across_partitions(hot_rows):
    sorted_df = ordering.skew_safe_sort(hot_rows.select("key"), "key")
    keys = rows(sorted_df)
    assert keys == sorted(keys) and len(keys) == NUM_ROWS
    assert get_max_partition_rows(sorted_df) < NUM_ROWS / 4


@pytest.mark.parametrize("nulls_last", [False, True])
def test_sorted_left_join_returns_sorted_lookup_result_and_splits_hot_key(
    hot_rows, frame, nulls_last
):
    left_df = hot_rows.selectExpr(
        "id % 2 AS tenant", "nullif(key, 1) AS key", "nullif(id % 5, 2) AS place"
    )
    lookup_rows = [
        (0, 0, "a"),
        (0, 0, None),
        (0, 2, "b"),
        (0, 2, "b"),
        (0, 2, None),
        (1, 2, "c"),
        (1, None, "d"),
    ]
    lookup_df = frame("tenant bigint, key bigint, name string", lookup_rows)
    join_keys = ["tenant", "key"]
    joined_df = ordering.sorted_left_join(
        left_df, lookup_df, join_keys, ["key", "place"], nulls_last=nulls_last
    )

    actual_rows = rows(joined_df)
    assert Counter(actual_rows) == collect_row_multiset(
        joins.lookup_join(left_df, lookup_df, join_keys, nulls_match=True)
    )
    sort_keys = [
        [((value is None) == nulls_last, value) for value in row[1:3]]
        for row in actual_rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 3


def test_running_totals_are_continuous_across_partitions(hot_rows):
    numbered_df = ordering.with_running_total(
        hot_rows, ["key"], "id", F.lit(1), "place"
    )
    assert dict(rows(numbered_df, "id", "place")) == {
        n: n // 3 + 1 if n % 3 == 0 else 1 for n in range(NUM_ROWS)
    }


def test_top_n_per_group_applies_limit_before_shuffle(hot_rows):
    top_n_df = ordering.top_n_per_group(hot_rows, ["key"], [F.desc("id")], 2, "place")
    assert "2, Partial" in get_physical_plan(top_n_df)
    assert sorted(rows(top_n_df.filter("key = 0"), "place", "id")) == [
        (1, NUM_ROWS - 3),
        (2, NUM_ROWS - 6),
    ]


def test_lower_median_is_exact(spark, frame):
    rng = random.Random(3)
    values = [
        (rng.choice([None, 0, 0, 0, *range(30)]), rng.choice([None, *range(40)]))
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for group, value in values:
        if value is not None:
            groups[group].append(value)
    with session_conf(spark, LARGE_TABLE_CONF):
        medians = dict(
            rows(
                ordering.lower_median(
                    frame("g int, v int", values), ["g"], "v", "median"
                )
            )
        )
    assert medians == {
        group: statistics.median_low(group_values)
        for group, group_values in groups.items()
    }


def test_first_per_key_returns_whole_row_and_sorts_nulls_last(frame):
    df = frame(
        "k int, a string, b int",
        [(1, None, 0), (1, "x", 9), (1, "y", 1), (None, None, 5)],
    )
    result = ordering.first_per_key(
        df, ["k"], [ordering.smallest_first("a")], n=F.count("*")
    )
    assert collect_row_multiset(result) == Counter([(1, "x", 9, 3), (None, None, 5, 1)])


def test_union_by_name_aligns_columns(frame):
    dfs = [
        frame("a int, b int", [(1, 2)]),
        frame("b int, a int", [(4, 3)]),
        frame("a int, b int", []),
    ]
    assert rows(union_by_name(dfs)) == [(1, 2), (3, 4)]


def test_tiled_join_balances_many_to_many_hot_key_across_partitions(spark):
    key = (
        F.when(F.col("id") < 2000, 0)
        .otherwise(F.nullif(F.col("id"), F.lit(2000)))
        .alias("key")
    )
    left, right = (
        spark.range(size).select(key, F.col("id").alias(name))
        for name, size in (("a", 2500), ("b", 2100))
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.tiled_join(left, right, ["key"], tile_rows=100)
        rows_per_partition = [
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("key", "a", "b"))
    assert rows(joined_df.agg(*checksum_aggs)) == rows(
        left.join(right, "key").agg(*checksum_aggs)
    )
    assert len(rows_per_partition) == 8 and max(
        rows_per_partition
    ) < 1.5 * statistics.fmean(rows_per_partition)


def test_skewed_lookup_matches_plain_left_join(frame):
    lookup_df = frame(
        "key int, name string",
        [(1, "same")] * 9 + [(2, str(n)) for n in range(9)] + [(3, None), (None, "")],
    )
    left_df = frame("key int", [(1,), (1,), (2,), (3,), (4,), (None,)])
    joined_df = joins.SkewedLookup(lookup_df, ["key"], band_rows=2).join_to(
        left_df, ["key"]
    )
    assert collect_row_multiset(joined_df) == collect_row_multiset(
        left_df.join(lookup_df, "key", "left")
    )


def test_skewed_lookup_weights_rows_by_hot_key_fan_out(frame):
    lookup = joins.SkewedLookup(
        frame("key int", [(1,)] * 8 + [(2,)]), ["key"], band_rows=2
    )
    assert dict(
        rows(lookup.weigh(frame("key int", [(1,), (2,), (None,)]), ["key"]))
    ) == {1: 8, 2: 1, None: 1}
