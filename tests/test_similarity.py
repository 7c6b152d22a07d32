"""Tests that validate the similarity joins against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest

from stammwerk.duplicates.jobs import similar_article_names
from stammwerk.operators import buckets
from stammwerk.operators.similarity import find_overlapping_sets, find_similar_sets
from tests.support import collect_row_multiset, rows, session_conf, measure_shuffle


def brute_force_similar_pairs(sets: dict[tuple, set]) -> dict[tuple, float]:
    return {
        (*a, b[1]): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if a[0] == b[0] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }


def assert_precision_and_recall(
    actual: list[tuple], expected: dict[tuple, float]
) -> None:
    assert len(actual) == len(set(actual))
    assert all(expected.get(row[:3]) == row[3] for row in actual)
    assert len(expected) > 10 and len(expected) - len(actual) <= math.ceil(
        0.02 * len(expected)
    )


def test_splitting_oversized_buckets_preserves_all_pairs(frame):
    rng = random.Random(1)
    sets = {}
    for cluster in range(12):
        base_tokens = [f"{cluster % 3}-{n}" for n in range(rng.randrange(4, 30))]
        for member in range(40):
            noise_tokens = [f"x{rng.randrange(25)}" for _ in range(rng.randrange(5))]
            sets[cluster % 2, f"{cluster}/{member}"] = {
                *rng.sample(base_tokens, len(base_tokens) - rng.randrange(3)),
                *noise_tokens,
            }
    df = frame(
        "scope int, name string, tokens array<string>",
        [(*key, sorted(tokens)) for key, tokens in sets.items()],
    )

    unsplit, split = (
        rows(find_similar_sets(df, ["scope"], Decimal("0.8"), max_bucket_size))
        for max_bucket_size in (1000, 3)
    )
    assert Counter(split) == Counter(unsplit)
    assert_precision_and_recall(split, brute_force_similar_pairs(sets))


def generate_set_clusters(cluster_size: int) -> dict[tuple, set]:
    """Generate ten clusters of sets with Jaccard similarity 0.5, plus a near duplicate of every twentieth set."""
    sets = {}
    for cluster, member in product(range(10), range(cluster_size)):
        name = f"{cluster}/{member}"
        sets[0, name] = {f"{cluster}-{n}" for n in range(20)} | {
            f"{name}-{n}" for n in range(10)
        }
        if member % 20 == 0:
            sets[0, f"{name} again"] = sets[0, name] | {"again"}
    return sets


def create_token_sets_df(frame, sets: dict[tuple, set]):
    return frame(
        "scope int, name string, tokens array<string>",
        [(*key, sorted(tokens)) for key, tokens in sets.items()],
    )


@pytest.mark.parametrize("members", [100, 800])
def test_false_positive_candidates_do_not_increase_shuffle_size(spark, frame, members):
    sets, pairs = generate_set_clusters(members), []
    df = create_token_sets_df(frame, sets)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        shuffle_metrics = measure_shuffle(
            spark,
            lambda: pairs.extend(
                rows(find_similar_sets(df, ["scope"], Decimal("0.8")))
            ),
        )
    assert len(pairs) == members // 2 and all(
        duplicate_name == f"{name} again" for _, name, duplicate_name, _ in pairs
    )
    assert 0 < shuffle_metrics["bytes"] < 1200 * len(sets)


@pytest.mark.parametrize(("compared", "crowd"), [(5, 1000), (1000, 10), (1000, 1000)])
def test_finds_all_near_duplicates_when_buckets_overflow(
    spark, frame, monkeypatch, compared, crowd
):
    monkeypatch.setattr(buckets, "SHARD_ENTRIES", 500)
    monkeypatch.setattr(buckets, "COMPARED_MEMBERS", compared)
    sets = {(n % 2, str(n)): {*map(str, range(60)), f"own {n}"} for n in range(80)}
    sets |= {(0, "four"): set("abcd"), (0, "five"): set("abcde")}
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        actual = collect_row_multiset(
            find_similar_sets(
                create_token_sets_df(frame, sets), ["scope"], Decimal("0.8"), crowd
            )
        )
    assert actual == Counter(
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(sets).items()
    )


def test_empty_input_returns_no_pairs(frame):
    assert find_similar_sets(
        create_token_sets_df(frame, {}), ["scope"], Decimal("0.8")
    ).isEmpty()


def test_similar_article_names(spark, erp_dir, duck):
    named_articles = duck.execute(
        "SELECT mandant, bezeichnung1 FROM artikel WHERE mandant IS NOT NULL AND bezeichnung1 IS NOT NULL"
    )
    names = {
        (tenant, " ".join(name.lower().split()))
        for tenant, name in named_articles.fetchall()
    }
    trigrams = {
        (tenant, name): {name[i : i + 3] for i in range(len(name) - 2)}
        for tenant, name in names
        if len(name) >= 3
    }
    assert_precision_and_recall(
        rows(similar_article_names(spark, erp_dir)), brute_force_similar_pairs(trigrams)
    )


@pytest.mark.parametrize("crowd", [1, 8, 1000])
def test_overlapping_sets_are_exact_for_any_skew_threshold(frame, crowd):
    rng = random.Random(2)
    sets = defaultdict(set)
    for name in range(120):
        sets[name % 2, name] |= {
            0,
            *(int(rng.paretovariate(0.5)) for _ in range(rng.randrange(1, 25))),
        }
    members = frame(
        "scope int, name int, item bigint",
        [(*key, item) for key, items in sets.items() for item in items],
    )

    expected = Counter()
    for a, b in combinations(sorted(sets, key=lambda key: (len(sets[key]), key)), 2):
        overlap = len(sets[a] & sets[b])
        if a[0] == b[0] and overlap >= 3 and 2 * overlap >= len(sets[a]):
            expected[*a, len(sets[a]), b[1], len(sets[b]), overlap] += 1
    assert (
        expected
        and collect_row_multiset(
            find_overlapping_sets(members, ["scope"], 3, Decimal("0.5"), crowd)
        )
        == expected
    )
