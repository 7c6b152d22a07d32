"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stammwerk.errors import SettingsError
from stammwerk.llm import queries
from stammwerk.llm.jaccard_join import JaccardJoin
from stammwerk.llm.partenum import Bands, ShingleSets
from stammwerk.llm.shared_keys import find_shared_keys
from stammwerk.llm.words import mix64
from stammwerk.operators.joins import tiled_join
from stammwerk.statements import load_statement
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, random_words
from tests.support import assert_matches_sql, collect_row_multiset, open_in_duckdb, rows


def build_shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_jaccard_join(
    texts: dict[int, str], percent: int, size: int
) -> tuple[Counter, Counter]:
    """Return the expected rows of `components` and `links`."""
    sets = {
        doc_id: build_shingles(text, size) for doc_id, text in sorted(texts.items())
    }
    min_id_by_set = {}
    canonical_ids = {
        doc_id: min_id_by_set.setdefault(shingles, doc_id) if shingles else doc_id
        for doc_id, shingles in sets.items()
    }
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(min_id_by_set.values(), 2)
    ]
    links = [pair for pair in overlaps if 100 * pair[2] >= percent * pair[3]]
    components = dict(canonical_ids)
    for a, b, *_ in links:
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return Counter(
        (doc_id, len(sets[doc_id]), components[doc_id], canonical_ids[doc_id])
        for doc_id in sets
    ), Counter(links)


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate edited copies around the similarity threshold, a sliding-window chain, and texts sharing a passage."""
    texts = []
    for length in (3, 6, 9, 25, 60, 150, 400):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 30 + 2))
            for _ in range(45)
        ]
    chain_words = random_words(rng, 300)
    passage = random_words(rng, 80)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 9)]
    texts += [passage + random_words(rng, rng.randrange(5, 40)) for _ in range(40)]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("percent", "size", "tile_sets"), [(80, 5, 4), (50, 2, 512)])
def test_links_and_components_match_brute_force(documents, percent, size, tile_sets):
    rng = random.Random(percent)
    threshold_pair = ["a b c d e f g h", "A B\tc d\ne f g h i"]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ä",
        "ä",
        "z " * 50,
        "z z z z z",
        "z z z z",
    ]
    corpus = [*generate_near_duplicate_texts(rng), *threshold_pair, *edge_cases]
    texts = dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus, strict=True))
    components, links = brute_force_jaccard_join(texts, percent, size)
    join = JaccardJoin(documents(texts.items()), percent, size, tile_sets)
    assert len(links) > 200
    assert collect_row_multiset(join.components()) == components
    assert collect_row_multiset(join.links()) == links


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_sets_at_threshold_share_enough_signatures_in_a_band(percent):
    rng = np.random.default_rng(percent)
    bands = Bands.of(percent)
    for num_shared in [*range(1, 200), 1000, 30_000]:
        num_differing = num_shared * 100 // percent - num_shared
        for num_left_only in {0, num_differing // 2}:
            features = rng.integers(
                2**64, size=num_shared + num_differing, dtype=np.uint64
            )
            pair = np.concatenate(
                [features[: num_shared + num_left_only], features[num_left_only:]]
            )
            signatures, set_ids, band_ids = bands.signatures(
                ShingleSets(pair, np.array([0, num_shared + num_left_only, len(pair)]))
            )
            shared_per_band = Counter(
                band_ids[
                    (set_ids == 0) & np.isin(signatures, signatures[set_ids == 1])
                ].tolist()
            )
            assert any(
                count > bands.spare[band] for band, count in shared_per_band.items()
            )


def test_candidate_pairs_stay_linear_for_large_clusters_and_boilerplate(
    documents, monkeypatch
):
    rng = random.Random(3)
    original, passage, template = (
        random_words(rng, length) for length in (150, 70, 85)
    )
    texts = [original, *[apply_random_edits(rng, original, 1) for _ in range(999)]]
    texts += [
        prefix + random_words(rng, 100 - len(prefix))
        for prefix in (passage, template)
        for _ in range(1000)
    ]
    pair_counts, verify = [], JaccardJoin._verified

    def record_pair_count(pairs):
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs, texts: verify(join, record_pair_count(pairs), texts),
    )
    monkeypatch.setattr(
        "stammwerk.llm.jaccard_join.tiled_join",
        lambda *args: record_pair_count(tiled_join(*args)),
    )
    components = JaccardJoin(documents(enumerate(map(" ".join, texts)))).components()
    assert collect_row_multiset(components, "component_id") == Counter(
        {(0,): 1000, **{(n,): 1 for n in range(1000, 3000)}}
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_link_counts_include_duplicates_of_both_endpoints(documents):
    chain_words = random_words(random.Random(6), 140)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 40, 5)]
    texts = dict(
        enumerate(
            [
                *chain,
                *chain[:3] * 2,
                *chain[:1] * 40,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    sets = {doc_id: build_shingles(text, 5) for doc_id, text in texts.items()}
    expected = Counter()
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if set_a and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b):
            expected.update((a, b))
    data = [*texts.items(), (0, texts[0]), (None, texts[0])]
    link_counts = JaccardJoin(documents(data)).link_counts()
    assert collect_row_multiset(link_counts, "doc_id", "n_links") == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in data
    )


def test_keeps_one_row_per_component(documents):
    words = random_words(random.Random(4), 20_000)
    data = [
        (5, " ".join(words)),
        (9, " ".join(words[100:])),
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "a b"),
    ]
    docs = documents([*data, (7, None), (8, None), (6, "")])
    deduplicated = JaccardJoin(docs).keep_one_per_component()
    assert deduplicated.columns == docs.columns
    assert collect_row_multiset(deduplicated, "doc_id", "row") == Counter(
        (doc_id, "row") for doc_id in (5, 2, None, 7, 8, 6)
    )


def test_finds_all_links_with_duplicate_rows(documents):
    words = random_words(random.Random(5), 204)
    data = [
        (1, " ".join(words[:170])),
        (2, " ".join(words[34:])),
        (3, " ".join(words)),
    ] * 2
    assert sorted(rows(JaccardJoin(documents(data)).links())) == [
        (1, 3, 166, 200),
        (2, 3, 166, 200),
    ]


def test_handles_empty_input_and_rejects_invalid_settings(documents):
    assert JaccardJoin(documents([])).keep_one_per_component().isEmpty()
    with pytest.raises(SettingsError):
        JaccardJoin(documents([]), percent=0)


def test_finds_shared_keys_within_and_across_partitions(documents):
    def compute_keys(batch: pa.RecordBatch) -> tuple:
        ids = batch["doc_id"].to_numpy()
        return (
            mix64(
                np.select([ids < 100, ids < 200], [0, ids // 2], ids).astype(np.uint64)
            ),
            ids,
            ids % 5,
        )

    result = find_shared_keys(
        documents([(n, "") for n in range(300)]), compute_keys, 300
    )
    assert sorted(rows(result, "doc_id", "tag")) == [(n, n % 5) for n in range(200)]
    assert Counter(collect_row_multiset(result, "key").values()) == {100: 1, 2: 50}


def test_sample_components_match_reference_sql(spark, corpus_dir):
    result = queries.near_duplicate_components(spark, corpus_dir)
    assert_matches_sql(
        result, open_in_duckdb(corpus_dir), load_statement("near_duplicate_components")
    )
