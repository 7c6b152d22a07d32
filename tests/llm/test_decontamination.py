"""Test benchmark matching against a dynamic programming edit distance reference. All items are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stammwerk.llm import queries
from stammwerk.llm.decontamination import (
    best_match,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, random_words
from tests.support import collect_row_multiset, rows

ITEM_SCHEMA = "item_id long, text string"


def edit_distances_by_end_position(pattern, text) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = edit_distances_by_end_position(pattern, text)
    assert best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(20, 10**6), (35, 700), (0, 10**6)]
)
def test_finds_exactly_the_items_within_edit_distance_threshold(
    documents, frame, error_percent, block_bytes
):
    rng = random.Random(error_percent)
    items = [random_words(rng, length) for length in (1, 4, 5, 14, 30, 80)] + [
        rng.choices("abc", k=12)
    ]
    texts = [
        random_words(rng, num_edits % 3)
        + apply_random_edits(rng, item, num_edits)
        + rng.choices("abc", k=rng.randrange(15))
        for item in items
        for num_edits in range(len(item) // 2 + 1)
    ]
    expected = Counter(
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 100 * (distance := min(edit_distances_by_end_position(item, text)))
        <= error_percent * len(item)
    )
    inputs = documents(enumerate(map(" ".join, texts))), frame(
        ITEM_SCHEMA, enumerate(map(" ".join, items))
    )
    assert (
        collect_row_multiset(
            find_benchmark_items(*inputs, error_percent, block_bytes),
            "doc_id",
            "item_id",
            "distance",
        )
        == expected
    )


def test_locates_contamination_and_retains_edge_case_rows(documents, frame):
    item = "Which über-large number is the sum of two and two?"
    leaked_text = "WHICH Über large\nnumber is the total of two, and two"
    padding = " ".join(random_words(random.Random(1), 100_000))
    partial_matches = [
        (20, "which über large number is the"),
        (21, "sum of two and two"),
    ]
    contaminated_rows = [
        (10, f"🔧 {padding} {leaked_text}!"),
        (11, item),
        (11, item),
        (None, item),
    ]
    docs = documents(
        [*enumerate(EDGE_CASE_TEXTS), *partial_matches, *contaminated_rows]
    )
    benchmark = frame(ITEM_SCHEMA, [(1, item), (1, item), (2, None), (3, " ?! ")])

    report = contamination_report(docs, benchmark)
    assert (
        collect_row_multiset(report.filter("contaminated"), "doc_id")
        == {(10,): 1, (11,): 2, (None,): 1}
        and report.count() == 12
    )
    ((match,),) = report.filter("doc_id = 10").select("matches").first()
    assert tuple(match) == (1, 1, len(padding) + 3, len(padding) + 3 + len(leaked_text))
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_row_multiset(
        clean_docs, "doc_id"
    ) == collect_row_multiset(report.filter("NOT contaminated"), "doc_id")


def test_handles_empty_tables(documents, frame):
    assert contamination_report(documents([]), frame(ITEM_SCHEMA, [(1, "a")])).isEmpty()
    assert rows(
        contamination_report(documents([(1, "a")]), frame(ITEM_SCHEMA, []))
    ) == [(1, False, [])]


def test_sample_contamination_matches_substring_search(spark, corpus_dir):
    items = rows(queries.read_table(spark, corpus_dir, "benchmark"), "text")
    texts = rows(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: any(item in text for (item,) in items) for doc_id, text in texts
    }
    assert any(expected.values())
    assert (
        dict(
            rows(
                queries.benchmark_contamination(spark, corpus_dir),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )
