"""Test passage deduplication against a brute-force sliding-window reference implementation."""

import random
from collections import Counter

import pytest

from stammwerk.errors import SettingsError
from stammwerk.llm import queries
from stammwerk.llm.repeats import RepeatSearch
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, random_words
from tests.support import collect_row_multiset, rows


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def brute_force_remove_repeats(
    records: list[tuple], window_size: int, within_documents: bool = False
) -> Counter:
    first_seen, deduplicated = {}, Counter()
    for doc_id, text in sorted(records, key=lambda row: row[0]):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            location = (doc_id, start if within_documents else 0)
            if (
                first_seen.setdefault(words[start : start + window_size], location)
                != location
            ):
                removed_indices.update(range(start, start + window_size))
        deduplicated[
            doc_id,
            tuple(
                word for index, word in enumerate(words) if index not in removed_indices
            ),
        ] += 1
    return deduplicated


def collect_remaining_words(df) -> Counter:
    return Counter(
        (doc_id, split_words(text)) for doc_id, text in rows(df, "doc_id", "text")
    )


def test_removes_only_duplicate_passages_of_at_least_50_words(documents):
    rng = random.Random(1)
    source = random_words(rng, 400)
    long_text = random_words(rng, 30_000)
    word_lists = [
        long_text,
        apply_random_edits(rng, long_text, 200),
        *[apply_random_edits(rng, source, edits) for edits in range(12)],
    ]
    for length in [49, 50, 51, 120] * 3:
        passage = random_words(rng, length)
        word_lists += [
            random_words(rng, rng.randrange(40))
            + passage
            + random_words(rng, suffix_len)
            for suffix_len in (0, 3, 70)
        ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, "la " * 300]
    records = list(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    assert collect_remaining_words(
        RepeatSearch().cut(documents(records))
    ) == brute_force_remove_repeats(records, 50)


@pytest.mark.parametrize("within_documents", [False, True])
@pytest.mark.parametrize("block_suffixes", [3, 10_000])
def test_overlapping_repeats_match_brute_force_regardless_of_block_size(
    documents, within_documents, block_suffixes
):
    rng = random.Random(2)
    records = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)
    ] + [(80, "c d " * 20)]
    search = RepeatSearch(12, 4, within_documents, block_suffixes)
    assert collect_remaining_words(
        search.cut(documents(records))
    ) == brute_force_remove_repeats(records, 12, within_documents)


def test_preserves_data_outside_removed_passages(documents):
    first_text = "ö a b c d"
    later_text = "🔧  x\ta b\nc d \n y  "
    input_df = documents(
        [
            *[(1, first_text), (2, later_text)] * 2,
            (2, "q"),
            (3, "a b c d"),
            (None, first_text),
            (4, None),
        ]
    )
    result_df = RepeatSearch(4, 2).cut(input_df, "passages")
    assert result_df.columns == input_df.columns and collect_row_multiset(
        result_df, "row", "cut", "spans"
    ) == {("row", "cut", "spans"): 8}
    assert Counter(
        (row.doc_id, row.text, *map(tuple, row.passages)) for row in result_df.collect()
    ) == {
        (1, first_text): 2,
        (2, "🔧  x\ty  ", (5, 12, 4)): 2,
        (2, "q"): 1,
        (3, "", (0, 7, 4)): 1,
        (None, first_text): 1,
        (4, None): 1,
    }


def test_handles_empty_input_and_rejects_invalid_settings(documents):
    assert RepeatSearch().cut(documents([])).isEmpty()
    with pytest.raises(SettingsError):
        RepeatSearch(min_words=10)


def test_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    records = rows(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    result_df = queries.texts_without_repeats(spark, corpus_dir)
    expected = brute_force_remove_repeats(records, 50)
    assert collect_remaining_words(result_df) == expected
    assert dict(rows(result_df, "doc_id", "removed_words")) == {
        doc_id: len(split_words(dict(records)[doc_id])) - len(words)
        for doc_id, words in expected
    }
