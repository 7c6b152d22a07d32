"""Test the pipeline stages on sample data augmented with synthetic duplicates, passages and edge-case rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from stammwerk.llm.queries import read_table
from stammwerk.operators.lineage import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    encode_without_special_tokens,
    random_words,
)
from tests.support import get_physical_plan, rows

FULL_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


def test_each_stage_removes_only_its_target_cases(spark, frame, samples):
    data_dir = str(samples / "sf0.01")
    rng = random.Random(1)
    sample = read_table(spark, data_dir, "documents")
    (item,) = (
        read_table(spark, data_dir, "benchmark")
        .orderBy(F.length("text"))
        .select("text")
        .first()
    )
    toxic_docs = sample.join(
        read_table(spark, data_dir, "labels").filter("toxic = 1"), "doc_id"
    ).filter("lang = 'en'")
    original = random_words(rng, 300)
    unique_text = " ".join(random_words(rng, 100))
    cases = {
        "original": " ".join(original),
        "toxic": " ".join(text for (text,) in rows(toxic_docs, "text")),
        "near copy": " ".join(apply_random_edits(rng, original, 2)),
        "quote": f"{' '.join(original[100:160])} {unique_text}",
        "nothing but a quote": " ".join(original[:60]),
        "leak": f"{' '.join(random_words(rng, 100))} {item}",
        "very long": " ".join(random_words(rng, 100_000)),
        "null": None,
        "empty": "",
    }
    synthetic_docs = frame(
        FULL_DOCUMENTS_SCHEMA,
        [(n, cases[name], None, name, None) for n, name in enumerate(cases, 10**6)],
    )
    edge_case_docs = frame(
        FULL_DOCUMENTS_SCHEMA,
        [(None, "no id", None, "odd", 5), *[(-1, "sent twice", "en", "odd", 10)] * 2],
    )
    docs = (
        sample.union(synthetic_docs)
        .union(edge_case_docs)
        .withColumns({name: F.lit(1) for name in CONFLICTING_COLUMN_NAMES})
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), case in zip(
        filters, ["toxic", "near copy", "nothing but a quote", "leak"], strict=True
    ):
        result = stage(spark, docs, data_dir)
        assert get_physical_plan(result).count("ArrowEvalPython") <= 1
        filtered_docs = materialize(result)
        del cases[case]
        assert (
            filtered_docs.dtypes == docs.dtypes
            and filtered_docs.count() > 0.8 * docs.count()
        )
        assert sorted(rows(filtered_docs.filter("doc_id >= 1e6"), "source")) == sorted(
            (name,) for name in cases
        )
        docs = filtered_docs

    assert rows(docs.filter("source = 'quote'"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]
    assert sorted(rows(docs.filter("source = 'odd'"), "text")) == [
        ("no id",),
        ("sent twice",),
    ]
    token_counts = dict(
        rows(pack(spark, docs, data_dir).groupBy("doc_id").sum("length"))
    )
    assert token_counts == {
        doc_id: len(encode_without_special_tokens(text)) + 1
        for doc_id, text in rows(docs, "doc_id", "text")
    }


def test_handles_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
