import shutil
from collections import Counter
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stammwerk.errors import TABLE_FAILURES, ConcurrentUpdateError, MissingInputError
from stammwerk.sinks import keyed
from stammwerk.sinks.publication import (
    DraftRelease,
    open_release,
    publish,
    publish_table,
)
from tests.support import collect_row_multiset, rows


def test_new_release_supersedes_previous_without_deleting_data(spark, target):
    first_release = publish({"a": spark.range(1), "b": spark.range(2)}, target)
    publish({"a": spark.range(3)}, target)
    latest_release = open_release(spark, target)
    assert {
        name: dataset.rows for name, dataset in latest_release.datasets.items()
    } == {"a": 3}
    assert first_release.read("b").count() == 2
    with pytest.raises(MissingInputError, match="no dataset named b"):
        latest_release.read("b")


def test_failed_run_publishes_nothing(spark, target):
    publish({"a": spark.range(1)}, target)
    with pytest.raises(TABLE_FAILURES):
        publish(
            {
                "a": spark.range(5),
                "b": spark.range(1).select(
                    F.raise_error("boom").cast("int").alias("id")
                ),
            },
            target,
        )
    assert rows(open_release(spark, target).read("a")) == [(0,)]


def test_stale_draft_cannot_overwrite_newer_release(spark, target):
    stale_draft = DraftRelease(
        spark, target, base=publish({"a": spark.range(1)}, target)
    )
    publish({"a": spark.range(2)}, target)
    with pytest.raises(ConcurrentUpdateError):
        stale_draft.publish()
    assert open_release(spark, target).read("a").count() == 2


def test_dataset_paths_stay_inside_target_and_are_relocatable(spark, target, tmp_path):
    names = ["../up", "_hidden", "hidden", "Stück liste", "Stäck liste", "a*b"]
    publish({name: spark.range(size) for size, name in enumerate(names)}, target)
    assert [path.name for path in tmp_path.iterdir()] == ["target"]
    copied_release = open_release(
        spark, str(shutil.copytree(target, tmp_path / "copy"))
    )
    assert [copied_release.read(name).count() for name in names] == list(
        range(len(names))
    )


def test_csv_round_trip_preserves_values_except_empty_strings(frame, target):
    # Generate every combination of up to three characters that commonly break CSV parsing.
    special_chars = [
        "",
        '"',
        ";",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\0",
        "🔧",
        chr(0x85),
        chr(0x2028),
        chr(0xFEFF),
    ]
    values = ["".join(parts) for parts in product(special_chars, repeat=3)] + [
        "NULL",
        "NA",
        "\\N",
        "007",
        "x" * 100_000,
        None,
    ]
    input_rows = [(value, Decimal("-0.0001"), value) for value in values] + [
        (None, None, None)
    ]
    result_df = publish_table(
        "t",
        frame("a string, `Preis-Netto` decimal(19,4), b string", input_rows),
        target,
        "csv",
    )
    assert collect_row_multiset(result_df) == Counter(
        (a or None, price, b or None) for a, price, b in input_rows
    )


@pytest.mark.parametrize(
    "content", ['"b";"a"\n1;2\n', '"a";"b"\n1;x\n', '"a";"b"\n1;2;3\n', '"a";"b"\n1\n']
)
def test_csv_read_fails_on_header_mismatch_or_malformed_record(frame, target, content):
    release = publish({"t": frame("a int, b int", [(1, 2)])}, target, "csv")
    (Path(release.paths("t")[0]) / "edited.csv").write_text(content)
    with pytest.raises(TABLE_FAILURES):
        release.read("t").collect()


def test_empty_csv_includes_header(frame, target):
    release = publish({"t": frame("a int, b int", [])}, target, "csv")
    assert [file.read_text() for file in Path(release.paths("t")[0]).glob("*.csv")] == [
        '"a";"b"\n'
    ]


def test_upsert_replaces_rows_by_key_and_compacts(spark, frame, target):
    for batch in (
        [(1, "a"), (None, "b")],
        [(1, "c")],
        [(1, "c")],
        [(None, "d"), (2, "e")],
    ):
        keyed.upsert(frame("k int, v string", batch), ["k"], target, fold_after=2)
    assert collect_row_multiset(keyed.read_current(spark, target)) == Counter(
        [(1, "c"), (None, "d"), (2, "e")]
    )
    assert len(open_release(spark, target).paths(keyed.ROWS)) == 2


def test_compaction_preserves_rows_and_limits_directory_count(
    spark, target, monkeypatch
):
    monkeypatch.setattr("stammwerk.sinks.publication.FOLDERS_PER_MERGE", 3)
    release, directory_counts = None, []
    for number in range(10):
        draft = DraftRelease(spark, target, base=release)
        draft.append("numbers", spark.range(number, number + 1, 1, 1))
        draft.compact("numbers")
        release = draft.publish()
        directory_counts.append(len(release.paths("numbers")))
    assert directory_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(rows(release.read("numbers"))) == [(number,) for number in range(10)]
