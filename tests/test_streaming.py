"""Streaming tests that feed synthetic files in two batches, restarting each query from its checkpoint in between."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from stammwerk.extract.store import Extract
from stammwerk.extract.writer import write_extract
from stammwerk.sinks.keyed import read_current
from stammwerk.sinks.publication import FOLDERS_PER_MERGE, DraftRelease, open_release
from stammwerk.sources.base import SourceTable
from stammwerk.streaming import bom_ingest, journal, stale_decisions
from stammwerk.streaming.inbox import (
    BOM_SCHEMA,
    DECISION_SCHEMA,
    JOURNAL_SCHEMA,
    ROCKSDB_STATE_CONF,
    read_inbox,
)
from tests.support import collect_row_multiset, rows

START = datetime(2026, 6, 1, 23, 30)


def make_change_event(
    change_id: int,
    op: str,
    article_number: str | None,
    offset: timedelta,
    name: str = "Ventil",
    delay_minutes: int = 0,
) -> tuple:
    return (
        change_id,
        op,
        START + offset,
        START + offset + timedelta(minutes=delay_minutes),
        1,
        article_number,
        name,
        0,
        -1,
    )


FIRST_CHANGES = [
    make_change_event(3, "D", "A", timedelta(days=90)),
    make_change_event(4, "I", "999", timedelta(0), delay_minutes=60),
]
LATER_CHANGES = [
    FIRST_CHANGES[1],
    make_change_event(1, "U", "A", timedelta(0), " ", delay_minutes=61),
    make_change_event(5, "U", "B", timedelta(0), " "),
    make_change_event(6, "U", "B", timedelta(0)),
    make_change_event(7, "U", None, timedelta(0)),
]


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Provide a helper that appends rows to the inbox for their schema and returns that inbox as a stream."""

    def append_to_inbox(schema: str, records: list):
        inbox_path = str(tmp_path / schema.split()[0])
        frame(schema, records).write.mode("append").parquet(inbox_path)
        return read_inbox(spark, inbox_path, schema)

    return append_to_inbox


def delete_checkpoint_commit(target: str, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the write and the checkpoint commit."""
    for path in Path(target, "_checkpoint", "commits").glob(f"*{batch_id}*"):
        path.unlink()


def test_bom_lines_are_appended_exactly_once(spark, frame, deliver, target):
    articles_df = frame(
        "mandant bigint, artikelnummer string",
        [(1, "A"), (1, "A"), (1, "B"), (1, None)],
    )
    valid_line = (1, "A", "B", Decimal(2), 1)
    for lines in (
        [valid_line, valid_line, (1, "A", None, None, 1)],
        [valid_line, (2, "A", "B", Decimal(1), 1), (1, "A", "b", Decimal(1), 1)],
    ):
        bom_ingest.start_bom_ingest(
            deliver(BOM_SCHEMA, lines), articles_df, target
        ).awaitTermination()
        delete_checkpoint_commit(target, 0)
    assert collect_row_multiset(
        bom_ingest.read_ingested_totals(spark, target)
    ) == Counter(
        [
            (1, "A", "ok", 3, 6),
            (1, "A", "null_key", 1, None),
            (2, "A", "unknown_assembly", 1, 1),
            (1, "A", "unknown_component", 1, 1),
        ]
    )
    row_count_query = (
        "SELECT `table`, rows, (SELECT count(*) FROM bom_lines) FROM _tables"
    )
    assert rows(Extract.open(spark, target).sql(row_count_query)) == [
        ("bom_lines", 6, 6)
    ]


def test_bom_lines_are_added_to_existing_extract_manifest(spark, frame, target):
    write_extract(
        spark,
        lambda _: spark.range(3),
        "Firma",
        [SourceTable("Firma", "dbo", "KHKArtikel")],
        target,
    )
    for batch_id in (0, 1, 1):
        bom_ingest.commit_batch(frame("element string", [("A",)]), batch_id, target)
    manifest_df = Extract.open(spark, target).read("_tables")
    assert sorted(rows(manifest_df, "table", "rows")) == [
        ("KHKArtikel", 3),
        ("bom_lines", 2),
    ]


def test_late_change_does_not_overwrite_newer_verdict(spark, deliver, target):
    for changes in (FIRST_CHANGES, LATER_CHANGES):
        journal.start_migration_status_updates(
            deliver(JOURNAL_SCHEMA, changes), target
        ).awaitTermination()
    assert sorted(
        rows(
            read_current(spark, target),
            "artikelnummer",
            "verdict",
            "change_id",
            "first_changed_at",
        )
    ) == [
        ("999", "Nein", 4, START),
        ("A", "deleted", 3, START),
        ("B", "Ja", 6, START),
    ]
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_late_changes_update_daily_totals_without_double_counting(
    spark, deliver, target
):
    for changes in (FIRST_CHANGES, LATER_CHANGES):
        journal.start_defect_monitor(
            deliver(JOURNAL_SCHEMA, changes), target
        ).awaitTermination()
        delete_checkpoint_commit(target, 0)
    assert sorted(rows(read_current(spark, target))) == [
        (date(2026, 6, 1), 1, 5, 1, 0, 2, 1, 1),
        (date(2026, 8, 30), 1, 1, 0, 1, 0, 0, 0),
    ]


def test_alerts_cover_seven_day_window_regardless_of_arrival_order(
    spark, deliver, target
):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    decision = (1, 1, "A", "someone", START)
    batches = [
        (
            [decision],
            [
                make_change_event(1, "U", "A", microsecond),
                make_change_event(2, "U", "A", timedelta(0)),
                make_change_event(3, "D", "B", week),
            ],
        ),
        (
            [
                decision,
                (2, 1, "B", None, START),
                (3, 1, "B", None, None),
                (4, 1, None, None, START),
            ],
            [
                make_change_event(1, "U", "A", microsecond),
                make_change_event(4, "U", "A", week),
                make_change_event(5, "U", "A", week + microsecond),
                make_change_event(6, "U", None, microsecond),
            ],
        ),
    ]
    for decisions, changes in batches:
        streams = deliver(DECISION_SCHEMA, decisions), deliver(JOURNAL_SCHEMA, changes)
        stale_decisions.start_stale_alerts(*streams, target).awaitTermination()
    assert sorted(
        rows(stale_decisions.read_alerts(spark, target), "decision_id", "change_id")
    ) == [
        (1, 1),
        (1, 4),
        (2, 3),
    ]


def test_folders_per_read_stay_bounded_as_batches_accumulate(
    spark, frame, target, monkeypatch
):
    folder_counts = []
    original_read = DraftRelease.read

    def spy_read(draft: DraftRelease, name: str, folders: list[str] | None = None):
        folder_counts.append(
            len(draft.datasets[name].folders if folders is None else folders)
        )
        return original_read(draft, name, folders)

    monkeypatch.setattr(DraftRelease, "read", spy_read)
    decision_df = stale_decisions.as_events(
        frame(DECISION_SCHEMA, [(1, 1, "A", None, START)]), "decision"
    )
    num_batches = FOLDERS_PER_MERGE + 3
    for n in range(1, num_batches + 1):
        changes = [
            make_change_event(n, "U", "A", timedelta(seconds=n)),
            make_change_event(-n, "U", "A", timedelta(days=-30 * n)),
        ]
        events_df = decision_df.union(
            stale_decisions.as_events(frame(JOURNAL_SCHEMA, changes), "change")
        )
        stale_decisions.record_batch(events_df, target)
    assert sorted(rows(stale_decisions.read_alerts(spark, target), "change_id")) == [
        (n + 1,) for n in range(num_batches)
    ]
    assert max(folder_counts) <= FOLDERS_PER_MERGE
    assert len(open_release(spark, target).paths(stale_decisions.ALERTS)) == 4
