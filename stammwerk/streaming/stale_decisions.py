"""Alerts for articles that changed shortly after a review decision.

Either event can arrive arbitrarily late, so none can be evicted. A stream-stream join would hold them all in state
and send every event for a hot article key to one task. Instead, events are stored in a table partitioned by period.
Each micro-batch reads only its own and adjacent periods, and matches events with a tiled batch join.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import tiled_join
from stammwerk.operators.lineage import materialize
from stammwerk.session import run_steps_concurrently
from stammwerk.sinks.publication import (
    FOLDERS_PER_MERGE,
    DraftRelease,
    get_latest_release,
    open_release,
)
from stammwerk.sources.masterdata import ARTICLE_KEY
from stammwerk.streaming.inbox import start

STALENESS_WINDOW = timedelta(days=7)
EVENTS = "events"
ALERTS = "alerts"

# The common event fields (ID, detail, timestamp) and their source columns for each event kind.
EVENT_FIELDS = ["id", "detail", "at"]
COLUMNS_BY_EVENT_KIND = {
    "decision": ["decision_id", "reviewer", "decided_at"],
    "change": ["change_id", "op", "changed_at"],
}


def start_stale_alerts(
    decisions: DataFrame, changes: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append one alert to `target` per decision and later change to the same article within `STALENESS_WINDOW`."""
    events = as_events(decisions, "decision").unionByName(as_events(changes, "change"))
    writer = events.writeStream.foreachBatch(
        lambda batch, _: record_batch(batch, target)
    )
    return start(events.sparkSession, writer, target, interval)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return open_release(spark, target, "alert table").read(ALERTS)


def as_events(df: DataFrame, kind: str) -> DataFrame:
    events = df.select(*ARTICLE_KEY, *COLUMNS_BY_EVENT_KIND[kind]).toDF(
        *ARTICLE_KEY, *EVENT_FIELDS
    )
    valid_events = events.filter(all_not_null([*ARTICLE_KEY, "at"]))
    period = F.floor(F.unix_date(F.to_date("at")) / STALENESS_WINDOW.days)
    return valid_events.withColumns({"kind": F.lit(kind), "period": period})


def record_batch(batch: DataFrame, target: str) -> None:
    """Commit the batch's new events and resulting alerts atomically. Replaying a batch is idempotent."""
    spark = batch.sparkSession
    draft = DraftRelease(spark, target, base=get_latest_release(spark, target))
    batch_periods = {
        period for (period,) in batch.select("period").distinct().collect()
    }
    periods_to_read = {
        period + offset for period in batch_periods for offset in (-1, 0, 1)
    }
    existing_events = (
        draft.read_parts(EVENTS, periods_to_read)
        if EVENTS in draft.datasets
        else batch.limit(0)
    )
    new_events = materialize(
        batch.distinct()
        .join(existing_events, ["kind", "id"], "left_anti")
        .select(*batch.columns)
    )

    def write_events() -> None:
        periods_to_compact = [
            period
            for period in batch_periods
            if draft.parts(EVENTS)[period] >= FOLDERS_PER_MERGE - 1
        ]
        events = (
            new_events.unionByName(draft.read_parts(EVENTS, periods_to_compact))
            if periods_to_compact
            else new_events
        )
        draft.write_parts(EVENTS, events, F.col("period"), replacing=periods_to_compact)

    def write_alerts() -> None:
        draft.append(ALERTS, find_stale_decisions(new_events, existing_events))
        draft.compact(ALERTS)

    run_steps_concurrently(spark, write_events, write_alerts)
    draft.publish()


def find_stale_decisions(
    new_events: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Join decisions to the changes that make them stale, where at least one side is in `new_events`.

    Events are bucketed into periods of length `STALENESS_WINDOW`. A decision joins only to changes in the same or
    the next period, so events far apart in time are never compared, even for a hot article key.
    """
    events = new_events.withColumn("is_new", F.lit(True)).unionByName(
        existing_events.withColumn("is_new", F.lit(False))
    )
    period, is_new = F.col("period"), F.col("is_new")

    def build_join_side(
        kind: str, periods: Column, new_decision_flags: Column
    ) -> DataFrame:
        flagged = events.filter(F.col("kind") == kind).withColumn(
            "of_new_decision", F.explode(new_decision_flags)
        )
        exploded = flagged.select(
            *ARTICLE_KEY, *EVENT_FIELDS, "of_new_decision", F.explode(periods)
        )
        return exploded.toDF(
            *ARTICLE_KEY, *COLUMNS_BY_EVENT_KIND[kind], "of_new_decision", "period"
        )

    decisions = build_join_side(
        "decision", F.array(period, period + 1), F.array(is_new)
    )
    changes = build_join_side(
        "change",
        F.array(period),
        F.when(is_new, F.lit([True, False])).otherwise(F.lit([True])),
    )
    delay = F.col("changed_at") - F.col("decided_at")
    return (
        tiled_join(decisions, changes, [*ARTICLE_KEY, "period", "of_new_decision"])
        .filter((delay > F.lit(timedelta(0))) & (delay <= F.lit(STALENESS_WINDOW)))
        .select(
            "decision_id",
            "change_id",
            *ARTICLE_KEY,
            "reviewer",
            "op",
            "decided_at",
            "changed_at"
        )
    )
