"""Stream the article journal to track each changed article's migration status and daily counts of new defects."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stammwerk.extract.refresh import change_order, is_delete
from stammwerk.functions.articles import exclusion_rules, is_catch_all, is_unnamed
from stammwerk.functions.flags import yes_no
from stammwerk.operators.frames import all_not_null
from stammwerk.sources.masterdata import ARTICLE_KEY
from stammwerk.streaming.inbox import start_upsert_stream

DAY_KEY = ["change_day", "mandant"]
LATENESS_THRESHOLD = timedelta(hours=1)


def get_latest_migration_status(changes: DataFrame) -> DataFrame:
    """Return each article's migration status as of its latest change: 'Ja', 'Nein' or 'deleted'.

    Only max and min aggregates are used, so duplicates and arrival order do not affect the result, and the state
    is one row per article.
    """
    status = F.when(is_delete(), "deleted").otherwise(
        yes_no(~reduce(or_, exclusion_rules().values()))
    )
    latest = F.max(F.struct(change_order().alias("change"), status.alias("verdict")))
    return (
        changes.filter(all_not_null(ARTICLE_KEY))
        .groupBy(*ARTICLE_KEY)
        .agg(latest.alias("latest"), F.min("changed_at").alias("first_changed_at"))
        .select(
            *ARTICLE_KEY,
            "latest.verdict",
            "latest.change.change_id",
            "latest.change.changed_at",
            "first_changed_at"
        )
    )


def count_daily_defects(changes: DataFrame) -> DataFrame:
    """Count changes and the defects they introduce per change date and tenant, deduplicated by change ID."""
    metric_conditions = {
        "change_count": F.lit(True),
        "inserts": F.col("op") == "I",
        "deletes": is_delete(),
        "unnamed": ~is_delete() & is_unnamed(),
        "catch_all": ~is_delete() & is_catch_all(),
        "late_changes": F.col("received_at") - F.col("changed_at")
        > F.lit(LATENESS_THRESHOLD),
    }
    return (
        changes.dropDuplicates(["change_id"])
        .withColumn("change_day", F.col("changed_at").cast("date"))
        .groupBy(*DAY_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )


def start_migration_status_updates(
    changes: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each article's latest migration status into the keyed table at `target`."""
    return start_upsert_stream(
        get_latest_migration_status(changes), ARTICLE_KEY, target, interval
    )


def start_defect_monitor(
    changes: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily defect counts into the keyed table at `target`. Late changes count towards their event date."""
    return start_upsert_stream(count_daily_defects(changes), DAY_KEY, target, interval)
