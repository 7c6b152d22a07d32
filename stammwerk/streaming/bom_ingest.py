"""Streaming ingestion of BOM lines, validated against the article master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stammwerk.articles import article_keys
from stammwerk.bom.graph import LINE_KEY
from stammwerk.extract.store import Extract
from stammwerk.extract.writer import append_to_extract
from stammwerk.operators.frames import all_not_null
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.sinks.publication import get_latest_release
from stammwerk.sources.masterdata import join_keys_to_article
from stammwerk.streaming.inbox import start

BOM_LINES = "bom_lines"


def with_line_status(lines: DataFrame, known_articles: DataFrame) -> DataFrame:
    """Add a `status` column: 'null_key', 'unknown_assembly', 'unknown_component' or 'ok'."""
    joined = lines
    for column in ("stueckliste", "element"):
        joined = lookup_join(
            joined,
            known_articles.withColumn(f"known_{column}", F.lit(True)),
            join_keys_to_article(column),
        )
    status = (
        F.when(~all_not_null(LINE_KEY), "null_key")
        .when(F.col("known_stueckliste").isNull(), "unknown_assembly")
        .when(F.col("known_element").isNull(), "unknown_component")
        .otherwise("ok")
    )
    return joined.select(*lines.columns, status.alias("status"))


def start_bom_ingest(
    lines: DataFrame, articles: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append each line and its status to the `bom_lines` table of the extract at `target`, creating it if needed.

    The article keys are materialized once and reused across micro-batches.
    """
    known_articles = materialize(article_keys(articles))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(with_line_status(batch, known_articles), batch_id, target)

    return start(
        lines.sparkSession,
        lines.writeStream.foreachBatch(ingest_batch),
        target,
        interval,
    )


def commit_batch(validated_lines: DataFrame, batch_id: int, target: str) -> None:
    """Commit the lines, manifests and batch ID atomically, so replaying a batch is idempotent."""
    latest_release = get_latest_release(validated_lines.sparkSession, target)
    if (
        latest_release is None
        or latest_release.properties.get("last_bom_batch", -1) < batch_id
    ):
        append_to_extract(
            latest_release, target, BOM_LINES, validated_lines, last_bom_batch=batch_id
        )


def read_ingested_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return the line count and total quantity ingested so far, per assembly and status."""
    lines = Extract.open(spark, target).read(BOM_LINES)
    totals = F.count("*").alias("line_count"), F.sum("menge").alias("menge")
    return lines.groupBy("mandant", "stueckliste", "status").agg(*totals)
