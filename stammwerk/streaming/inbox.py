"""Read Parquet files from the legacy system's landing directories and start streaming queries on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stammwerk.sinks.keyed import upsert

# The columns read by the streams. Source files may contain additional columns.
BOM_SCHEMA = "mandant bigint, stueckliste string, element string, menge decimal(19,4), sortierung int"
JOURNAL_SCHEMA = (
    "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    "mandant bigint, artikelnummer string, bezeichnung1 string, isteinmalartikel int, aktiv int"
)
DECISION_SCHEMA = "decision_id bigint, mandant bigint, artikelnummer string, reviewer string, decided_at timestamp_ntz"

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files in a directory, reading at most `files_per_batch` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint under `target`, so the checkpoint and output stay in sync.

    A query copies the session config at startup, so the state store settings are only applied temporarily.
    Settings already present on the session take precedence.
    """
    writer = writer.option("checkpointLocation", f"{target}/_checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    temp_conf = {
        key: value
        for key, value in ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in temp_conf.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key in temp_conf:
            spark.conf.unset(key)


def start_upsert_stream(
    aggregates: DataFrame, keys: list[str], target: str, interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a keyed table, writing only the rows updated by each micro-batch."""
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, keys, target)
    )
    return start(aggregates.sparkSession, writer, target, interval)
