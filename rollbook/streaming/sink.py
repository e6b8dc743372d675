"""Exactly-once streaming sink for stored tables."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.session import borrowed_settings
from rollbook.sources.stored_table import StoredTable

# Writes a micro-batch to the table in a single commit, together with the given metadata.
BatchWriter = Callable[[DataFrame, Mapping], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a stream temporarily overrides the session config, so streams start one at a time.
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """State partitioning and trigger options for a streaming query.

    The first start fixes ``state_partitions`` for the lifetime of the checkpoint, so size it for the eventual state,
    at about one partition per gigabyte. ``every`` is the trigger interval, such as ``"1 minute"``.
    If it is unset, the stream processes all available data and stops.
    """

    state_partitions: int
    every: str | None = None


def write_stream(
    df: DataFrame,
    table: StoredTable,
    output_mode: str,
    write_batch: BatchWriter,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query that commits to ``table`` once per micro-batch.

    The checkpoint is stored in the table's directory, and each batch ID is committed with its rows.
    A batch that Spark replays after a restart is therefore detected and not applied again.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version().notes.get("batch_no", -1):
            write_batch(batch_df, {"batch_no": batch_id})
        else:
            # Stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_idempotently)
        .trigger(**trigger)
    )
    with _stream_start_lock, borrowed_settings(
        table.spark, _build_state_store_config(table.spark, options.state_partitions)
    ):
        return writer.option("checkpointLocation", f"{table.uri}/_checkpoint").start()


def upsert_aggregate_stream(
    aggregate_df: DataFrame,
    table: StoredTable,
    key_columns: Sequence[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each batch writes only the groups that it changed."""
    return write_stream(
        aggregate_df,
        table,
        "update",
        lambda batch_df, metadata: table.upsert(batch_df, key_columns, notes=metadata),
        options,
    )


def _build_state_store_config(
    spark: SparkSession, num_partitions: int
) -> dict[str, str]:
    """Return the shuffle partition count and state store defaults for state that may exceed memory.

    A streaming query copies the session config when it starts.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Every partition keeps its own write buffer in memory between batches, and an executor may hold many.
        "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    }
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    return {**settings, "spark.sql.shuffle.partitions": str(num_partitions)}
