"""Streaming jobs for delivered apprentice rows and incoming extracts."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.tally import RECORD_COUNT_COLUMN
from rollbook.plans.apprentices.dashboard import DASHBOARD_COLUMNS
from rollbook.plans.apprentices.growth import (
    GROWTH_COLUMNS,
    regional_totals,
    with_regional_growth,
)
from rollbook.plans.apprentices.layout import PARSED_COLUMNS, RECORD_COLUMNS
from rollbook.plans.apprentices.records import is_late, cast_records, with_parsed_values
from rollbook.plans.ingest.jobs import append_extracts
from rollbook.plans.ingest.store import file_kind
from rollbook.sources.files import files_from_table
from rollbook.sources.stored_table import StoredTable
from rollbook.streaming.sink import StreamOptions, upsert_aggregate_stream, write_stream


def consolidate_arrivals(
    objects_df: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Append the typed records of each CSV extract in a stream of stored objects, and log each file's load status.

    For a plain directory, schedule ``load_new_extracts`` instead: a file stream skips names that start with ``_``.
    """

    def append_batch(batch_df: DataFrame, metadata: Mapping) -> None:
        append_extracts(files_from_table(batch_df), table, metadata)

    return write_stream(
        objects_df.where(file_kind(col("object_key")) == "extract"),
        table,
        "append",
        append_batch,
        options,
    )


def dashboard_counts(
    raw_df: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain record counts by state, occupation and fiscal date. Every dashboard view derives from these counts."""
    counts_df = (
        cast_records(raw_df, *DASHBOARD_COLUMNS, "delivered_at")
        .groupBy("state", "occupation", col("fiscal_year").alias("fiscal_date"))
        .agg(
            count("*").alias("apprentices"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    return upsert_aggregate_stream(
        counts_df, table, ["state", "occupation", "fiscal_date"], options
    )


def to_dashboard_input(counts_df: DataFrame) -> DataFrame:
    """Convert the stored counts to the pre-aggregated input that dashboard views accept in place of records."""
    return counts_df.selectExpr(
        "state",
        "occupation",
        "fiscal_date AS fiscal_year",
        f"apprentices AS {RECORD_COUNT_COLUMN}",
    )


def region_growth(
    raw_df: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain the growth report. A late record also changes the next year's growth, so each batch overwrites it."""

    def overwrite_report(totals_df: DataFrame, metadata: Mapping) -> None:
        table.replace(with_regional_growth(totals_df), notes=metadata)

    return write_stream(
        regional_totals(cast_records(raw_df, *GROWTH_COLUMNS)),
        table,
        "complete",
        overwrite_report,
        options,
    )


def distinct_records(
    raw_df: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate typed records across batches, appending only the first occurrence of each.

    ``dropDuplicates`` shuffles all duplicates of a record to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    records_df = cast_records(raw_df, *RECORD_COLUMNS)
    deduplicated_df = records_df.mapInArrow(
        deduplicate_batches, records_df.schema
    ).dropDuplicates()
    return write_stream(deduplicated_df, table, "append", table.append, options)


def delivery_monitor(
    raw_df: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain counts of total rows, late rows and rows that lose a value when cast, by delivery week."""
    parsed_df = with_parsed_values(raw_df.select("delivered_at", *PARSED_COLUMNS))
    flagged_df = parsed_df.selectExpr(
        "delivered_at",
        "typed_fiscal_year AS fiscal_year",
        "lost_columns != '' AS is_lossy",
    )
    weekly_df = flagged_df.groupBy(
        trunc(col("delivered_at").cast("date"), "week").alias("week_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(is_late()).alias("late_rows"),
        count_if("is_lossy").alias("lossy_rows"),
    )
    return upsert_aggregate_stream(weekly_df, table, ["week_start"], options)
