"""Queries that run a streaming job over the exported tables until all input is processed, then return its output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollbook.plans.apprentices.layout import RAW_TABLE
from rollbook.plans.apprentices.records import (
    count_non_null_columns,
    report_year,
    sum_headcount,
)
from rollbook.plans.ingest.store import STORE_TABLE
from rollbook.sources.markers import total_bytes
from rollbook.sources.tables import count_rows, table_uri
from rollbook.streaming.exports import run_stream
from rollbook.streaming.sink import StreamOptions
from rollbook.workspace import new_scratch_dir

_MIN_STATE_PARTITIONS = 8
_EXPORTED_BYTES_PER_PARTITION = 64 << 20
_ROWS_PER_PARTITION = 1_000_000


def stream_consolidate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the extracts as they arrive and return control totals per source file and year."""
    records = _run_stream_to_completion(spark, data_dir, "extracts", STORE_TABLE)
    return records.groupBy("source_file", report_year()).agg(
        count("*").alias("row_count"),
        F.sum(count_non_null_columns()).alias("filled_values"),
        sum_headcount(records).alias("total_apprentices"),
    )


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running record counts per state, occupation and fiscal date."""
    return _run_stream_to_completion(spark, data_dir, "dashboard-counts")


def stream_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated regional growth report."""
    return _run_stream_to_completion(spark, data_dir, "region-growth")


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, regardless of how often or how late they arrive."""
    return _run_stream_to_completion(spark, data_dir, "distinct-records")


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running metrics for volume, lateness and type conversion losses per delivery week."""
    return _run_stream_to_completion(spark, data_dir, "delivery-monitor")


def stream_sales_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's running reported total from the order line and header streams."""
    return _run_stream_to_completion(spark, data_dir, "order-totals", "order_lines")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream: str, main_table: str = RAW_TABLE
) -> DataFrame:
    """Run a stream over bounded input, deriving the number of state partitions from the input size.

    Row count matters as well as bytes: repetitive columns compress well in Parquet but not in the state store.
    """
    uri = table_uri(data_dir, main_table)
    partitions_by_bytes = math.ceil(
        total_bytes(spark, uri) / _EXPORTED_BYTES_PER_PARTITION
    )
    partitions_by_rows = math.ceil(count_rows(spark, uri) / _ROWS_PER_PARTITION)
    options = StreamOptions(
        max(_MIN_STATE_PARTITIONS, partitions_by_bytes, partitions_by_rows)
    )
    return run_stream(spark, stream, data_dir, new_scratch_dir(spark, stream), options)
