"""Run the streaming jobs on a directory of exported tables that continuously receives new Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import find_exact_hot_keys
from rollbook.plans.apprentices.layout import RAW_SCHEMA, RAW_TABLE
from rollbook.plans.ingest.store import STORE_TABLE
from rollbook.plans.sales.stored import INCREMENTAL_TABLES
from rollbook.plans.sales.tables import SCHEMAS, SalesTables
from rollbook.sources.files import FILE_SCHEMA
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import stream_table, table_uri
from rollbook.streaming import apprentices, sales
from rollbook.streaming.sink import StreamOptions


def _stream_stored_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame]:
    return (stream_table(spark, table_uri(data_dir, STORE_TABLE), FILE_SCHEMA),)


def _stream_delivered_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame]:
    return (stream_table(spark, table_uri(data_dir, RAW_TABLE), RAW_SCHEMA),)


def _stream_sales_tables(
    spark: SparkSession, data_dir: str
) -> tuple[SalesTables, list[int]]:
    """Return the sales tables and the hot product IDs in the current order lines, recomputed on every start."""
    tables = SalesTables.in_folder(spark, data_dir)
    streams = {
        name: stream_table(spark, table_uri(data_dir, name), SCHEMAS[name])
        for name in INCREMENTAL_TABLES
    }
    return tables.replacing(**streams), find_exact_hot_keys(
        tables["order_lines"], "product_id"
    )


# Maps each stream name to its input reader and job.
STREAMS = {
    "extracts": (_stream_stored_files, apprentices.consolidate_arrivals),
    "dashboard-counts": (_stream_delivered_rows, apprentices.dashboard_counts),
    "region-growth": (_stream_delivered_rows, apprentices.region_growth),
    "distinct-records": (_stream_delivered_rows, apprentices.distinct_records),
    "delivery-monitor": (_stream_delivered_rows, apprentices.delivery_monitor),
    "order-totals": (_stream_sales_tables, sales.order_totals),
}


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    table_location: str,
    options: StreamOptions,
) -> DataFrame:
    """Run a stream until it terminates, resuming from any existing checkpoint, and return its output table."""
    read_inputs, start_query = STREAMS[name]
    table = StoredTable(spark, table_location)
    start_query(*read_inputs(spark, data_dir), table, options).awaitTermination()
    return table.read()
