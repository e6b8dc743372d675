"""Readers for the tables in an export directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.apprentices.layout import RAW_SCHEMA, RAW_TABLE
from rollbook.plans.apprentices.records import preaggregate_records, cast_records
from rollbook.plans.ingest.store import (
    EXTRACT_FOLDER,
    SNAPSHOT_PREFIX,
    STORE_TABLE,
    select_extracts,
)
from rollbook.sources.files import FILE_SCHEMA, FileSet, files_from_table
from rollbook.sources.tables import read_table, table_uri

# Timestamps of the snapshot that the standard reports are pinned to, and of the previous snapshot.
REPORTING_TIMESTAMP = "20250602_081500"
PREVIOUS_TIMESTAMP = "20240304_173005"


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the apprenticeship records submitted by the offices as unparsed strings."""
    return read_table(spark, table_uri(data_dir, RAW_TABLE), RAW_SCHEMA)


def read_typed_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return cast_records(read_raw_records(spark, data_dir), *columns)


def read_preaggregated_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return preaggregate_records(read_raw_records(spark, data_dir), *columns)


def store(spark: SparkSession, data_dir: str) -> FileSet:
    """Read the object store export, which has one row per file."""
    uri = table_uri(data_dir, STORE_TABLE)
    return files_from_table(read_table(spark, uri, FILE_SCHEMA), uri)


def extracts(spark: SparkSession, data_dir: str) -> FileSet:
    return select_extracts(store(spark, data_dir).under(EXTRACT_FOLDER))


def snapshot(
    spark: SparkSession, data_dir: str, timestamp: str = REPORTING_TIMESTAMP
) -> FileSet:
    return store(spark, data_dir).under(f"{SNAPSHOT_PREFIX}{timestamp}")
