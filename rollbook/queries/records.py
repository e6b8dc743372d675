"""Queries that cast, validate, publish and store the raw records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    length,
    lit,
    nullif,
    regexp_extract,
    year,
)

from rollbook.functions.dates import parse_month_day_year, parse_spaced_datetime
from rollbook.functions.text import ascii_upper, clean_text
from rollbook.operators import profile
from rollbook.operators.columns import derive
from rollbook.operators.conform import ColumnSpec, conform
from rollbook.plans import codes
from rollbook.plans.apprentices import quality, stored
from rollbook.plans.apprentices.layout import RAW_SPECS, PARSED_COLUMNS, TEXT_COLUMNS
from rollbook.plans.apprentices.records import (
    count_non_null_columns,
    is_late,
    report_year,
    sum_headcount,
    with_labels,
)
from rollbook.plans.ingest.snapshots import publish, read_published
from rollbook.plans.sales.tables import SalesTables
from rollbook.queries import inputs
from rollbook.sources.stored_table import StoredTable
from rollbook.workspace import new_scratch_dir

PUBLISHED_AT = datetime(2025, 7, 1, 9, 5, 3, tzinfo=timezone.utc)
CORRECTED_YEAR = 2020
# Cutoff for the first batch when replaying the delivery history.
FIRST_MERGE_AT = "2022-01-01"


def conform_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to the record schema; invalid values become null."""
    return inputs.read_typed_records(spark, data_dir)


def cast_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw date and integer columns using each column's converter."""
    return inputs.read_typed_records(spark, data_dir, *PARSED_COLUMNS, "source_file")


def custom_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw rows to custom column specs: one passthrough, three converted and one missing from the source."""
    specs = [
        ColumnSpec("raw_number", "apprentice_number"),
        ColumnSpec("state", "state", "string", _state_code),
        ColumnSpec("age_from", "age", "int", _parse_age_lower_bound),
        ColumnSpec("start_date", "start_date", "date", _parse_start_date),
        ColumnSpec("sponsor_count", "sponsor_count", "int"),
    ]
    return conform(
        inputs.read_raw_records(spark, data_dir), specs, keep=["source_file"]
    )


def _state_code(text: Column) -> Column:
    return ascii_upper(clean_text(text))


def _parse_age_lower_bound(band: Column) -> Column:
    return nullif(regexp_extract(band, r"^[ \t]*(\d{1,9})(?!\d)", 1), lit(""))


def _parse_start_date(text: Column) -> Column:
    return coalesce(parse_spaced_datetime(text), parse_month_day_year(text))


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map region and status codes in the typed records to labels; unknown codes pass through."""
    return with_labels(inputs.read_typed_records(spark, data_dir))


def recode_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's program number and region label."""
    return with_labels(
        inputs.read_typed_records(spark, data_dir, "program_number", "region")
    )


def recode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's apprentice number and status label."""
    return with_labels(
        inputs.read_typed_records(
            spark, data_dir, "apprentice_number", "apprentice_status_code"
        )
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's reporting year, the corresponding training year and a late-arrival flag."""
    records = inputs.read_typed_records(
        spark,
        data_dir,
        "apprentice_number",
        "start_date",
        "fiscal_year",
        "delivered_at",
    )
    return derive(
        records,
        year=report_year(),
        training_year=col("year") - year("start_date") + 1,
        is_late=is_late(),
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the typed table."""
    return profile.table_shape(inputs.read_typed_records(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six typed records, ordered by all columns."""
    return profile.preview(inputs.read_typed_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record column: null count, distinct count, range and most frequent value."""
    return profile.profile_columns(
        inputs.read_raw_records(spark, data_dir), list(RAW_SPECS.values())
    )


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date and integer values that become null when cast, per file and column."""
    return quality.count_cast_failures(inputs.read_raw_records(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return the quarantined rows with the columns that failed to cast."""
    output_dir = new_scratch_dir(spark, "strict-load")
    result = quality.load_with_quarantine(
        inputs.read_raw_records(spark, data_dir),
        f"{output_dir}/accepted",
        f"{output_dir}/quarantined",
    )
    return result.quarantined


def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with inconsistent dates, status or counts in each file."""
    columns = (*PARSED_COLUMNS, "apprentice_status_code", "source_file")
    return quality.count_implausible_records(
        inputs.read_typed_records(spark, data_dir, *columns)
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed records for each redelivered file."""
    return quality.diff_redeliveries(inputs.read_raw_records(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region, status and product codes that have no label."""
    records = inputs.read_typed_records(
        spark, data_dir, "region", "apprentice_status_code"
    )
    return codes.find_unmapped_codes(records, SalesTables.in_folder(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records within a file or across files."""
    return quality.find_duplicate_records(inputs.read_raw_records(spark, data_dir))


def occupation_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find occupation titles that differ only in case, whitespace or Unicode form, with their canonical spelling."""
    return quality.find_spelling_variants(
        inputs.read_typed_records(spark, data_dir, "occupation"), "occupation"
    )


def sink_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all typed records as a snapshot in a new store, and read them back with the snapshot's key."""
    snapshot = publish(
        inputs.read_typed_records(spark, data_dir),
        new_scratch_dir(spark, "store"),
        PUBLISHED_AT,
    )
    return read_published(spark, snapshot.uri).withColumn(
        "snapshot_key", lit(snapshot.key)
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed records, read them back and compute control totals per source file."""
    records = sink_csv_snapshot(spark, data_dir)
    return records.groupBy("source_file", "snapshot_key").agg(
        count("*").alias("row_count"),
        F.sum(count_non_null_columns()).alias("filled_values"),
        F.sum(length(concat_ws("", *TEXT_COLUMNS))).alias("text_characters"),
        sum_headcount(records).alias("total_apprentices"),
    )


def publish_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records partitioned by year, reload one year from each file's latest delivery, and return yearly totals."""
    raw_records = inputs.read_raw_records(spark, data_dir)
    table = StoredTable(spark, new_scratch_dir(spark, "records-by-year"))
    stored.load_by_year(raw_records, table)
    stored.reload_year(stored.get_latest_deliveries(raw_records), table, CORRECTED_YEAR)
    records = table.read()
    return records.groupBy("year").agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("file_count"),
        sum_headcount(records).alias("total_apprentices"),
    )


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into a table in two batches, replacing the rows of redelivered files, and return the table."""
    table = StoredTable(spark, new_scratch_dir(spark, "deliveries"))
    for batch in _split_into_batches(inputs.read_raw_records(spark, data_dir)):
        stored.merge_deliveries(batch, table)
    return table.read()


def upsert_current_apprentices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries in two batches into a table of each apprentice's current record, and return the table."""
    table = StoredTable(spark, new_scratch_dir(spark, "current-apprentices"))
    for batch in _split_into_batches(inputs.read_raw_records(spark, data_dir)):
        stored.upsert_current(batch, table)
    return table.read()


def _split_into_batches(raw_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = expr(f"delivered_at < TIMESTAMP_NTZ '{FIRST_MERGE_AT}'")
    return raw_records.where(is_before_cutoff), raw_records.where(~is_before_cutoff)
