"""Queries that list, convert, consolidate and audit files in the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from rollbook.operators import columns
from rollbook.operators.conform import ColumnSpec, conform, stack_by_name
from rollbook.plans.apprentices.layout import EXTRACT_HEADERS, EXTRACT_SPECS
from rollbook.plans.apprentices.records import sum_headcount
from rollbook.plans.ingest import jobs, reports, snapshots
from rollbook.plans.ingest.refresh import refresh_growth
from rollbook.plans.ingest.store import (
    EXTRACT_FOLDER,
    WORKBOOK_FOLDER,
    file_kind,
    build_manifest,
)
from rollbook.queries import inputs
from rollbook.sources.csv_files import select_by_header, parse_csv
from rollbook.sources.csv_types import infer_column_types, read_with_inferred_types
from rollbook.sources.snapshots import select_part_files
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.workbooks import converted_files, read_cells, select_workbooks
from rollbook.workspace import new_scratch_dir, spill

# Cutoff for the first batch when replaying an incremental load.
FIRST_LOAD_AT = "2021-01-01"


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored file with its kind, plus each workbook's target CSV key and any collision."""
    return build_manifest(inputs.store(spark, data_dir))


def list_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks in the workbook folder, excluding subfolders."""
    return select_workbooks(
        inputs.store(spark, data_dir).under(WORKBOOK_FOLDER)
    ).listing()


def list_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list all files in the extract folder."""
    return inputs.store(spark, data_dir).under(EXTRACT_FOLDER).listing()


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files under the extract folder whose key ends in ``.csv`` (case-insensitive)."""
    return inputs.extracts(spark, data_dir).listing()


def uri_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the store to a new URI as a table partitioned by kind, and return archived file sizes and checksums."""
    archive = StoredTable(spark, new_scratch_dir(spark, "archive"))
    archive.replace(
        inputs.store(spark, data_dir).table.withColumn(
            "kind", file_kind(col("object_key"))
        ),
        ["kind"],
    )
    return archive.read().selectExpr(
        "object_key",
        "bigint(length(file_bytes)) AS size_bytes",
        "md5(file_bytes) AS md5",
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-empty cells and their column headers from the first sheet of each readable workbook."""
    return read_cells(
        select_workbooks(inputs.store(spark, data_dir).under(WORKBOOK_FOLDER))
    ).rows


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks to CSV extracts in a new store, and return the status of each conversion."""
    workbooks = inputs.store(spark, data_dir).under(WORKBOOK_FOLDER)
    return jobs.convert_workbooks(
        spark, workbooks, new_scratch_dir(spark, "store")
    ).drop("output_bytes", "error")


def sink_csv_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per workbook, then audit the output files as the next load would read them."""
    store_uri = new_scratch_dir(spark, "store")
    conversion_results = jobs.convert_workbooks(
        spark, inputs.store(spark, data_dir).under(WORKBOOK_FOLDER), store_uri
    )
    return reports.audit(converted_files(conversion_results, store_uri))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reporting snapshot with schema inference, using its headers as column names."""
    return read_with_inferred_types(select_part_files(inputs.snapshot(spark, data_dir)))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reporting snapshot with schema inference and normalize its column names."""
    return columns.normalize_names(scan_csv(spark, data_dir))


def scan_csv_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expected columns of every extract as raw strings, regardless of column order."""
    return select_by_header(
        parse_csv(inputs.extracts(spark, data_dir)), EXTRACT_HEADERS
    )


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename extract columns to match the record schema, without casting."""
    return conform(
        scan_csv_drift(spark, data_dir),
        [ColumnSpec(spec.name, spec.source) for spec in EXTRACT_SPECS],
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from every extract, with the source file's object key and name."""
    return jobs.read_extracts(inputs.extracts(spark, data_dir))


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracts that are missing expected columns, filling those columns with typed nulls."""
    extracts = inputs.extracts(spark, data_dir)
    incomplete_extracts = (
        reports.audit(extracts).where("missing_columns > 0").select("object_key")
    )
    return jobs.read_extracts(
        extracts.among(spill(incomplete_extracts, "incomplete-extracts"))
    )


def custom_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the UTF-16 TSV extracts using a custom reader."""
    return jobs.read_tsv_extracts(
        inputs.store(spark, data_dir).under(EXTRACT_FOLDER)
    ).rows.drop("object_key")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV and TSV extracts by column name, keeping duplicates."""
    return stack_by_name(
        [
            source_file_lineage(spark, data_dir).drop("object_key"),
            custom_reader(spark, data_dir),
        ]
    )


def consolidate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all CSV extracts, publish the snapshot in a new store, and return the published records."""
    extract_files = inputs.store(spark, data_dir).under(EXTRACT_FOLDER)
    return jobs.consolidate(
        spark, extract_files, new_scratch_dir(spark, "store")
    ).records


def incremental_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load on the older files, then twice on all files, and return per-file status and totals."""
    extracts = inputs.extracts(spark, data_dir)
    table = StoredTable(spark, new_scratch_dir(spark, "records"))
    for batch in (
        extracts.where(expr(f"modified_at < TIMESTAMP_NTZ '{FIRST_LOAD_AT}'")),
        extracts,
        extracts,
    ):
        jobs.load_new_extracts(spark, batch, table)

    records = table.read()
    file_totals = records.groupBy("object_key").agg(
        count("*").alias("row_count"), sum_headcount(records).alias("total_apprentices")
    )
    return (
        table.read(jobs.LOAD_LOG)
        .select("object_key", "run_no", "status")
        .join(file_totals, "object_key", "left")
        .fillna(0)
    )


def workbooks_to_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in a new store: convert workbooks, publish a snapshot and compute regional growth."""
    workbooks = inputs.store(spark, data_dir).under(WORKBOOK_FOLDER)
    return refresh_growth(
        spark, workbooks, new_scratch_dir(spark, "store"), run_name="first"
    ).growth


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV extract's status (loaded, empty or failed), row count and data quality issues."""
    return reports.audit(inputs.extracts(spark, data_dir))


def parse_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records with the wrong number of fields in each extract."""
    return reports.parse_problems(inputs.extracts(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's actual columns and any missing expected columns."""
    return reports.schema_drift(inputs.extracts(spark, data_dir))


def misspelled_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns dropped from each extract because of a misspelled header."""
    return reports.misspelled_headers(inputs.extracts(spark, data_dir))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per extract to expose type mismatches between files."""
    return infer_column_types(inputs.extracts(spark, data_dir))


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every extract and snapshot header to its normalized column name, and report which spellings collide."""
    is_tabular = file_kind(col("object_key")).isin("extract", "snapshot")
    return reports.header_spellings(inputs.store(spark, data_dir).where(is_tabular))


def empty_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each folder in the store has input to convert or consolidate."""
    return reports.check_folder_readiness(inputs.store(spark, data_dir))


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the reporting snapshot."""
    return snapshots.read_published(spark, inputs.snapshot(spark, data_dir))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List published snapshots with their timestamp and shape, flagging the latest."""
    return snapshots.list_snapshots(inputs.store(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed between the previous snapshot and the reporting snapshot."""
    previous_snapshot = inputs.snapshot(spark, data_dir, inputs.PREVIOUS_TIMESTAMP)
    return snapshots.compare_snapshots(
        spark, previous_snapshot, inputs.snapshot(spark, data_dir)
    )
