"""Ingestion jobs. Inputs are folder URIs or file sets, and outputs are URIs."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_json

from rollbook.errors import MissingInputError
from rollbook.functions.numbers import sum_or_zero
from rollbook.functions.paths import file_name
from rollbook.operators.conform import conform
from rollbook.operators.profile import PREVIEW_ROWS
from rollbook.plans.apprentices.layout import (
    EXTRACT_HEADERS,
    EXTRACT_SPECS,
    PUBLISHED_SPECS,
)
from rollbook.plans.ingest.reports import build_load_report, with_chunk_stats
from rollbook.plans.ingest.snapshots import Snapshot, snapshot_key
from rollbook.plans.ingest.store import EXTRACT_FOLDER, REPORT_FOLDER, select_extracts
from rollbook.sources import markers
from rollbook.sources.csv_files import (
    conform_chunks,
    conform_with_side_output,
    has_records,
    parse_csv,
)
from rollbook.sources.files import FileSet, open_files
from rollbook.sources.readers import ReadResult, read_utf16_tabs, read_files
from rollbook.sources.side_notes import SIDE_OUTPUT_COLUMN
from rollbook.sources.snapshots import (
    read_snapshot,
    format_run_timestamp,
    write_snapshot_with_side_output,
)
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import has_rows
from rollbook.sources.workbooks import select_workbooks, write_as_csv
from rollbook.workspace import new_scratch_dir, spill

LOAD_LOG = "load_log"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsolidationResult:
    """Result of a consolidation: the published ``records``, the per-extract ``audit``, and the ``snapshot``.

    The audit is a Parquet table at ``audit_uri``. If no extract loaded, there is no snapshot and ``records`` is empty.
    """

    records: DataFrame
    audit: DataFrame
    audit_uri: str
    snapshot: Snapshot | None

    def summary(self) -> str:
        """Return the published table's shape and a preview of its first rows."""
        if self.snapshot is None:
            return "No extract has a record to load, so nothing was published."
        shape = (
            f"{self.snapshot.row_count} rows and {len(self.records.columns)} columns"
        )
        rows = (
            ", ".join(str(value) for value in row)
            for row in self.records.take(PREVIEW_ROWS)
        )
        return "\n  ".join(
            [
                f"Published {shape} as {self.snapshot.uri}:",
                ", ".join(self.records.columns),
                *rows,
            ]
        )


def convert_workbooks(
    spark: SparkSession,
    workbook_folder: str | FileSet,
    store_uri: str,
    report_uri: str | None = None,
) -> DataFrame:
    """Convert each workbook in a folder to a CSV extract in the store, overwriting any extract with the same name.

    Returns one row per workbook with its ``status`` and, if it was skipped, the ``error``. This report is written to
    ``report_uri``, by default in the store. Nothing is written if the folder has no workbooks. Write failures raise.
    """
    workbooks = select_workbooks(open_files(spark, workbook_folder))
    outcomes = write_as_csv(workbooks, store_uri, EXTRACT_FOLDER)
    if not has_rows(workbooks.table):
        return outcomes
    metrics = _counts_by_status("converted", "empty", "failed", "unsupported")
    return _write_report(
        outcomes, report_uri or new_report_folder(store_uri, "workbooks"), metrics
    )[0]


def read_extracts(extracts: FileSet) -> DataFrame:
    """Read CSV extracts as typed records using each file's own header, adding ``object_key`` and ``source_file``."""
    return _with_lineage(conform_chunks(parse_csv(extracts), EXTRACT_SPECS))


def read_tsv_extracts(folder: FileSet) -> ReadResult:
    """Read UTF-16 ``.tsv`` extracts, returning typed records with lineage columns and the rejected files."""
    schema = ", ".join(f"`{header}` string" for header in EXTRACT_HEADERS)
    files = folder.where(col("object_key").endswith(".tsv"))
    raw = read_files(files, partial(read_utf16_tabs, EXTRACT_HEADERS), schema)
    return ReadResult(
        _with_lineage(conform(raw.rows, EXTRACT_SPECS, keep=["object_key"])),
        raw.rejected,
    )


def consolidate(
    spark: SparkSession,
    extract_folder: str | FileSet,
    store_uri: str,
    run_time: datetime | None = None,
) -> ConsolidationResult:
    """Union all CSV extracts under a folder, tolerating schema drift, and publish them as a snapshot.

    Each file is read once, and unreadable files are skipped entirely. The audit, written to the store, lists their
    errors along with the missing headers and first malformed records of every other file. If no file has any
    records, the store is left untouched and the audit is written to the shared scratch directory.
    Raises if the folder cannot be listed or contains no extracts.
    """
    extracts = select_extracts(open_files(spark, extract_folder))
    audited_df = _read_records_with_audit(extracts)
    if has_records(extracts):
        key = snapshot_key(run_time or datetime.now(timezone.utc))
        folder = new_report_folder(store_uri, "extracts")
        uri = markers.qualify_uri(spark, f"{store_uri}/{key}")
        side_output = write_snapshot_with_side_output(
            audited_df, PUBLISHED_SPECS, uri, f"{folder}/draft"
        )
        audit, totals = _write_report(
            build_load_report(side_output), f"{folder}/audit", _load_totals()
        )
        records = read_snapshot(spark, uri, PUBLISHED_SPECS)
        snapshot = Snapshot(key, uri, totals["rows"])
    elif not has_rows(extracts.table):
        raise MissingInputError(f"There is no CSV extract in {extracts.location}.")
    else:
        folder = new_scratch_dir(spark, "extracts")
        audit, _ = _write_report(
            build_load_report(audited_df), f"{folder}/audit", _load_totals()
        )
        records = audited_df.drop("object_key", SIDE_OUTPUT_COLUMN).limit(0)
        snapshot = None

    result = ConsolidationResult(records, audit, f"{folder}/audit", snapshot)
    level = logging.INFO if snapshot else logging.WARNING
    if log.isEnabledFor(level):
        log.log(level, "%s", result.summary())
    return result


def load_new_extracts(
    spark: SparkSession, extract_folder: str | FileSet, table: StoredTable
) -> None:
    """Incrementally append extracts that no previous run has processed. Writes nothing if there are none.

    The files' audit rows, tagged with ``run_no``, go to the table's ``LOAD_LOG`` part in the same atomic commit.
    """
    extracts = select_extracts(open_files(spark, extract_folder))
    if table.exists():
        listing = extracts.table.select("object_key", "modified_at")
        new_files = spill(
            listing.join(table.read(LOAD_LOG), "object_key", "left_anti"),
            "new-extracts",
        )
        new_file_count, min_modified_at = new_files.agg(
            F.count("*"), F.min("modified_at").cast("string")
        ).first()
        if not new_file_count:
            return
        # New files are identified by key. The timestamp filter only keeps older files' content out of the join.
        is_older = col("modified_at") < lit(min_modified_at).cast("timestamp_ntz")
        extracts = extracts.where(~is_older.eqNullSafe(True)).among(new_files)
    append_extracts(extracts, table)


def append_extracts(
    extracts: FileSet, table: StoredTable, metadata: dict | None = None
) -> None:
    """Append extract records and their load log to a table under the next run number. Each file is read once."""
    run_no = table.version().notes.get("runs", 0) + 1

    def build_load_log(side_output: DataFrame) -> DataFrame:
        return build_load_report(side_output).withColumn("run_no", lit(run_no))

    side_output = table.append_noted(
        _read_records_with_audit(extracts),
        {**(metadata or {}), "runs": run_no},
        **{LOAD_LOG: build_load_log},
    )
    _log_totals(
        build_load_log(side_output).agg(*_load_totals()).first().asDict(),
        f"the {LOAD_LOG} of {table.uri}",
    )


def _read_records_with_audit(extracts: FileSet) -> DataFrame:
    """Return the same rows as ``read_extracts``, plus per-chunk statistics as a side output."""
    return _with_lineage(
        conform_with_side_output(
            with_chunk_stats(parse_csv(extracts)), EXTRACT_SPECS, to_json("facts")
        )
    )


def new_report_folder(store_uri: str, report_name: str) -> str:
    """Return a unique folder URI in the store for a load report."""
    return f"{store_uri}/{REPORT_FOLDER}{report_name}_{format_run_timestamp(datetime.now(timezone.utc))}_{uuid.uuid4().hex[:8]}"


def _write_report(
    report: DataFrame, uri: str, metrics: list[Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Write a report as Parquet and log its totals and location. Returns the stored report and the totals."""
    observation = Observation()
    report.observe(observation, *metrics).write.parquet(uri)
    totals = observation.get
    _log_totals(totals, uri)
    return report.sparkSession.read.schema(report.schema).parquet(uri), totals


def _counts_by_status(*statuses: str) -> list[Column]:
    return [expr(f"count_if(status = '{status}') AS {status}") for status in statuses]


def _load_totals() -> list[Column]:
    return [
        *_counts_by_status("loaded", "empty", "failed"),
        expr("count_if(missing_columns > 0) AS `with missing columns`"),
        expr("count_if(problem_records > 0) AS `with malformed records`"),
        sum_or_zero("row_count").alias("rows"),
    ]


def _log_totals(totals: dict[str, int], location: str) -> None:
    has_issues = any(
        count
        for name, count in totals.items()
        if name not in ("converted", "loaded", "rows")
    )
    counts = ", ".join(f"{count} {name}" for name, count in totals.items())
    log.log(
        logging.WARNING if has_issues else logging.INFO,
        "Files: %s. Each is reported in %s",
        counts,
        location,
    )


def _with_lineage(records: DataFrame) -> DataFrame:
    return records.withColumn("source_file", file_name(col("object_key")))
