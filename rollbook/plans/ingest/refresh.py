"""Restartable end-to-end pipeline: convert workbooks, consolidate the extracts into a snapshot, and compute growth."""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.errors import MissingInputError
from rollbook.plans.apprentices.growth import growth_from_snapshot, regional_growth
from rollbook.plans.apprentices.layout import RAW_SCHEMA
from rollbook.plans.apprentices.records import cast_records
from rollbook.plans.ingest.jobs import consolidate, convert_workbooks, new_report_folder
from rollbook.plans.ingest.snapshots import snapshot_key
from rollbook.sources import markers
from rollbook.sources.files import FileSet
from rollbook.sources.workbooks import converted_files

RUN_FOLDER = "refresh_runs/"
STAGES = ("workbooks", "extracts")


@dataclass(frozen=True)
class RefreshResult:
    """The ``growth`` report, the ``workbooks`` and ``extracts`` status reports, and the intermediate snapshot's URI."""

    growth: DataFrame
    workbooks: DataFrame
    extracts: DataFrame
    snapshot_uri: str | None


def refresh_growth(
    spark: SparkSession, workbook_folder: str | FileSet, store_uri: str, run_name: str
) -> RefreshResult:
    """Run all three stages, each reading the previous stage's output from the store.

    Stage completion is recorded in a marker file under ``run_name``. Restarting the same run skips completed stages
    and retries the interrupted one. Retries are safe: conversion overwrites whole files, and consolidation
    publishes under a new timestamp while the partially written snapshot stays unreadable.
    """
    conversion_marker, consolidation_marker = (
        f"{store_uri}/{RUN_FOLDER}{run_name}/{stage}.json" for stage in STAGES
    )

    if not markers.exists(spark, conversion_marker):
        report_uri = new_report_folder(store_uri, "workbooks")
        outcomes = convert_workbooks(spark, workbook_folder, store_uri, report_uri)
        if not markers.exists(spark, report_uri):
            raise MissingInputError("There is no workbook to refresh from.")
        _mark_done(conversion_marker, outcomes, report_uri)
    workbooks, _ = _read_stage_results(spark, conversion_marker)

    if not markers.exists(spark, consolidation_marker):
        result = consolidate(
            spark,
            converted_files(workbooks, store_uri),
            store_uri,
            _next_available_run_time(spark, store_uri),
        )
        _mark_done(
            consolidation_marker,
            result.audit,
            result.audit_uri,
            result.snapshot and result.snapshot.uri,
        )
    extracts, snapshot_uri = _read_stage_results(spark, consolidation_marker)

    if snapshot_uri is None:
        growth = regional_growth(cast_records(spark.createDataFrame([], RAW_SCHEMA)))
    else:
        growth = growth_from_snapshot(spark, snapshot_uri)
    return RefreshResult(growth, workbooks, extracts, snapshot_uri)


def _mark_done(
    marker_uri: str, report: DataFrame, report_uri: str, output_uri: str | None = None
) -> None:
    results = {
        "report_uri": report_uri,
        "schema": report.schema.jsonValue(),
        "output_uri": output_uri,
    }
    markers.create(report.sparkSession, marker_uri, json.dumps(results))


def _read_stage_results(
    spark: SparkSession, marker_uri: str
) -> tuple[DataFrame, str | None]:
    results = json.loads(markers.read(spark, marker_uri))
    report = spark.read.schema(StructType.fromJson(results["schema"])).parquet(
        results["report_uri"]
    )
    return report, results["output_uri"]


def _next_available_run_time(spark: SparkSession, store_uri: str) -> datetime:
    """Return the current time, advanced past any snapshot timestamps already used, e.g. by an interrupted attempt."""
    run_time = datetime.now(timezone.utc)
    while markers.exists(spark, f"{store_uri}/{snapshot_key(run_time)}"):
        run_time += timedelta(seconds=1)
    return run_time
