"""Publish, list, read and compare timestamped snapshots of the consolidated records."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    struct,
)

from rollbook.errors import MissingInputError
from rollbook.functions.dates import parse_stamp
from rollbook.operators.profile import compare_tables
from rollbook.plans.apprentices.layout import SNAPSHOT_SPECS
from rollbook.plans.ingest.store import (
    SNAPSHOT_FOLDER,
    SNAPSHOT_PREFIX,
    file_kind,
    snapshot_timestamp,
)
from rollbook.sources import markers
from rollbook.sources.csv_files import conform_with_side_output, parse_csv
from rollbook.sources.files import FileSet, list_folder
from rollbook.sources.side_notes import SIDE_OUTPUT_COLUMN
from rollbook.sources.snapshots import (
    folder_state_aggregates,
    read_snapshot,
    format_run_timestamp,
    write_snapshot,
)


@dataclass(frozen=True)
class Snapshot:
    """A newly published snapshot. ``key`` is its path relative to the store."""

    key: str
    uri: str
    row_count: int


def snapshot_key(run_time: datetime) -> str:
    return f"{SNAPSHOT_PREFIX}{format_run_timestamp(run_time)}"


def publish(
    records: DataFrame, store_uri: str, run_time: datetime | None = None
) -> Snapshot:
    """Write typed records as the snapshot for ``run_time`` (default: now). Raises if the timestamp is already used."""
    key = snapshot_key(run_time or datetime.now(timezone.utc))
    uri = markers.qualify_uri(records.sparkSession, f"{store_uri}/{key}")
    return Snapshot(key, uri, write_snapshot(records, SNAPSHOT_SPECS, uri))


def read_published(
    spark: SparkSession, snapshot: str | FileSet, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read typed records from a snapshot URI or file set, selecting ``columns`` (default: all 17)."""
    return read_snapshot(
        spark,
        snapshot,
        [spec for spec in SNAPSHOT_SPECS if columns is None or spec.name in columns],
    )


def compare_snapshots(
    spark: SparkSession, old: str | FileSet, new: str | FileSet
) -> DataFrame:
    """Return the records added or removed between two snapshots. An update appears as a removal and an addition."""
    return compare_tables(read_published(spark, old), read_published(spark, new))


def find_latest_snapshot(spark: SparkSession, store_uri: str) -> str:
    """Return the URI of the completed snapshot with the latest timestamp, without opening any files."""
    store = list_folder(spark, store_uri, subfolder=SNAPSHOT_FOLDER)
    [latest_timestamp] = (
        _finished_snapshot_timestamps(store).agg(F.max("stamp")).first()
    )
    if latest_timestamp is None:
        raise MissingInputError(f"There is no finished snapshot in {store.location}.")
    return f"{store.store}/{SNAPSHOT_PREFIX}{latest_timestamp}"


def list_snapshots(store: FileSet) -> DataFrame:
    """List completed snapshots with their publish time, file counts and shape. ``is_newest`` flags the latest."""
    key = col("object_key")
    part_files = store.where(
        key.startswith(SNAPSHOT_PREFIX) & (file_kind(key) == "snapshot")
    )
    chunk_metadata = struct(
        (col("piece_no") == 0).alias("begins_file"), "error", "header"
    )
    conformed = conform_with_side_output(
        parse_csv(part_files),
        [spec for spec in SNAPSHOT_SPECS if spec.name == "fiscal_year"],
        chunk_metadata,
    )
    file_stats = conformed.groupBy(key, SIDE_OUTPUT_COLUMN).agg(
        count_if(isnull(SIDE_OUTPUT_COLUMN)).alias("rows"),
        F.max("fiscal_year").alias("latest"),
    )

    # After the explode, count each file once, at its first header field. An unreadable file has a single null field.
    fields = file_stats.select("*", f"{SIDE_OUTPUT_COLUMN}.*").select(
        "*", posexplode_outer("header").alias("place", "name")
    )
    snapshot_stats = fields.groupBy(snapshot_timestamp(key).alias("stamp")).agg(
        count_if(col("begins_file") & (coalesce("place", lit(0)) == 0)).alias(
            "file_count"
        ),
        count("error").alias("unreadable_files"),
        F.sum("rows").alias("row_count"),
        count_distinct("name").cast("int").alias("column_count"),
        F.max("latest").alias("latest_fiscal_date"),
    )

    published = _finished_snapshot_timestamps(store)
    snapshots = published.join(snapshot_stats, "stamp")
    return snapshots.withColumn(
        "is_newest", col("stamp") == published.agg(F.max("stamp")).scalar()
    )


def _finished_snapshot_timestamps(store: FileSet) -> DataFrame:
    key = col("object_key")
    files = store.table.where(key.startswith(SNAPSHOT_PREFIX))
    folders = files.groupBy(snapshot_timestamp(key).alias("stamp")).agg(
        *folder_state_aggregates()
    )
    completed = folders.where("has_parts AND NOT is_unfinished")
    return completed.select(
        "stamp", parse_stamp(col("stamp")).alias("published_at")
    ).dropna()
