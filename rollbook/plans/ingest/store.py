"""Object store layout and file manifest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    when,
)

from rollbook.functions.paths import build_csv_key, file_name, file_stem
from rollbook.sources.csv_files import is_csv
from rollbook.sources.files import FileSet, is_direct_child
from rollbook.sources.workbooks import is_workbook

# The store's three data folders, and the key prefix that precedes a snapshot's timestamp.
WORKBOOK_FOLDER = "workbooks/"
EXTRACT_FOLDER = "raw_excel_data/"
SNAPSHOT_FOLDER = "processed_apprentice_data/"
SNAPSHOT_PREFIX = f"{SNAPSHOT_FOLDER}union_apprentice_data_"

# Output folder for the file-level load reports.
REPORT_FOLDER = "load_reports/"

# Name of the exported table that represents the store, with one row per file.
STORE_TABLE = "stored_files"


def select_extracts(folder: FileSet) -> FileSet:
    """Select the CSV extracts in a folder, recursively."""
    return folder.where(is_csv(col("object_key")))


def snapshot_timestamp(key: Column) -> Column:
    """Extract the snapshot timestamp from an object key, or null if the key is not directly in a snapshot folder."""
    return nullif(
        regexp_extract(key, rf"^{SNAPSHOT_PREFIX}(\d{{8}}_\d{{6}})/[^/]*\z", 1), lit("")
    )


def file_kind(key: Column) -> Column:
    """Classify an object key as workbook, extract, snapshot or other."""
    return (
        when(is_direct_child(key, WORKBOOK_FOLDER) & is_workbook(key), "workbook")
        .when(key.startswith(EXTRACT_FOLDER) & is_csv(key), "extract")
        .when(key.endswith(".csv") & snapshot_timestamp(key).isNotNull(), "snapshot")
        .otherwise("other")
    )


def build_manifest(store: FileSet) -> DataFrame:
    """Return one row per file with its kind and, for a workbook, the ``output_key`` of its CSV.

    ``key_clash`` flags an output key shared with another workbook. ``overwrites`` flags one that already exists.
    """
    key = col("object_key")
    files = store.listing().select(
        key,
        file_name(key).alias("file_name"),
        file_stem(key).alias("stem"),
        "size_bytes",
        file_kind(key).alias("kind"),
    )
    manifest = files.withColumn(
        "output_key",
        when(col("kind") == "workbook", build_csv_key(key, EXTRACT_FOLDER)),
    )
    # Each window partition has at most three files: an .xls and an .xlsx with the same stem, and their target CSV.
    target_window = Window.partitionBy(coalesce("output_key", key))
    workbook_count = count("output_key").over(target_window)
    file_count = count("*").over(target_window)
    has_output = col("output_key").isNotNull()
    return manifest.withColumns(
        {
            "key_clash": when(has_output, workbook_count > 1),
            "overwrites": when(has_output, file_count > workbook_count),
        }
    )
