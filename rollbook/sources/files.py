"""DataFrame-backed file sets, for files stored in a folder or packed into table rows.

Every file-reading job accepts either kind, so the same code loads a live bucket, an archive of many small
files, or the files of a streaming micro-batch.
"""

import itertools
import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import timezone
from functools import cached_property, partial
from typing import NamedTuple, Self

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, substr

from rollbook.errors import MissingInputError
from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.conform import stack_by_name
from rollbook.sources import large_csv, markers
from rollbook.sources.csv_syntax import decode_text
from rollbook.sources.storage import Folder, open_folder
from rollbook.sources.tasks import flat_map_rows
from rollbook.workspace import materialize

FILE_SCHEMA = "object_key string, modified_at timestamp_ntz, file_bytes binary"
_ENTRY_SCHEMA = (
    "object_key string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)

CHUNK_BYTES = 1 << 20
LISTING_PAGE_ROWS = 10_000
_BYTES_PER_TASK = 64 << 20
_FILES_PER_TASK = 2_000


@dataclass(frozen=True)
class FileSet(ABC):
    """Files under ``prefix`` in a store. ``object_key`` is a file's full path within the store."""

    table: DataFrame
    store: str
    prefix: str
    piece_bytes: int

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def location(self) -> str:
        """The location of the files, for use in messages."""
        return f"{self.store}/{self.prefix}".rstrip("/")

    def where(self, condition: Column) -> Self:
        """Filter files by a condition on ``object_key`` or ``modified_at``."""
        return replace(self, table=self.table.where(condition))

    def under(self, folder: str) -> Self:
        """Return the files under a subfolder, recursively."""
        prefix = f"{self.prefix}{folder.strip('/')}/"
        return replace(self.where(col("object_key").startswith(prefix)), prefix=prefix)

    def top_level(self) -> Self:
        """Return the files that are not in a subfolder."""
        return self.where(is_direct_child(col("object_key"), self.prefix))

    def among(self, keys: DataFrame) -> Self:
        """Return the files whose ``object_key`` is in ``keys``."""
        return replace(
            self,
            table=self.table.join(keys.select("object_key"), "object_key", "left_semi"),
        )

    def in_place(self) -> Self:
        """Return the same files without the optional up-front shuffle, for jobs that may stop early."""
        return self

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return each file's ``object_key``, ``modified_at`` and ``size_bytes``."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return each file's ``object_key`` and ``file_bytes``, partitioned across the cluster."""

    @abstractmethod
    def csv_pieces(self) -> DataFrame:
        """Split the files into task-sized CSV chunks: ``object_key``, ``piece_no`` and ``text``.

        Every chunk starts with its file's header, and ``piece_no`` increases from 0 within each file.
        A file that is not UTF-8 produces a single chunk with null text.
        """


@dataclass(frozen=True)
class TableFileSet(FileSet):
    """Files stored one per table row.

    Large tables are read without a shuffle, as the row size limit keeps any one file a small share of the data.
    Tables with ``few_partitions`` are repartitioned first, as a single folder or file could leave most cores idle.
    """

    few_partitions: bool

    def in_place(self) -> Self:
        return replace(self, few_partitions=False)

    def listing(self) -> DataFrame:
        size = octet_length("file_bytes").cast("bigint")
        return self.table.select("object_key", "modified_at", size.alias("size_bytes"))

    def contents(self) -> DataFrame:
        return self._spread(self.table.select("object_key", "file_bytes"), "object_key")

    def csv_pieces(self) -> DataFrame:
        texts = self.table.select(
            "object_key", decode_text(col("file_bytes")).alias("text")
        )
        return self._spread(
            large_csv.split_into_chunks(texts, self.piece_bytes),
            "object_key",
            "piece_no",
        )

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism, *keys)
            if self.few_partitions
            else df
        )


class _Workload(NamedTuple):
    tasks: int
    largest_bytes: int


@dataclass(frozen=True)
class FolderFileSet(FileSet):
    """A point-in-time listing of files on a file system. Only the selected files are opened."""

    def listing(self) -> DataFrame:
        return self.table

    def contents(self) -> DataFrame:
        keys = self.table.select("object_key").repartition(
            self._workload.tasks, "object_key"
        )
        return flat_map_rows(
            keys,
            partial(_fetch_file, self._folder),
            "object_key string, file_bytes binary",
        )

    def csv_pieces(self) -> DataFrame:
        return large_csv.fetch_chunks(
            self._record_ranges, self._folder, self.piece_bytes, self._workload.tasks
        )

    @cached_property
    def _folder(self) -> Folder:
        return open_folder(self.spark, self.store)

    @cached_property
    def _record_ranges(self) -> DataFrame:
        block_bytes = self.piece_bytes * large_csv.PIECES_PER_BLOCK
        is_large = col("size_bytes") > block_bytes
        ranges = large_csv.whole_file_ranges(self.table.where(~is_large))
        if self._workload.largest_bytes <= block_bytes:
            return ranges
        blocks = large_csv.block_ranges(
            self.table.where(is_large), self._folder, block_bytes, self._workload.tasks
        )
        return ranges.unionByName(materialize(blocks))

    @cached_property
    def _workload(self) -> _Workload:
        num_files, size, max_size = self.table.agg(
            count("*"), sum_or_zero("size_bytes"), F.max("size_bytes")
        ).first()
        num_tasks = math.ceil(size / _BYTES_PER_TASK + num_files / _FILES_PER_TASK)
        return _Workload(
            max(num_tasks, self.spark.sparkContext.defaultParallelism), max_size or 0
        )


def is_direct_child(key: Column, prefix: str) -> Column:
    """Check whether a key is directly under ``prefix`` (which ends with a slash) rather than in a subfolder."""
    return key.startswith(prefix) & ~substr(key, lit(len(prefix) + 1)).contains("/")


def files_from_table(
    table: DataFrame, name: str = "packed files", piece_bytes: int = CHUNK_BYTES
) -> TableFileSet:
    """Create a file set from a table that matches ``FILE_SCHEMA``."""
    few_partitions = (
        table.rdd.getNumPartitions()
        < 4 * table.sparkSession.sparkContext.defaultParallelism
    )
    return TableFileSet(table, name, "", piece_bytes, few_partitions)


def list_folder(
    spark: SparkSession, uri: str, piece_bytes: int = CHUNK_BYTES, subfolder: str = ""
) -> FolderFileSet:
    """Recursively list the files in a folder, or in one ``subfolder/`` of it. Keys are relative to the folder.

    Executors list the folders at each depth in parallel. Tasks emit entries in pages, which are immediately
    repartitioned, so the listing stays distributed even when all files are in a single folder.
    """
    uri = markers.qualify_uri(spark, uri)
    folder = open_folder(spark, uri)
    if not folder.has_folder(subfolder):
        raise MissingInputError(f"There is no folder at {uri}/{subfolder}")

    files_by_depth = []
    num_partitions = spark.sparkContext.defaultParallelism
    folders = spark.range(0, 1, 1, 1).select(lit(subfolder).alias("prefix"))
    while not files_by_depth or folders.count():
        listing = flat_map_rows(
            folders, partial(_entries, folder, LISTING_PAGE_ROWS), _ENTRY_SCHEMA
        )
        entries = materialize(listing.repartition(num_partitions, "object_key"))
        files_by_depth.append(entries.where("NOT is_folder").drop("is_folder"))
        folders = entries.where("is_folder").selectExpr("object_key || '/' AS prefix")
    return FolderFileSet(stack_by_name(files_by_depth), uri, subfolder, piece_bytes)


def files_from_listing(
    listing: DataFrame, uri: str, piece_bytes: int = CHUNK_BYTES
) -> FolderFileSet:
    """Create a file set from a manifest of ``object_key`` and ``size_bytes``, without listing the folder."""
    table = listing.select(
        "object_key", lit(None).cast("timestamp_ntz").alias("modified_at"), "size_bytes"
    )
    return FolderFileSet(
        table, markers.qualify_uri(listing.sparkSession, uri), "", piece_bytes
    )


def open_files(spark: SparkSession, source: str | FileSet) -> FileSet:
    """Return a job's input files, given either a folder URI or an existing file set."""
    return source if isinstance(source, FileSet) else list_folder(spark, source)


def _entries(folder: Folder, page_size: int, prefix: str) -> Iterator[list[dict]]:
    rows = (
        {
            "object_key": prefix + entry.base_name,
            "modified_at": entry.mtime
            and entry.mtime.astimezone(timezone.utc).replace(tzinfo=None),
            "size_bytes": entry.size if entry.is_file else None,
            "is_folder": not entry.is_file,
        }
        for entry in folder.entries(prefix)
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    )
    while page := list(itertools.islice(rows, page_size)):
        yield page


def _fetch_file(folder: Folder, object_key: str) -> list[dict]:
    return [{"object_key": object_key, "file_bytes": folder.read(object_key)}]
