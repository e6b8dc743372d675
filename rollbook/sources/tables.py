"""Read source tables by catalog name or location, in batch or streaming mode."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 512 << 20


def table_uri(data_dir: str, name: str) -> str:
    """Return the URI of a table's Parquet file or directory within an export directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, source: str, schema: str | None = None
) -> DataFrame:
    """Read a catalog table such as ``sales.order_lines``, or Parquet data if ``source`` is a path or URI.

    Passing ``schema`` avoids a schema inference job.
    """
    if "/" not in source and not source.endswith(".parquet"):
        return spark.table(source)
    return (spark.read.schema(schema) if schema else spark.read).parquet(source)


def count_rows(spark: SparkSession, uri: str) -> int:
    """Count the rows in a Parquet file or directory without reading any columns."""
    return spark.read.schema(StructType()).parquet(uri).count()


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has any rows. Scans partitions incrementally, whereas ``isEmpty`` starts a task on each."""
    return bool(df.selectExpr("1").take(1))


def stream_table(
    spark: SparkSession, uri: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a directory, regardless of their modification times."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        # Process a large backlog in micro-batches of a few minutes each, so an interruption loses little work.
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob. A glob matching only this name also works for a single file.
    parent_uri, _, name = uri.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name)
    return reader.parquet(f"{parent_uri}/{{{escaped_name}}}")
