"""Write a table and a side output describing its input in a single pass.

Rows with a non-null ``SIDE_OUTPUT_COLUMN`` belong to the side output, not the table. The writer routes them to a
separate partition, so a job can account for every input file without reading any of them twice.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, when

SIDE_OUTPUT_COLUMN = "_side_note"
PART, ROWS, NOTES = "part", "rows", "side_notes"

# Keeping one file open per output partition lets the writer skip sorting by the partition column.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def output_partition_column() -> Column:
    """Return the partition column that separates data rows from side output rows."""
    return when(isnull(SIDE_OUTPUT_COLUMN), ROWS).otherwise(NOTES).alias(PART)


def partition_uri(base_uri: str, part: str) -> str:
    return f"{base_uri}/{PART}={part}"
