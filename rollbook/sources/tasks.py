"""Apply a small Python function to each row of a DataFrame of files or byte ranges."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TYPE_CHECKING, Union

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

if TYPE_CHECKING:
    import pandas as pd

Rows = Union[Mapping[str, Sequence], Sequence[Mapping], pa.Table, "pd.DataFrame"]

_BATCH_ROWS = 50_000


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def as_arrow(rows: Rows, schema: pa.Schema) -> pa.Table:
    """Convert row dicts, a dict of columns, a pandas DataFrame or an Arrow table to an Arrow table with ``schema``."""
    if isinstance(rows, pa.Table):
        return rows.select(schema.names).cast(schema)
    if isinstance(rows, Sequence):
        return pa.Table.from_pylist(rows, schema)
    return pa.table(rows, schema=schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Rows | Iterator[Rows]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments, and concatenate the rows it returns.

    For large outputs, ``func`` can yield its rows in chunks.
    """
    result_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                result = func(**row)
                for chunk in result if isinstance(result, Iterator) else [result]:
                    yield from as_arrow(chunk, result_schema).to_batches(_BATCH_ROWS)

    return df.mapInArrow(process_batches, schema)
