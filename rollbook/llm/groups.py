"""Grouped map that streams each group as Arrow batches instead of loading the whole group into memory."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.texts import Columns


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group's batches, with rows sorted by ``order_by``. Keys must be non-null integers."""
    result_schema = to_arrow_schema(schema)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in itertools.groupby(split_by_key(batches), itemgetter(0)):
            for columns in func(map(itemgetter(1), group)):
                yield from pa.table(dict(columns), schema=result_schema).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
