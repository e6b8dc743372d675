"""Pre-aggregated DataFrames, in which one row may represent several identical records.

Grouping identical raw rows before conversion parses each distinct row once instead of once per
record. The aggregates in this module accept both pre-aggregated and record-level input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.columns import with_pushdown_barrier, quoted
from rollbook.operators.conform import ColumnSpec, conform

RECORD_COUNT_COLUMN = "_copies"


def preaggregate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its record count."""
    return df.groupBy(*map(quoted, columns)).agg(
        count_records(df).alias(RECORD_COUNT_COLUMN)
    )


def preaggregate_and_conform(
    raw_df: DataFrame, specs: Sequence[ColumnSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate the source columns, then conform them. Rows that become equal after conversion are not merged."""
    counts = preaggregate(raw_df, [*(spec.source for spec in specs), *keep])
    return with_pushdown_barrier(conform(counts, specs, [*keep, RECORD_COUNT_COLUMN]))


def row_weight(df: DataFrame) -> Column:
    """Return the number of records that each row of ``df`` represents."""
    return col(RECORD_COUNT_COLUMN) if RECORD_COUNT_COLUMN in df.columns else lit(1)


def count_records(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts records, optionally only those matching ``condition``."""
    return sum_or_zero(
        row_weight(df) if condition is None else when(condition, row_weight(df))
    )


def sum_over_records(df: DataFrame, column: str) -> Column:
    """Return an aggregate that sums ``column`` weighted by record count, treating nulls as 0."""
    return sum_or_zero(col(column) * row_weight(df))
