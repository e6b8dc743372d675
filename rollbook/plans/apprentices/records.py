"""Type casting for raw rows, and column expressions shared by the apprenticeship reports."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, datediff, expr, isnull, when, year

from rollbook.functions.labels import recode
from rollbook.functions.text import has_value
from rollbook.operators.columns import with_pushdown_barrier
from rollbook.operators.conform import ColumnSpec, conform, converted
from rollbook.operators.tally import preaggregate_and_conform, sum_over_records
from rollbook.plans.apprentices.layout import (
    CANCELLED,
    COMPLETED,
    RAW_SPECS,
    PARSED_COLUMNS,
    RECORD_COLUMNS,
    RECORD_LABELS,
)

LATE_AFTER_DAYS = 365


def cast_records(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select and cast the given raw columns, defaulting to all record columns and ``source_file``.

    Columns outside the record schema, such as ``delivered_at``, are appended unchanged.
    """
    return conform(
        raw_df, *_resolve_column_specs(columns or (*RECORD_COLUMNS, "source_file"))
    )


def preaggregate_records(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate and cast the given columns, as cheap input for reports that group by a few low-cardinality columns."""
    return preaggregate_and_conform(raw_df, *_resolve_column_specs(columns))


def _resolve_column_specs(columns: Sequence[str]) -> tuple[list[ColumnSpec], list[str]]:
    specs = [RAW_SPECS[name] for name in columns if name in RAW_SPECS]
    return specs, [name for name in columns if name not in RAW_SPECS]


def with_labels(records: DataFrame) -> DataFrame:
    """Map region and status codes to labels, if those columns are present. Unknown codes pass through."""
    return records.withColumns(
        {
            name: recode(col(name), labels)
            for name, labels in RECORD_LABELS.items()
            if name in records.columns
        }
    )


def report_year() -> Column:
    """Return the calendar year of the fiscal date, aliased as ``year``."""
    return year("fiscal_year").alias("year")


def sum_headcount(records: DataFrame) -> Column:
    """Sum the reported headcount, which may differ from the record count."""
    return sum_over_records(records, "total_apprentice_number")


def completion_outcome() -> Column:
    """Aggregate statuses to 1 if any record is completed, else 0 if any is cancelled, else null."""
    status = col("apprentice_status_code")
    return F.max(when(status == COMPLETED, 1).when(status == CANCELLED, 0))


def is_late() -> Column:
    """Check whether a typed record was delivered more than a year after its fiscal date; null if that date is null."""
    return datediff(col("delivered_at").cast("date"), "fiscal_year") > LATE_AFTER_DAYS


def count_non_null_columns() -> Column:
    """Count the non-null columns of a typed record."""
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in RECORD_COLUMNS))


def with_parsed_values(raw_df: DataFrame) -> DataFrame:
    """Add a parsed ``typed_<column>`` for each raw date and integer column, plus ``lost_columns``.

    ``lost_columns`` is a comma-separated list of the columns that have a value but cast to null; empty if there are none.
    """
    parsed_columns = {
        f"typed_{name}": converted(RAW_SPECS[name], name) for name in PARSED_COLUMNS
    }
    return with_pushdown_barrier(raw_df.withColumns(parsed_columns)).withColumn(
        "lost_columns", _failed_cast_columns()
    )


@cache
def _failed_cast_columns() -> Column:
    failure_flags = {
        name: isnull(f"typed_{name}") & has_value(col(name)) for name in PARSED_COLUMNS
    }
    return concat_ws(
        ",", *(when(cast_failed, name) for name, cast_failed in failure_flags.items())
    )
