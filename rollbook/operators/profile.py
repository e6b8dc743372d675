"""Profile and compare DataFrames."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    when,
)

from rollbook.functions.numbers import sum_or_zero
from rollbook.functions.text import to_text
from rollbook.operators.columns import quoted
from rollbook.operators.conform import ColumnSpec, converted
from rollbook.operators.ranking import weighted_mode

PREVIEW_ROWS = 6


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns (nulls last) so the preview is deterministic."""
    return df.orderBy(*(asc_nulls_last(quoted(name)) for name in df.columns)).limit(
        num_rows
    )


def compare_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between the inputs, with ``old_copies`` and ``new_copies``."""
    combined = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    counts = combined.groupBy(*map(quoted, old.columns)).agg(
        count_if(~col("_is_new")).alias("old_copies"),
        count_if("_is_new").alias("new_copies"),
    )
    return counts.where(col("old_copies") != col("new_copies"))


def profile_columns(
    df: DataFrame, specs: Sequence[ColumnSpec] | None = None
) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, min, max and mode, in a single scan.

    Values are compared in their own data type and returned as strings. With ``specs``, raw string columns are
    profiled as if they had been conformed, but each distinct string is converted only once.
    """
    specs = specs or [
        ColumnSpec(name, name, data_type) for name, data_type in df.dtypes
    ]
    stack_args = ", ".join(
        f"{index}, CAST({quoted(spec.source)} AS string)"
        for index, spec in enumerate(specs)
    )
    raw_counts = (
        df.selectExpr(f"stack({len(specs)}, {stack_args}) AS (column_no, text)")
        .groupBy("column_no", "text")
        .count()
    )

    # Use one slot column per (data type, converter) pair. Each value populates only its own slot.
    indices_by_conversion = defaultdict(list)
    for index, spec in enumerate(specs):
        indices_by_conversion[spec.data_type, spec.convert].append(index)
    slots = {
        f"slot_{indices[0]}": when(
            col("column_no").isin(indices), converted(specs[indices[0]], "text")
        )
        for indices in indices_by_conversion.values()
    }
    typed_counts = (
        raw_counts.withColumns(slots)
        .groupBy("column_no", *slots)
        .agg(F.sum("count").alias("count"))
    )

    def format_value(value: Column) -> Column:
        return coalesce(*(to_text(value[slot]) for slot in slots))

    has_value = coalesce(*(when(col(slot).isNotNull(), True) for slot in slots))
    value_counts = typed_counts.select(
        "column_no", "count", when(has_value, struct(*slots)).alias("value")
    )
    # Add a null-count placeholder row per column so every column is profiled even when the input is empty.
    placeholders = df.sparkSession.range(0, len(specs), 1, 1).toDF("column_no")
    is_null = col("value").isNull()
    stats = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(is_null, col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            format_value(F.min("value")).alias("min_value"),
            format_value(F.max("value")).alias("max_value"),
            format_value(weighted_mode("value", "count")).alias("top_value"),
            coalesce(F.max(when(~is_null, col("count"))), lit(0)).alias("top_count"),
        )
    )
    column_name = get(lit([spec.name for spec in specs]), col("column_no").cast("int"))
    return stats.select(column_name.alias("column_name"), *stats.columns[1:])
