"""Helpers for renaming and deriving columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, transform

from rollbook.functions.text import snake_case


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def derive(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns in the given order, so that later expressions can reference earlier columns."""
    for name, expr in columns.items():
        df = df.withColumn(name, expr)
    return df


def select_with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``labels``, in order, aliased to their display labels."""
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(label)}" for name, label in labels.items())
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case, suffixing colliding names with ``_2``, ``_3`` and so on."""
    names = (
        df.sparkSession.range(1)
        .select(transform(lit(df.columns), snake_case))
        .first()[0]
    )
    return df.toDF(*deduplicate_names(names))


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by suffixing later duplicates with ``_2``, ``_3`` and so on."""
    unique_names: list[str] = []
    for name in names:
        candidate, suffix = name, 1
        while candidate in unique_names or (suffix > 1 and candidate in names):
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names.append(candidate)
    return unique_names


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, but block predicate pushdown so that downstream filters reuse computed columns.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles the cost
    of parsing. It cannot push the filter below a generator, so each row is passed through ``inline``.
    """
    return df.selectExpr("inline(array(struct(*)))")
