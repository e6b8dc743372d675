"""Conform DataFrames with arbitrary schemas to a declared target schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rollbook.operators.columns import quoted

Converter = Callable[[Column], Column]


@dataclass(frozen=True)
class ColumnSpec:
    """A target column's name, source column, data type and optional converter.

    A converter is any Column-to-Column function, including a vectorised UDF.
    Without one, the source value is only cast to ``data_type``.
    """

    name: str
    source: str | None
    data_type: str = "string"
    convert: Converter | None = None


def conform(
    df: DataFrame, specs: Sequence[ColumnSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and convert the columns in ``specs``, then append the ``keep`` columns unchanged.

    Source name matching is exact and case-sensitive. A missing or duplicated source column yields
    nulls, as do values that cannot be cast to the target type. All other columns are dropped.
    """
    headers = df.columns
    # Spark resolves column names case-insensitively, so use positional aliases.
    aliases = [f"_column_{position}" for position in range(len(headers))]
    alias_by_header = {
        header: alias
        for header, alias in zip(headers, aliases)
        if headers.count(header) == 1
    }
    return df.toDF(*aliases).select(
        *(
            _build_target_column(spec, alias_by_header.get(spec.source))
            for spec in specs
        ),
        *(col(alias_by_header[name]).alias(name) for name in keep),
    )


@lru_cache(maxsize=1024)
def converted(spec: ColumnSpec, source: str | None) -> Column:
    """Build the expression that converts ``source`` according to ``spec``. Cached because it takes many JVM calls."""
    if source is None:
        return lit(None).cast(spec.data_type)
    value = col(quoted(source))
    return (value if spec.convert is None else spec.convert(value)).try_cast(
        spec.data_type
    )


@lru_cache(maxsize=1024)
def _build_target_column(spec: ColumnSpec, source: str | None) -> Column:
    return converted(spec, source).alias(spec.name)


def stack_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    if not dfs:
        raise ValueError("There are no tables to stack.")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow even with many inputs.
    middle = len(dfs) // 2
    return stack_by_name(dfs[:middle]).unionByName(
        stack_by_name(dfs[middle:]), allowMissingColumns=True
    )
