"""Cube and rollup subtotals. Both operators multiply the row count, so pass pre-aggregated input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from rollbook.operators.joins import lookup_join
from rollbook.workspace import materialize


def aggregate_filter_cube(
    df: DataFrame,
    filter_cols: Sequence[str],
    aggregates: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over the cube of ``filter_cols``, additionally grouping by ``group_cols``.

    A null filter column in the result means unfiltered. Input nulls count only toward that unfiltered total.
    """
    for name in filter_cols:
        value, unfiltered = col(name), lit(None)
        filter_values = when(value.isNull(), array(value)).otherwise(
            array(value, unfiltered)
        )
        df = df.withColumn(name, explode(filter_values))
    return df.groupBy(*filter_cols, *group_cols).agg(*aggregates)


def rollup_hierarchy(
    df: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate at each depth of a hierarchy, from 0 (``group_cols`` only) through all ``levels``.

    Levels below a row's depth are null; ``depth`` distinguishes these subtotals from groups with a null key.
    """
    grouping_sets = [[*group_cols, *levels[:depth]] for depth in range(len(levels) + 1)]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    totals = df.groupingSets(grouping_sets, *group_cols, *levels).agg(
        depth, *aggregates
    )
    keys = [*group_cols, "depth", *levels]
    return totals.select(*keys, *(name for name in totals.columns if name not in keys))


def with_parent_share(
    totals: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str],
    measure: str,
    output_col: str,
) -> DataFrame:
    """Add each rollup row's share of its parent's ``measure``. The share is null at depth 0."""
    totals = materialize(totals)
    depth = col("depth")
    node_key = struct(*group_cols, depth, *levels)
    parent_key = struct(
        *group_cols,
        (depth - 1).alias("depth"),
        *(
            when(depth > level_depth, col(level)).alias(level)
            for level_depth, level in enumerate(levels, start=1)
        ),
    )
    parents = totals.where(depth < len(levels)).select(
        node_key.alias("_parent"), col(measure).alias("_whole")
    )
    joined = lookup_join(
        totals.withColumn("_parent", parent_key), parents, ["_parent"], "left"
    )
    return joined.withColumn(output_col, try_divide(measure, "_whole")).drop(
        "_parent", "_whole"
    )
