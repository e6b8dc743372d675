"""Ranking and row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from rollbook.operators.joins import lookup_join
from rollbook.workspace import materialize


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], measure: str, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group by ``measure``, including ties at the cutoff.

    Spark applies the rank limit within each task first, so only the local top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure)))
    return df.withColumn(output_col, rank).where(col(output_col) <= n)


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` should be unique within a group."""
    return with_weighted_row_number(
        df, group_cols, order_by, lit(1), output_col
    ).withColumn(output_col, col(output_col).cast("int"))


def with_rank(
    df: DataFrame, group_cols: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater ``measure``.

    Distinct values are ranked and joined back, so even a large set of tied rows is distributed across tasks.
    """
    rows = materialize(df)
    value_counts = rows.groupBy(*group_cols, measure).agg(count("*").alias("_tied"))
    ranks = with_weighted_row_number(
        value_counts, group_cols, [desc(measure)], col("_tied"), output_col
    ).drop("_tied")
    return lookup_join(
        rows,
        ranks.withColumn(output_col, col(output_col).cast("int")),
        [*group_cols, measure],
        "left",
    )


def with_weighted_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Number each row as 1 plus the total weight of the preceding rows in its group.

    Rows are range-partitioned, and each partition offsets its running sum by the weight of earlier partitions.
    Range boundaries are sampled, so the partitions are checkpointed to keep them stable across task retries.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order_by)
    rows = materialize(
        repartitioned.withColumns({"_slice": spark_partition_id(), "_weight": weight})
    )
    partition_keys = [*group_cols, "_slice"]
    position = _sum_preceding_weights(partition_keys, order_by) + 1
    # AQE coalesces a small input into a single partition, which needs no offset.
    if rows.rdd.getNumPartitions() > 1:
        totals = rows.groupBy(*partition_keys).agg(F.sum("_weight").alias("_weight"))
        offsets = totals.select(
            *partition_keys,
            _sum_preceding_weights(group_cols, [col("_slice")]).alias("_offset")
        )
        rows = lookup_join(rows, offsets, partition_keys, "left")
        position = position + col("_offset")
    return rows.withColumn(output_col, position).drop("_slice", "_weight", "_offset")


def _sum_preceding_weights(
    group_cols: Sequence[str], order_by: Sequence[Column]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_weight").over(window) - col("_weight")
