"""Approximate aggregates using fixed-size, mergeable sketches to avoid shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id, struct

from rollbook.operators.columns import quoted

# A frequent-items sketch tracking k values has an error below 3.5 / k of the total row count.
_ERROR_TIMES_SIZE = 3.5
_MERGE_GROUPS = 256


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values whose share of a column's non-null rows exceeds ``support``, in a single scan.

    Values below ``support / 2`` are never reported. The ``estimated_rows`` error is under ``support / 4`` of the rows.
    """
    sketch_size = math.ceil(_ERROR_TIMES_SIZE / (support / 4))
    top_k = math.ceil(2 / support)
    sketch_exprs = [
        struct(
            expr(
                f"approx_top_k_accumulate(string({quoted(name)}), {sketch_size})"
            ).alias("sketch"),
            count(quoted(name)).alias("filled"),
        ).alias(name)
        for name in columns
    ]
    # Merge in two stages so that no single task has to merge a sketch from every input partition.
    partial_sketches = df.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("_group")
    ).agg(*sketch_exprs)
    merged = (
        partial_sketches.unpivot("_group", None, "column_name", "summary")
        .groupBy("column_name")
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(summary.sketch, {sketch_size}), {top_k}) AS items"
            ),
            F.sum("summary.filled").alias("filled_rows"),
        )
    )
    items = merged.select(
        "column_name",
        inline("items").alias("frequent_value", "estimated_rows"),
        "filled_rows",
    )
    return items.dropna().where(
        col("estimated_rows") > 0.75 * support * col("filled_rows")
    )
