"""Size-bounded subsets of a DataFrame, for model fitting and broadcasting."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, floor, log2, xxhash64


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the smallest hashes, independent of partitioning and row order.

    Rows are prefiltered with a hash threshold, set from an approximate distinct count to pass slightly more than the
    sample size. This keeps the input to the final sort and limit from growing with the number of tasks.
    """
    uniform_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    distinct_count = df.agg(approx_count_distinct(uniform_hash)).first()[0]
    return (
        df.where(uniform_hash <= (1.25 * max_rows + 50) / max(distinct_count, 1))
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def select_most_frequent(
    df: DataFrame, count_col: str, cost: Column, budget: int
) -> DataFrame:
    """Return the rows with the highest ``count_col`` whose total ``cost`` fits ``budget``, adding a ``band`` column.

    Bands are log-scale buckets of the count, four per doubling. Selecting whole bands needs only a small histogram
    instead of a sort.
    """
    banded_df = df.withColumn("band", floor(4 * log2(count_col)).cast("int"))
    band_costs = sorted(
        banded_df.groupBy("band").agg(F.sum(cost)).collect(), reverse=True
    )
    num_selected = np.searchsorted(
        np.cumsum([band_cost for _, band_cost in band_costs]), budget, "right"
    )
    return banded_df.where(
        col("band").isin([band for band, _ in band_costs[:num_selected]])
    )
