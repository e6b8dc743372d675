"""Approximate metrics for cases where exact results would require shuffling every apprentice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from rollbook.operators.columns import with_pushdown_barrier
from rollbook.operators.rollups import aggregate_filter_cube
from rollbook.operators.tally import count_records
from rollbook.plans.apprentices.layout import CANCELLED, COMPLETED
from rollbook.plans.apprentices.records import report_year

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_REGISTER_BITS = 14
# A quantile's rank error is at most 0.1% of the group's row count.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p90_days": 0.9}


def estimate_distinct_apprentices(records: DataFrame) -> DataFrame:
    """Return estimated distinct apprentices and exact record counts by state and year (null means unfiltered).

    Each record is added to one HyperLogLog sketch; broader selections merge those sketches.
    """
    sketch = hll_sketch_agg("apprentice_number", _REGISTER_BITS).alias("sketch")
    records_with_id = records.dropna(subset="apprentice_number")
    sketches = records_with_id.groupBy("state", report_year()).agg(
        count_records(records).alias("row_count"), sketch
    )
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    aggregates = [
        F.sum("row_count").alias("row_count"),
        distinct_estimate.alias("apprentices"),
    ]
    return aggregate_filter_cube(sketches, ["state", "year"], aggregates)


def estimate_duration_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of the days from start to completion or cancellation. Input must not be pre-aggregated."""
    group_cols = ["occupation", "apprentice_status_code"]
    finished = records.where(col("apprentice_status_code").isin(COMPLETED, CANCELLED))
    durations = with_pushdown_barrier(
        finished.select(*group_cols, datediff("exit_date", "start_date").alias("days"))
    )
    quantiles = percentile_approx("days", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        durations.where("days >= 0")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )
