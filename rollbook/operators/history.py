"""Build SCD Type 2 validity periods from dated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct


def greatest_per_key(
    table: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the greatest row by ``order_cols``. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return (
        table.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("_winner"))
        .select(*keys, "_winner.*")
    )


def build_validity_periods(
    observations: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive observations with unchanged ``tracked_cols`` into numbered periods.

    Requires one observation per key and date, which also bounds window size by the number of calendar days.
    A period is valid from its first date until the next period starts; the last period is open-ended.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*tracked_cols)
    changes = observations.withColumn(
        "_changed", ~values.eqNullSafe(lag(values).over(window))
    ).where("_changed")
    return changes.select(
        key,
        row_number().over(window).alias("period_no"),
        *tracked_cols,
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
    )
