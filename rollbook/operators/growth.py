"""Period-over-period comparisons for time series.

The input has one row per series and period, so window size is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, col, lag

from rollbook.functions.numbers import percent_change


def period_window(series_keys: Sequence[str], period_col: str = "year") -> WindowSpec:
    """Return a chronological window per series. Nulls sort last so they are never a known period's baseline."""
    return Window.partitionBy(*series_keys).orderBy(asc_nulls_last(period_col))


def lag_in_series(
    column: str, series_keys: Sequence[str], period_col: str = "year"
) -> Column:
    """Return the value from the previous row in the series. Missing periods are skipped, not filled."""
    return lag(column).over(period_window(series_keys, period_col))


def with_growth(
    totals: DataFrame,
    series_keys: Sequence[str],
    measure: str,
    period_col: str = "year",
    previous_name: str = "previous_total",
    growth_name: str = "yoy_growth_percent",
) -> DataFrame:
    """Add the previous row's ``measure`` and the percent change, which is null if the previous value is null or 0."""
    lagged = totals.withColumn(
        previous_name, lag_in_series(measure, series_keys, period_col)
    )
    return lagged.withColumn(
        growth_name, percent_change(col(measure), col(previous_name))
    )
