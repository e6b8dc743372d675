"""Year-over-year growth queries."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.growth import lag_in_series
from rollbook.plans.apprentices import growth
from rollbook.plans.apprentices.growth import GROWTH_COLUMNS
from rollbook.queries import inputs

_FINE_SERIES = ("state", "occupation")


def yoy_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals and growth per region label from the reporting snapshot."""
    return growth.growth_from_snapshot(spark, inputs.snapshot(spark, data_dir))


def sum_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reported headcount per region label and year across all raw records."""
    return growth.regional_totals(
        inputs.read_preaggregated_records(spark, data_dir, *GROWTH_COLUMNS)
    )


def lag_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals per region label, with the lagged value in ``previous_total``."""
    return sum_by_region_year(spark, data_dir).withColumn(
        "previous_total", lag_in_series("total_apprentices", ["region"])
    )


def growth_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional growth directly from all raw records, without using a snapshot."""
    return growth.regional_growth(
        inputs.read_preaggregated_records(spark, data_dir, *GROWTH_COLUMNS)
    )


def yoy_growth_by_state_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per state and occupation."""
    records = inputs.read_preaggregated_records(
        spark, data_dir, *_FINE_SERIES, "fiscal_year", "total_apprentice_number"
    )
    return growth.growth_by_series(records, _FINE_SERIES)


def growth_restated_by_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's totals and growth with and without late-arriving records."""
    return growth.late_arrival_restatement(
        inputs.read_preaggregated_records(
            spark, data_dir, *GROWTH_COLUMNS, "delivered_at"
        )
    )


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five occupations that contribute most to each region's change in each year."""
    return growth.largest_contributions(
        inputs.read_preaggregated_records(
            spark, data_dir, *GROWTH_COLUMNS, "occupation"
        )
    )


def apprentice_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to yearly record counts per state and occupation, and forecast one year ahead."""
    return growth.forecast_trend(
        inputs.read_preaggregated_records(
            spark, data_dir, *_FINE_SERIES, "fiscal_year"
        ),
        _FINE_SERIES,
    )
