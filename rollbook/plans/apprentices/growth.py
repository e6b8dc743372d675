"""Year-over-year headcount growth, its main drivers, and trend forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    greatest,
    inline,
    lead,
    lit,
    regr_slope,
    struct,
    when,
)

from rollbook.functions.numbers import percent_change, percent_of, sum_or_zero
from rollbook.operators.growth import period_window, lag_in_series, with_growth
from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import top_with_ties
from rollbook.operators.tally import row_weight, count_records
from rollbook.plans.apprentices.records import (
    is_late,
    report_year,
    sum_headcount,
    with_labels,
)
from rollbook.plans.ingest.snapshots import read_published
from rollbook.sources.files import FileSet

GROWTH_COLUMNS = ("region", "fiscal_year", "total_apprentice_number")

# Column headers expected by consumers of the growth report.
GROWTH_HEADINGS = {
    "region": "Region",
    "year": "Year",
    "total_apprentices": "TotalApprenticebyRegionandYear",
    "previous_total": "PreviousYearTotalApprentice",
    "yoy_growth_percent": "YoY_Growth_Percent",
}


def yearly_totals(records: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute ``total_apprentices`` per series and year. Null keys form groups, and all-null counts sum to 0."""
    return records.groupBy(*series_keys, report_year()).agg(
        sum_headcount(records).alias("total_apprentices")
    )


def regional_totals(records: DataFrame) -> DataFrame:
    """Compute yearly totals per region, with region codes mapped to labels."""
    return yearly_totals(with_labels(records), ["region"])


def with_regional_growth(totals: DataFrame) -> DataFrame:
    """Add ``previous_total`` and ``yoy_growth_percent`` to regional totals."""
    return with_growth(totals, ["region"], "total_apprentices")


def regional_growth(records: DataFrame) -> DataFrame:
    """Build the growth report, sorted by region and year with nulls last."""
    return with_regional_growth(regional_totals(records)).orderBy(
        asc_nulls_last("region"), asc_nulls_last("year")
    )


def growth_from_snapshot(spark: SparkSession, snapshot: str | FileSet) -> DataFrame:
    """Build the growth report from a published snapshot. A missing or unreadable one raises an error that names it."""
    return regional_growth(read_published(spark, snapshot, GROWTH_COLUMNS))


def growth_by_series(records: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute growth for any grouping. Fine-grained series have gaps, so ``previous_year`` gives the baseline year."""
    totals = yearly_totals(records, series_keys).withColumn(
        "previous_year", lag_in_series("year", series_keys)
    )
    return with_growth(totals, series_keys, "total_apprentices")


def late_arrival_restatement(records: DataFrame) -> DataFrame:
    """Compute yearly totals and growth per region, with and without records that arrived over a year late."""
    headcount = col("total_apprentice_number") * row_weight(records)
    totals = (
        records.dropna(subset="fiscal_year")
        .groupBy("region", report_year())
        .agg(
            count_records(records, is_late()).alias("late_rows"),
            sum_or_zero(when(~is_late(), headcount)).alias("on_time_total"),
            sum_or_zero(headcount).alias("final_total"),
        )
    )
    return totals.withColumns(
        {
            f"{basis}_growth_percent": percent_change(
                col(f"{basis}_total"), lag_in_series(f"{basis}_total", ["region"])
            )
            for basis in ("on_time", "final")
        }
    )


def largest_contributions(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the occupations with the largest absolute change between each region's consecutive years.

    ``growth_points`` is an occupation's contribution to the region's growth, in percentage points.
    """
    totals = yearly_totals(
        records.dropna(subset="fiscal_year"), ["region", "occupation"]
    )
    region_totals = totals.groupBy("region", "year").agg(
        F.sum("total_apprentices").alias("region_total")
    )
    # Each year is used in two comparisons: its total is added to its own change and subtracted from the next year's.
    current_comparison = struct(
        "year",
        lag_in_series("year", ["region"]).alias("previous_year"),
        lag_in_series("region_total", ["region"]).alias("previous_total"),
        lit(1).alias("sign"),
    )
    next_comparison = struct(
        lead("year").over(period_window(["region"])).alias("year"),
        col("year").alias("previous_year"),
        col("region_total").alias("previous_total"),
        lit(-1).alias("sign"),
    )
    comparisons = region_totals.select(
        "region",
        "year",
        array(current_comparison, next_comparison).alias("comparisons"),
    )
    changes = (
        lookup_join(totals, comparisons, ["region", "year"])
        .select("region", "occupation", "total_apprentices", inline("comparisons"))
        .dropna(subset=["year", "previous_year"])
        .groupBy("region", "year", "occupation", "previous_year", "previous_total")
        .agg(F.sum(col("sign") * col("total_apprentices")).alias("total_change"))
        .where("total_change != 0")
        .withColumn("size", F.abs("total_change"))
    )
    top_drivers = top_with_ties(
        changes, ["region", "year"], "size", top_n, "driver_rank"
    )
    growth_points = percent_of(col("total_change"), col("previous_total"))
    return top_drivers.withColumn("growth_points", growth_points).drop(
        "previous_total", "size"
    )


def forecast_trend(
    records: DataFrame, series_keys: Sequence[str], min_years: int = 3
) -> DataFrame:
    """Forecast next year's record count per series with a least-squares linear fit, floored at 0."""
    yearly_counts = (
        records.dropna(subset=[*series_keys, "fiscal_year"])
        .groupBy(*series_keys, report_year())
        .agg(count_records(records).alias("records"))
    )
    slope = regr_slope("records", "year")
    next_year = F.max("year") + 1
    forecasts = yearly_counts.groupBy(*series_keys).agg(
        count("*").cast("int").alias("years_observed"),
        next_year.alias("forecast_year"),
        slope.alias("slope"),
        greatest(avg("records") + slope * (next_year - avg("year")), lit(0.0)).alias(
            "forecast"
        ),
    )
    return forecasts.where(col("years_observed") >= min_years)
