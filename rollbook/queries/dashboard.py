"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc

from rollbook.operators.ranking import top_with_ties, with_row_number
from rollbook.plans.apprentices import dashboard, insights
from rollbook.plans.apprentices.dashboard import (
    ALL,
    DASHBOARD_COLUMNS,
    TOP_OCCUPATIONS,
    count_by,
)
from rollbook.plans.apprentices.records import report_year
from rollbook.queries import inputs
from rollbook.workspace import new_scratch_dir

# Default filter values. Views are computed with each filter on and off, giving eight filter combinations.
STATE = "MA"
OCCUPATION = "Electrician"
YEAR = "2020"
_FILTER_OPTIONS = {
    "state": [ALL, STATE],
    "occupation": [ALL, OCCUPATION],
    "year": [ALL, YEAR],
}


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart data: the top ten occupations for each filter combination, including ties."""
    return dashboard.top_occupations(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS),
        **_FILTER_OPTIONS
    )


def apprentices_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart data: record counts per fiscal date for each filter combination."""
    return dashboard.apprentices_by_year(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS),
        **_FILTER_OPTIONS
    )


def apprentices_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table data: record counts per state and year for each filter combination."""
    return dashboard.apprentices_detail(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS),
        **_FILTER_OPTIONS
    )


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the three drop-down filters."""
    return dashboard.filter_choices(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS)
    )


def filtered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records by the selected state and year, across all occupations, for drill-through or export."""
    return dashboard.filter_raw_records(
        inputs.read_raw_records(spark, data_dir), state=STATE, occupation=ALL, year=YEAR
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records by the selected state and occupation."""
    return dashboard.filter_raw_records(
        inputs.read_raw_records(spark, data_dir), state=STATE, occupation=OCCUPATION
    )


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose fiscal date is in the selected year."""
    return dashboard.filter_raw_records(
        inputs.read_raw_records(spark, data_dir), year=YEAR
    )


def optional_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matching each of the eight filter combinations."""
    return dashboard.selection_sizes(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS),
        **_FILTER_OPTIONS
    )


def dashboard_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the dashboard's initial data from the reporting snapshot."""
    return dashboard.publish_dashboard(
        spark, inputs.snapshot(spark, data_dir), new_scratch_dir(spark, "dashboard")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize record counts for every possible filter combination and return the stored table."""
    records = inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS)
    return dashboard.publish_selection_counts(
        records, new_scratch_dir(spark, "selection-counts")
    )


def top_occupations_every_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top occupations for every combination of state and year filters."""
    return dashboard.top_occupations_every_selection(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS)
    )


def dashboard_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top values, trends, outlier years and anomalous completion rates for each dimension."""
    columns = (*insights.DIMENSIONS, "apprentice_status_code", "fiscal_year")
    return insights.find_insights(inputs.read_typed_records(spark, data_dir, *columns))


def count_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per occupation, including the null group."""
    return count_by(
        inputs.read_typed_records(spark, data_dir, "occupation"), "occupation"
    )


def count_by_fiscal_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per full fiscal date."""
    return count_by(
        inputs.read_preaggregated_records(spark, data_dir, "fiscal_year"),
        col("fiscal_year").alias("fiscal_date"),
    )


def count_by_year_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per year and state."""
    return count_by(
        inputs.read_preaggregated_records(spark, data_dir, "fiscal_year", "state"),
        report_year(),
        "state",
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states, occupations and years."""
    return dashboard.distinct_choices(
        inputs.read_preaggregated_records(spark, data_dir, *DASHBOARD_COLUMNS)
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the counts per year and state by state, then year, with nulls last, and add row numbers."""
    sort_order = [asc_nulls_last("state"), asc_nulls_last("year")]
    return with_row_number(
        count_by_year_state(spark, data_dir), [], sort_order, "sort_position"
    ).orderBy("sort_position")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all occupations by descending record count, breaking ties by name, and add row numbers."""
    sort_order = [desc("apprentices"), asc_nulls_last("occupation")]
    return with_row_number(
        count_by_occupation(spark, data_dir), [], sort_order, "sort_position"
    ).orderBy("sort_position")


def top_n_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common occupations per industry, including ties."""
    counts = count_by(
        inputs.read_typed_records(spark, data_dir, "industry", "occupation"),
        "industry",
        "occupation",
    )
    return top_with_ties(
        counts, ["industry"], "apprentices", TOP_OCCUPATIONS, "occupation_rank"
    )
