"""Analytical queries for breakdowns, apprentice and program outcomes, approximate aggregates and predictions."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.sketches import estimate_frequent_values
from rollbook.plans.apprentices import (
    breakdowns,
    completion,
    estimates,
    outcomes,
    segments,
)
from rollbook.queries import inputs
from rollbook.workspace import new_scratch_dir

# Values that occur in more than this fraction of rows are considered heavy hitters or placeholders.
FREQUENT_SHARE = 0.0004


def region_state_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals at the national, region, state and program levels."""
    columns = (*breakdowns.LOCATION_LEVELS, "fiscal_year", "total_apprentice_number")
    return breakdowns.location_drilldown(
        inputs.read_preaggregated_records(spark, data_dir, *columns)
    )


def industry_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, new apprentices and programs per year at each level of the industry code hierarchy."""
    return breakdowns.industry_drilldown(inputs.read_typed_records(spark, data_dir))


def demographic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state and national shares of new apprentices by sex, race and age band."""
    columns = (*breakdowns.DEMOGRAPHICS, "state", "fiscal_year", "new_apprentice")
    return breakdowns.demographic_mix(
        inputs.read_preaggregated_records(spark, data_dir, *columns)
    )


def headcount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare record counts, reported totals and distinct apprentice counts per state and year."""
    return breakdowns.headcount_reconciliation(
        inputs.read_typed_records(spark, data_dir)
    )


def apprentice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each apprentice's status and program history as validity periods."""
    columns = (
        "apprentice_number",
        "program_number",
        "apprentice_status_code",
        "fiscal_year",
        "delivered_at",
    )
    return outcomes.build_status_history(
        inputs.read_typed_records(spark, data_dir, *columns)
    )


def cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completions and cancellations by start year and occupation."""
    return outcomes.cohort_outcomes(inputs.read_typed_records(spark, data_dir))


def apprentice_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention rates, with cohorts defined by the year an apprentice first appears."""
    return outcomes.compute_cohort_retention(inputs.read_typed_records(spark, data_dir))


def active_apprentices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active apprentices per state and month."""
    return outcomes.count_active_by_month(inputs.read_typed_records(spark, data_dir))


def program_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each program's size, years on record, outcomes and main occupation."""
    return outcomes.build_program_scorecard(inputs.read_typed_records(spark, data_dir))


def program_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of programs linked by shared apprentices."""
    return outcomes.find_transfer_groups(inputs.read_typed_records(spark, data_dir))


def approx_distinct_apprentices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct apprentice count for every combination of state and year filters."""
    return estimates.estimate_distinct_apprentices(
        inputs.read_typed_records(spark, data_dir)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days to completion and to cancellation per occupation."""
    return estimates.estimate_duration_quantiles(
        inputs.read_typed_records(spark, data_dir)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent programs, occupations and apprentice numbers. Frequent apprentice numbers are placeholders."""
    columns = ("apprentice_number", "program_number", "occupation")
    return estimate_frequent_values(
        inputs.read_typed_records(spark, data_dir, *columns), columns, FREQUENT_SHARE
    )


def completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the completion model, and score every apprentice with it."""
    scores, _ = completion.predict_completion(
        inputs.read_typed_records(spark, data_dir),
        new_scratch_dir(spark, "completion-model"),
    )
    return scores


def program_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster programs into five segments by intake and outcomes."""
    return segments.program_segments(inputs.read_typed_records(spark, data_dir))
