"""Yearly record breakdowns by location, industry and demographic group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode_outer,
    left,
    length,
    lit,
    sequence,
    when,
)

from rollbook.operators.joins import lookup_join
from rollbook.operators.rollups import rollup_hierarchy, with_parent_share
from rollbook.operators.tally import count_records
from rollbook.plans.apprentices.records import report_year, sum_headcount

LOCATION_LEVELS = ("region", "state", "program_number")
DEMOGRAPHICS = ("sex", "race", "age")


def location_drilldown(records: DataFrame) -> DataFrame:
    """Return yearly national, region, state and program totals, each with its share of the parent level."""
    program_totals = records.groupBy(report_year(), *LOCATION_LEVELS).agg(
        count_records(records).alias("row_count"),
        sum_headcount(records).alias("total_apprentices"),
    )
    aggregates = [
        F.sum(name).alias(name) for name in ("row_count", "total_apprentices")
    ]
    totals = rollup_hierarchy(program_totals, ["year"], LOCATION_LEVELS, aggregates)
    return with_parent_share(
        totals, ["year"], LOCATION_LEVELS, "row_count", "parent_share"
    )


def industry_drilldown(records: DataFrame) -> DataFrame:
    """Count records, new apprentices and distinct programs by year and NAICS code prefix.

    A valid code has two to six digits. Records without a valid code are counted once, under a null prefix.
    """
    program_totals = records.groupBy(report_year(), "naics_code", "program_number").agg(
        count_records(records).alias("row_count"),
        count_records(records, col("new_apprentice") == 1).alias("new_apprentices"),
    )
    code = col("naics_code")
    prefix_lengths = when(code.rlike(r"^\d{2,6}\z"), sequence(lit(2), length(code)))
    exploded = program_totals.withColumn("digits", explode_outer(prefix_lengths))
    return exploded.groupBy("year", left(code, "digits").alias("code_prefix")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("new_apprentices").alias("new_apprentices"),
        count_distinct("program_number").alias("programs"),
    )


def demographic_mix(records: DataFrame) -> DataFrame:
    """Count new apprentices by sex, race and age band per year and state, with state and national category shares."""
    stack_args = ", ".join(f"'{name}', {name}" for name in DEMOGRAPHICS)
    counts = (
        records.where(col("new_apprentice") == 1)
        .selectExpr(
            "*", f"stack({len(DEMOGRAPHICS)}, {stack_args}) AS (dimension, category)"
        )
        .groupBy(report_year(), "state", "dimension", "category")
        .agg(count_records(records).alias("new_apprentices"))
    )
    joined = counts
    for name, keys in {
        "in_state": ["year", "dimension", "state"],
        "in_category": ["year", "dimension", "category"],
        "in_country": ["year", "dimension"],
    }.items():
        joined = lookup_join(
            joined,
            counts.groupBy(*keys).agg(F.sum("new_apprentices").alias(name)),
            keys,
        )
    return joined.selectExpr(
        *counts.columns,
        "new_apprentices / in_state AS state_share",
        "in_category / in_country AS national_share",
    )


def headcount_reconciliation(records: DataFrame) -> DataFrame:
    """Reconcile the dashboard's record counts with the growth report's stored headcounts, by state and year.

    ``stored_total = row_count - rows_without_total + surplus``; ``surplus`` sums each non-null headcount minus 1.
    """
    row_count = count_records(records)
    null_count = count_records(records, col("total_apprentice_number").isNull())
    return records.groupBy("state", report_year()).agg(
        row_count.alias("row_count"),
        sum_headcount(records).alias("stored_total"),
        null_count.alias("rows_without_total"),
        (sum_headcount(records) - row_count + null_count).alias("surplus"),
        count_distinct("apprentice_number").alias("distinct_apprentices"),
    )
