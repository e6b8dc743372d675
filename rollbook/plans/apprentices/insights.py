"""Automated insight detection for apprenticeship records.

Every value of every dimension is tested against a baseline derived from the whole table. ``score`` is the
test's z statistic, which makes a small shift in a large group comparable to a large shift in a small one.
An apprentice's yearly records are not independent, so use the score for ranking, not as a significance level.
Shares exclude records where the dimension is null, so a column missing for one year creates no spurious trend.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    greatest,
    initcap,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.conform import stack_by_name
from rollbook.operators.growth import period_window
from rollbook.operators.joins import lookup_join, with_group_totals
from rollbook.operators.ranking import top_with_ties
from rollbook.operators.tally import count_records
from rollbook.plans.apprentices.layout import CANCELLED, COMPLETED
from rollbook.plans.apprentices.records import report_year
from rollbook.workspace import materialize

DIMENSIONS = ("region", "state", "occupation", "industry", "sex", "race", "age")

# Rough minimum expected count for the normal approximation used by the scores to hold.
_MIN_EXPECTED_COUNT = 5


def find_insights(
    records: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    top_n: int = 3,
    min_score: float = 3.0,
) -> DataFrame:
    """Return the top findings per ``kind`` and dimension, each with a ``summary`` sentence.

    * ``leader``: the most frequent value; observed is its share, expected assumes a uniform distribution.
    * ``trend``: a share that rises or falls over the years (Cochran-Armitage); observed is its yearly change.
    * ``outlier``: a year with far more or fewer records (possibly zero) than the value's overall share predicts.
    * ``outcome``: a completion rate that differs from the overall rate.
    * ``gap``: a year in which the dimension has an unusually high null rate.
    """
    counts = materialize(_aggregate_counts(records, dimensions))
    non_null = counts.dropna(subset="subject")
    stats = materialize(_yearly_stats(counts))
    findings = stack_by_name(
        [
            _breakdown_findings(non_null),
            _trend_findings(non_null, stats),
            _outlier_findings(non_null, stats),
            _missing_value_findings(stats),
        ]
    )
    candidates = findings.withColumn("strength", F.abs("score")).where(
        col("strength") >= min_score
    )
    top_findings = top_with_ties(
        candidates, ["kind", "dimension"], "strength", top_n, "insight_rank"
    )
    return top_findings.where("kind != 'leader' OR insight_rank = 1").select(
        "kind",
        "dimension",
        "subject",
        "year",
        "observed",
        "expected",
        "score",
        "insight_rank",
        "summary",
    )


def _aggregate_counts(records: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    status = col("apprentice_status_code")
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    unpivoted = records.withColumn("year", report_year()).selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, subject)"
    )
    return unpivoted.groupBy("dimension", "subject", "year").agg(
        count_records(records).alias("records"),
        count_records(records, status == COMPLETED).alias("completions"),
        count_records(records, status.isin(COMPLETED, CANCELLED)).alias("exits"),
    )


def _yearly_stats(counts: DataFrame) -> DataFrame:
    """Count non-null and null records per dimension and year, with overall totals and the weighted spread of years."""
    yearly_counts = (
        counts.dropna(subset="year")
        .groupBy("dimension", "year")
        .agg(
            sum_or_zero(when(isnotnull("subject"), col("records"))).alias("stated"),
            sum_or_zero(when(isnull("subject"), col("records"))).alias("missing"),
        )
    )
    window = Window.partitionBy("dimension")
    non_null_count = col("stated")
    mean_year = try_divide(
        F.sum(non_null_count * col("year").cast("double")).over(window), "all_stated"
    )
    return (
        yearly_counts.withColumns(
            {f"all_{name}": F.sum(name).over(window) for name in ("stated", "missing")}
        )
        .withColumn("from_mean", col("year") - mean_year)
        .withColumn(
            "spread", F.sum(non_null_count * F.pow("from_mean", 2)).over(window)
        )
    )


def _breakdown_findings(counts: DataFrame) -> DataFrame:
    count_columns = ("records", "completions", "exits")
    subject_totals = counts.groupBy("dimension", "subject").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    total_exprs = [
        count("*").alias("subjects"),
        *(F.sum(name).alias(f"all_{name}") for name in count_columns),
    ]

    share = try_divide("records", "all_records")
    uniform_share = 1 / col("subjects")
    leader_score = greatest(
        _z_score(col("records"), uniform_share, col("all_records")), lit(0.0)
    )
    leader = _build_finding(
        "leader",
        share,
        uniform_share,
        leader_score,
        "leads with %.1f%% of the records.",
        share * 100,
    )

    rate = try_divide("completions", "exits")
    overall_rate = try_divide("all_completions", "all_exits")
    outcome_score = _z_score(col("completions"), overall_rate, col("exits"))
    template = "has a completion rate of %.1f%%, against %.1f%% overall."
    outcome = _build_finding(
        "outcome",
        rate,
        overall_rate,
        outcome_score,
        template,
        rate * 100,
        overall_rate * 100,
    )
    findings = inline(array(leader, outcome))
    return with_group_totals(subject_totals, ["dimension"], *total_exprs).select(
        "dimension", "subject", findings
    )


def _trend_findings(counts: DataFrame, yearly_stats: DataFrame) -> DataFrame:
    subject_totals = (
        lookup_join(counts, yearly_stats, ["dimension", "year"])
        .groupBy("dimension", "subject", "all_stated", "spread")
        .agg(
            F.sum("records").alias("records"),
            F.sum(col("records") * col("from_mean")).alias("tilt"),
        )
        .where(col("records") >= _MIN_EXPECTED_COUNT)
    )
    share = col("records") / col("all_stated")
    slope = try_divide("tilt", "spread")
    score = try_divide("tilt", sqrt(share * (1 - share) * col("spread")))
    trend = _build_finding(
        "trend",
        slope,
        lit(0),
        score,
        "changes its share by %+.2f points a year.",
        slope * 100,
    )
    return subject_totals.select("dimension", "subject", inline(array(trend)))


def _outlier_findings(counts: DataFrame, yearly_stats: DataFrame) -> DataFrame:
    series_keys = ["dimension", "subject"]
    # Fill gaps in each series: a row spans its own year and any missing years before the next row.
    spans = counts.dropna(subset="year").select(
        *series_keys,
        "records",
        F.sum("records").over(Window.partitionBy(*series_keys)).alias("all_records"),
        sequence(
            "year", coalesce(lead("year").over(period_window(series_keys)) - 1, "year")
        ).alias("span"),
    )
    gap_filled = lookup_join(
        spans.select("*", posexplode("span").alias("years_on", "year")),
        yearly_stats,
        ["dimension", "year"],
    )
    observed = when(col("years_on") == 0, col("records")).otherwise(0)
    share = col("all_records") / col("all_stated")
    expected = share * col("stated")
    score = _z_score(observed, share, col("stated"))
    template = "has %d records in %d, where %.0f were expected."
    outlier = _build_finding(
        "outlier", observed, expected, score, template, observed, col("year"), expected
    )
    return gap_filled.select(*series_keys, "year", inline(array(outlier)))


def _missing_value_findings(yearly_stats: DataFrame) -> DataFrame:
    record_count = col("stated") + col("missing")
    null_rate = col("missing") / record_count
    overall_rate = expr("all_missing / (all_stated + all_missing)")
    score = greatest(_z_score(col("missing"), overall_rate, record_count), lit(0.0))
    template = "is missing from %.1f%% of the records in %d, against %.1f%% overall."
    gap = _build_finding(
        "gap",
        null_rate,
        overall_rate,
        score,
        template,
        null_rate * 100,
        col("year"),
        overall_rate * 100,
    )
    with_null_subject = yearly_stats.withColumn("subject", lit(None).cast("string"))
    return with_null_subject.select("dimension", "subject", "year", inline(array(gap)))


def _z_score(observed: Column, probability: Column, trials: Column) -> Column:
    """Return the binomial z-score of a count, or null if the variance is too small for the normal approximation."""
    variance = trials * probability * (1 - probability)
    return when(
        variance >= _MIN_EXPECTED_COUNT,
        (observed - trials * probability) / sqrt(variance),
    )


def _build_finding(
    kind: str,
    observed: Column,
    expected: Column,
    score: Column,
    template: str,
    *format_args: Column,
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        score.alias("score"),
        concat_ws(
            " ", initcap("dimension"), "subject", format_string(template, *format_args)
        ).alias("summary"),
    )
