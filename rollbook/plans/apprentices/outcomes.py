"""Longitudinal reports that track apprentices across the yearly files.

Placeholder apprentice numbers can cause heavy key skew, so each report aggregates those
records first. Partial aggregation reduces them within each task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lead,
    least,
    when,
    year,
)

from rollbook.operators.columns import with_pushdown_barrier
from rollbook.operators.components import connected_components
from rollbook.operators.history import greatest_per_key, build_validity_periods
from rollbook.operators.joins import lookup_join, with_group_totals
from rollbook.operators.ranking import weighted_mode
from rollbook.operators.sketches import estimate_frequent_values
from rollbook.operators.tally import count_records
from rollbook.plans.apprentices.records import completion_outcome, report_year
from rollbook.workspace import materialize

# Skew detection ignores keys below this frequency, which bounds the size of the sketch and its result.
_MIN_SKEW_FRACTION = 0.0002


def build_status_history(records: DataFrame) -> DataFrame:
    """Build each apprentice's status and program validity periods, using the latest delivery per fiscal date.

    Deduplication and period building share one shuffle by apprentice. An initial pass detects skewed
    keys, and only their records are deduplicated to one per date before that shuffle.
    """
    id_column = "apprentice_number"
    date_column = "fiscal_year"
    tracked_columns = ["apprentice_status_code", "program_number"]
    keys = [id_column, date_column]
    precedence = ["delivered_at", *tracked_columns]

    def select_valid_rows(df: DataFrame) -> DataFrame:
        return with_pushdown_barrier(df.select(*keys, *precedence)).dropna(subset=keys)

    valid_rows = select_valid_rows(records)
    if skewed_keys := _find_skewed_keys(records, id_column):
        is_skewed = col(id_column).isin(skewed_keys)
        deduplicated = greatest_per_key(
            select_valid_rows(records.where(is_skewed)), keys, precedence
        )
        valid_rows = valid_rows.where(~is_skewed).unionByName(deduplicated)
    observations = greatest_per_key(valid_rows.repartition(id_column), keys, precedence)
    return build_validity_periods(observations, id_column, date_column, tracked_columns)


def _find_skewed_keys(records: DataFrame, column: str) -> list[str]:
    """Return the keys that would each fill roughly an eighth of a shuffle partition or more."""
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_fraction = max(1 / (8 * num_partitions), _MIN_SKEW_FRACTION)
    return [
        row.frequent_value
        for row in estimate_frequent_values(records, [column], min_fraction).collect()
    ]


def cohort_outcomes(records: DataFrame) -> DataFrame:
    """Count completions and cancellations by the start year and occupation of each apprentice's first record."""
    # Struct ordering puts nulls first, so an is-null flag precedes each value to sort nulls last.
    first_record = expr("""min(named_struct(
            'undated', fiscal_year IS NULL, 'fiscal_year', fiscal_year,
            'unstarted', start_date IS NULL, 'start_date', start_date,
            'unnamed', occupation IS NULL, 'occupation', occupation))""")
    apprentices = (
        records.dropna(subset="apprentice_number")
        .groupBy("apprentice_number")
        .agg(first_record.alias("first"), completion_outcome().alias("outcome"))
    )
    return apprentices.groupBy(
        year("first.start_date").alias("start_year"), "first.occupation"
    ).agg(
        count("*").alias("apprentices"),
        count_if(col("outcome") == 1).alias("completed"),
        count_if(col("outcome") == 0).alias("cancelled"),
        count_if(col("outcome").isNull()).alias("ongoing"),
        avg("outcome").alias("completion_rate"),
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute retention by ``years_later`` for each cohort of apprentices first seen in the same year."""
    # collect_set is bounded by the number of distinct years, even for heavily skewed apprentice numbers.
    by_apprentice = records.dropna(subset="apprentice_number").groupBy(
        "apprentice_number"
    )
    apprentice_years = by_apprentice.agg(collect_set(report_year()).alias("years"))
    counts = (
        apprentice_years.selectExpr(
            "array_min(years) AS first_year", "explode(years) AS year"
        )
        .groupBy("first_year", expr("year - first_year AS years_later"))
        .agg(count("*").alias("apprentices"))
    )
    cohort_size = F.max("apprentices").over(Window.partitionBy("first_year"))
    return counts.withColumn("retained_share", col("apprentices") / cohort_size)


def count_active_by_month(records: DataFrame) -> DataFrame:
    """Count active apprentices and new starts per state and month.

    An active interval runs from an apprentice's earliest start in a state to the latest exit or fiscal date, whichever
    is earlier. Each interval becomes a start and an end event, so the cost does not depend on its length.
    """
    intervals = (
        records.dropna(subset="apprentice_number")
        .groupBy("apprentice_number", "state")
        .agg(
            F.min("start_date").alias("begins"),
            F.max("exit_date").alias("exits"),
            F.max("fiscal_year").alias("seen"),
        )
        .withColumn("ends", least("exits", "seen"))
        .where("seen IS NOT NULL AND ends >= begins")
    )
    events = intervals.selectExpr(
        "state",
        "stack(2, trunc(begins, 'month'), 1, add_months(trunc(ends, 'month'), 1), -1) AS (month, change)",
    )
    changes = events.groupBy("state", "month").agg(
        F.sum("change").alias("change"), count_if(col("change") == 1).alias("started")
    )
    window = Window.partitionBy("state").orderBy("month")
    running_totals = changes.withColumns(
        {
            "active": F.sum("change").over(window),
            "until": add_months(lead("month").over(window), -1),
        }
    )
    gap_filled = running_totals.where("active > 0").selectExpr(
        "*", "explode(sequence(0, int(months_between(until, month)))) AS months_on"
    )
    return gap_filled.selectExpr(
        "state",
        "add_months(month, months_on) AS month_start",
        "active",
        "if(months_on = 0, started, 0) AS started",
    )


def build_program_scorecard(records: DataFrame) -> DataFrame:
    """Return one row per program with its size, apprentice outcomes, year range and most common occupation."""
    program_records = records.dropna(subset="program_number")
    members = program_records.groupBy("program_number", "apprentice_number").agg(
        count_records(records).alias("row_count"),
        completion_outcome().alias("outcome"),
        F.min("fiscal_year").alias("first_seen"),
        F.max("fiscal_year").alias("last_seen"),
    )
    has_apprentice_number = col("apprentice_number").isNotNull()
    programs = members.groupBy("program_number").agg(
        F.sum("row_count").alias("row_count"),
        count_if(has_apprentice_number).alias("apprentices"),
        count_if(has_apprentice_number & (col("outcome") == 1)).alias("completed"),
        count_if(has_apprentice_number & (col("outcome") == 0)).alias("cancelled"),
        year(F.min("first_seen")).alias("first_year"),
        year(F.max("last_seen")).alias("last_year"),
    )
    occupations = program_records.groupBy("program_number", "occupation").agg(
        count_records(records).alias("count")
    )
    main_occupations = occupations.groupBy("program_number").agg(
        weighted_mode("occupation", "count").alias("main_occupation")
    )
    return programs.join(main_occupations, "program_number")


def find_transfer_groups(records: DataFrame) -> DataFrame:
    """Find the connected components of programs linked, directly or transitively, by shared apprentices.

    Apprentice numbers with no digit are placeholders and add no edges. ``group_id`` is the group's lowest program number.
    """
    apprentice_id = col("apprentice_number")
    memberships = materialize(
        records.select(
            when(apprentice_id.rlike(r"\d"), apprentice_id).alias("apprentice_number"),
            "program_number",
        )
        .dropna(subset="program_number")
        .distinct()
    )
    # An edge from each of an apprentice's programs to the lowest one connects them all without generating every pair.
    valid_memberships = memberships.dropna()
    transfers = (
        valid_memberships.groupBy("apprentice_number")
        .agg(
            F.min("program_number").alias("first_program"), count("*").alias("programs")
        )
        .where("programs > 1")
    )
    edges = lookup_join(valid_memberships, transfers, ["apprentice_number"]).select(
        "program_number", "first_program"
    )
    components = connected_components(edges).toDF("program_number", "group_id")
    programs = (
        memberships.select("program_number")
        .distinct()
        .join(components, "program_number", "left")
    )
    groups = programs.withColumn("group_id", coalesce("group_id", "program_number"))
    return with_group_totals(groups, ["group_id"], count("*").alias("group_size"))
