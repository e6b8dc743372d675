"""Checks for issues the lenient load hides: cast failures, implausible values, duplicates, redeliveries, spelling variants."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    least,
    when,
    xxhash64,
)

from rollbook.errors import RowCountError
from rollbook.functions.numbers import sum_or_zero
from rollbook.functions.text import clean_text, plain_spelling
from rollbook.operators.columns import with_pushdown_barrier
from rollbook.operators.conform import converted
from rollbook.operators.joins import lookup_join, apply_bloom_filter, with_group_totals
from rollbook.operators.ranking import weighted_mode
from rollbook.operators.tally import count_records
from rollbook.plans.apprentices.layout import (
    CANCELLED,
    COMPLETED,
    RAW_SPECS,
    DELIVERY_COLUMNS,
    PARSED_COLUMNS,
    RECORD_COLUMNS,
)
from rollbook.plans.apprentices.records import cast_records, with_parsed_values
from rollbook.workspace import spill

# Conditions that flag a typed record as implausible. Offices use 1900 and 2099 as placeholders for missing exit dates.
PLAUSIBILITY_RULES = {
    "placeholder_exit_date": "year(exit_date) NOT BETWEEN 1901 AND 2098",
    "exit_before_start": "exit_date < start_date AND year(exit_date) > 1900",
    "start_after_fiscal_date": "start_date > fiscal_year",
    "finished_without_exit_date": f"apprentice_status_code IN ('{COMPLETED}', '{CANCELLED}') AND exit_date IS NULL",
    "flag_not_0_or_1": "new_apprentice NOT IN (0, 1)",
    "negative_head_count": "total_apprentice_number < 0",
}


@dataclass(frozen=True)
class StrictLoadResult:
    """The accepted and quarantined tables written by a strict load."""

    accepted: DataFrame
    quarantined: DataFrame


def count_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count missing values, failed casts and successful casts per file and date or integer column."""
    cleaned = raw_df.select(
        "source_file", *(clean_text(col(name)).alias(name) for name in PARSED_COLUMNS)
    )
    failed_values = (
        expr(f"if(typed_{name} IS NULL, {name}, NULL) AS lost_{name}")
        for name in PARSED_COLUMNS
    )
    # Cast failures are rare, so grouping by the failed values leaves few rows to unpivot.
    counts = (
        with_parsed_values(cleaned)
        .groupBy("source_file", *failed_values)
        .agg(
            count("*").alias("rows"),
            *(count(name).alias(f"filled_{name}") for name in PARSED_COLUMNS),
        )
    )
    stack_args = ", ".join(
        f"'{name}', lost_{name}, filled_{name}" for name in PARSED_COLUMNS
    )
    unpivoted = counts.selectExpr(
        "source_file",
        "rows",
        f"stack({len(PARSED_COLUMNS)}, {stack_args}) AS (column_name, lost_text, filled)",
    )
    failure_count = sum_or_zero(when(col("lost_text").isNotNull(), col("rows")))
    return unpivoted.groupBy("source_file", "column_name").agg(
        (F.sum("rows") - F.sum("filled")).alias("missing_values"),
        failure_count.alias("lost_values"),
        (F.sum("filled") - failure_count).alias("converted_values"),
        F.min("lost_text").alias("lost_example"),
    )


def count_implausible_records(records: DataFrame) -> DataFrame:
    """Count the typed records that violate each plausibility ``rule`` per file, with their share of the file."""
    violation_counts = (
        count_records(records, expr(condition)).alias(rule)
        for rule, condition in PLAUSIBILITY_RULES.items()
    )
    file_counts = (
        with_pushdown_barrier(records)
        .groupBy("source_file")
        .agg(count_records(records).alias("file_rows"), *violation_counts)
    )
    violations = file_counts.unpivot(
        ["source_file", "file_rows"], None, "rule", "row_count"
    ).where("row_count > 0")
    return violations.selectExpr(
        "source_file", "rule", "row_count", "row_count / file_rows AS file_share"
    )


def load_with_quarantine(
    raw_df: DataFrame, accepted_uri: str, quarantine_uri: str
) -> StrictLoadResult:
    """Write rows that cast successfully to a new typed table, and the rest, still raw, to a new quarantine table.

    ``lost_columns`` lists the columns that failed to cast. The job fails unless the output row counts sum to the input's.
    """
    parsed = with_parsed_values(raw_df)
    typed_columns = (
        (
            col(f"typed_{name}") if name in PARSED_COLUMNS else converted(spec, name)
        ).alias(name)
        for name, spec in RAW_SPECS.items()
    )
    valid_df = parsed.where("lost_columns = ''").select(
        *typed_columns, *DELIVERY_COLUMNS
    )
    invalid_df = parsed.where("lost_columns != ''").select(
        *raw_df.columns, "lost_columns"
    )
    accepted, accepted_count = _write_and_count(valid_df, accepted_uri)
    quarantined, quarantined_count = _write_and_count(invalid_df, quarantine_uri)
    input_count = raw_df.count()
    if accepted_count + quarantined_count != input_count:
        raise RowCountError(
            f"Of {input_count} rows, {accepted_count} were accepted and {quarantined_count} quarantined."
        )
    return StrictLoadResult(accepted, quarantined)


def find_duplicate_records(raw_df: DataFrame) -> DataFrame:
    """Return duplicate typed records with their copy count, file count and first and last delivery times.

    Duplicates share a hash of a few selective columns. Counting those hashes first filters out most records
    at scan time, so only the remaining candidates are cast, shuffled and compared in full.
    """
    hash_columns = (
        converted(RAW_SPECS[name], name)
        for name in ("apprentice_number", "program_number", "fiscal_year")
    )
    hashed = raw_df.withColumn("fingerprint", xxhash64(*hash_columns))
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    # Without a generator as a barrier, codegen fuses the Bloom filter and casts into a method too large to JIT-compile.
    filtered = with_pushdown_barrier(
        apply_bloom_filter(hashed, duplicate_hashes, "fingerprint").select(
            *RECORD_COLUMNS, *DELIVERY_COLUMNS
        )
    )
    candidates = cast_records(filtered, *RECORD_COLUMNS, *DELIVERY_COLUMNS)
    record_counts = candidates.groupBy(*RECORD_COLUMNS).agg(
        count("*").alias("copies"),
        count_distinct("source_file").alias("file_count"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return record_counts.where("copies > 1")


def diff_redeliveries(raw_df: DataFrame) -> DataFrame:
    """Count unchanged, added and removed typed records between consecutive deliveries of each file."""
    window = Window.partitionBy("source_file").orderBy("delivered_at")
    adjacent_times = {
        "before": lag("delivered_at").over(window),
        "after": lead("delivered_at").over(window),
    }
    redeliveries = (
        raw_df.select(*DELIVERY_COLUMNS)
        .distinct()
        .withColumns(adjacent_times)
        .dropna("all", subset=[*adjacent_times])
    )
    # Spill to get size statistics. Otherwise Spark estimates the size from the input and shuffles every row to join.
    redeliveries = spill(redeliveries, "resent-deliveries")
    records = cast_records(
        lookup_join(raw_df, redeliveries, DELIVERY_COLUMNS),
        *RECORD_COLUMNS,
        *redeliveries.columns,
    )

    # A delivery is the new side of its own comparison and the old side of the next one.
    comparison_rows = records.selectExpr(
        "source_file",
        *RECORD_COLUMNS,
        "stack(2, before, delivered_at, true, delivered_at, after, false) AS (replaces, delivered_at, is_new)",
    ).dropna(subset=["replaces", "delivered_at"])
    comparison_keys = [*DELIVERY_COLUMNS, "replaces"]
    record_counts = comparison_rows.groupBy(*comparison_keys, *RECORD_COLUMNS).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    unchanged = F.sum(least("old", "new"))
    return record_counts.groupBy(*comparison_keys).agg(
        unchanged.alias("kept_rows"),
        (F.sum("new") - unchanged).alias("added_rows"),
        (F.sum("old") - unchanged).alias("removed_rows"),
    )


def find_spelling_variants(records: DataFrame, column: str) -> DataFrame:
    """Find the values of a column that differ from another only in case, whitespace or Unicode form.

    Each value is returned with the most common spelling among its variants.
    """
    counts = (
        records.dropna(subset=column)
        .groupBy(column)
        .agg(count_records(records).alias("row_count"))
    )
    spellings = with_group_totals(
        counts.withColumn("family", plain_spelling(col(column))),
        ["family"],
        weighted_mode(column, "row_count").alias("preferred_spelling"),
        F.sum("row_count").alias("family_rows"),
    )
    return spellings.where("family_rows > row_count").select(
        column, "preferred_spelling", "row_count", "family_rows"
    )


def _write_and_count(df: DataFrame, uri: str) -> tuple[DataFrame, int]:
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri), observation.get["rows"]
