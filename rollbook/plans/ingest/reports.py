"""Data quality reports for CSV extracts: load status, malformed records and schema drift."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    posexplode,
    replace,
    size,
    struct,
    transform,
    when,
)

from rollbook.functions.labels import decode
from rollbook.functions.paths import file_name, parent_folder
from rollbook.functions.text import snake_case
from rollbook.operators.conform import ColumnSpec
from rollbook.operators.joins import with_group_totals
from rollbook.plans.apprentices.layout import EXTRACT_SPECS
from rollbook.plans.ingest.store import select_extracts
from rollbook.sources.csv_files import (
    count_fields,
    header_fields,
    parse_csv,
    count_header_occurrences,
)
from rollbook.sources.files import FileSet
from rollbook.sources.side_notes import SIDE_OUTPUT_COLUMN
from rollbook.sources.workbooks import is_workbook

MAX_PROBLEMS_PER_FILE = 5

_CHUNK_STATS_SCHEMA = """
    object_key string, piece_no bigint, error string, column_count int, missing_headers array<string>,
    records int, problem_records int, problems array<struct<place int, actual_fields int>>
"""


def audit(extracts: FileSet, specs: Sequence[ColumnSpec] = EXTRACT_SPECS) -> DataFrame:
    """Return one row per extract with its row and issue counts and its status: loaded, empty (header only) or failed.

    ``missing_columns`` counts the expected headers that do not occur exactly once. ``problem_records`` counts
    the records whose field count differs from the header's. Those records are still loaded.
    """
    return _aggregate_by_file(
        with_chunk_stats(parse_csv(extracts), specs).select("facts.*")
    ).drop("missing_headers")


def parse_problems(
    extracts: FileSet, max_per_file: int = MAX_PROBLEMS_PER_FILE
) -> DataFrame:
    """Return each file's first records whose field count differs from the header's, with the file's total of them."""
    chunk_stats = _number_problems(
        with_chunk_stats(parse_csv(extracts), per_piece=max_per_file).select("facts.*")
    )
    problems = _aggregate_by_file(
        chunk_stats, first_problems=_first_problems(max_per_file)
    ).select("*", inline("first_problems"))
    renamed = problems.withColumnsRenamed(
        {"column_count": "expected_fields", "problem_records": "file_problems"}
    )
    return renamed.select(
        "object_key", "record_no", "expected_fields", "actual_fields", "file_problems"
    )


def build_load_report(side_output: DataFrame) -> DataFrame:
    """Build a load's ``audit`` from its side output, with each file's ``missing_headers`` and ``first_problems``."""
    chunk_stats = side_output.select(
        from_json(SIDE_OUTPUT_COLUMN, _CHUNK_STATS_SCHEMA).alias("facts")
    ).select("facts.*")
    return _aggregate_by_file(
        _number_problems(chunk_stats),
        first_problems=_first_problems(MAX_PROBLEMS_PER_FILE),
    )


def with_chunk_stats(
    chunks: DataFrame,
    specs: Sequence[ColumnSpec] = EXTRACT_SPECS,
    per_piece: int = MAX_PROBLEMS_PER_FILE,
) -> DataFrame:
    """Add ``facts``, a small struct of per-chunk statistics. It is the only data that the reports need to shuffle."""
    problems, stats = _chunk_stats_columns(
        tuple(spec.source for spec in specs), per_piece
    )
    return (
        chunks.withColumn("problems", problems)
        .withColumn("facts", stats)
        .drop("problems")
    )


@cache
def _chunk_stats_columns(
    headers: tuple[str, ...], per_piece: int
) -> tuple[Column, Column]:
    """Build the per-chunk ``problems`` and ``facts`` expressions. Cached because building them takes many JVM calls."""

    def build_record_stats(record: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("place"), count_fields(record).alias("actual_fields")
        )

    problems = F.filter(
        transform("records", build_record_stats),
        lambda record: record["actual_fields"] != size("header"),
    )
    unmatched_headers = F.filter(
        lit(list(headers)), lambda name: count_header_occurrences(name) != 1
    )
    return problems, struct(
        "object_key",
        "piece_no",
        "error",
        array_size("header").alias("column_count"),
        when(isnull("error"), unmatched_headers).alias("missing_headers"),
        array_size("records").alias("records"),
        array_size("problems").alias("problem_records"),
        F.slice("problems", 1, per_piece).alias("problems"),
    )


def _number_problems(chunk_stats: DataFrame) -> DataFrame:
    """Convert chunk-relative problem positions to file record numbers. The window holds one small row per chunk."""
    offset_expr = "sum(records) OVER (PARTITION BY object_key ORDER BY piece_no) - records AS before"
    problems_expr = "transform(problems, one -> struct(before + one.place AS record_no, one.actual_fields AS actual_fields))"
    return chunk_stats.selectExpr("*", offset_expr).withColumn(
        "problems", F.expr(problems_expr)
    )


def _first_problems(limit: int) -> str:
    return f"slice(sort_array(flatten(collect_list(problems))), 1, {limit})"


def _aggregate_by_file(chunk_stats: DataFrame, **extra_aggs: str) -> DataFrame:
    aggregates = {
        "row_count": "coalesce(sum(records), 0)",
        "problem_records": "sum(problem_records)",
        **extra_aggs,
    }
    by_file = chunk_stats.groupBy(
        "object_key", "error", "column_count", "missing_headers"
    )
    return by_file.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    ).select(
        "object_key",
        file_name(col("object_key")).alias("source_file"),
        F.expr(
            "CASE WHEN error IS NOT NULL THEN 'failed' WHEN row_count = 0 THEN 'empty' ELSE 'loaded' END AS status"
        ),
        "row_count",
        "column_count",
        array_size("missing_headers").alias("missing_columns"),
        "problem_records",
        "error",
        "missing_headers",
        *extra_aggs,
    )


def schema_drift(
    extracts: FileSet, specs: Sequence[ColumnSpec] = EXTRACT_SPECS
) -> DataFrame:
    """Classify each readable file's headers as ``matched``, ``doubled`` (duplicated), ``extra`` or ``missing``."""
    column_mapping = {spec.source: spec.name for spec in specs}
    missing_headers = array_except(lit(list(column_mapping)), "header")
    headers = header_fields(parse_csv(extracts)).select(
        "object_key",
        "header",
        posexplode(concat("header", missing_headers)).alias("place", "name"),
    )
    occurrences = count_header_occurrences(col("name"))
    target = decode(col("name"), column_mapping)
    finding = (
        when(target.isNull(), "extra")
        .when(occurrences == 0, "missing")
        .when(occurrences == 1, "matched")
        .otherwise("doubled")
    )
    return headers.select(
        "object_key",
        when(occurrences > 0, col("place") + 1).alias("column_no"),
        col("name").alias("header"),
        finding.alias("finding"),
        target.alias("target_column"),
    )


def misspelled_headers(
    extracts: FileSet, specs: Sequence[ColumnSpec] = EXTRACT_SPECS
) -> DataFrame:
    """Find columns that the load drops although they differ from a missing header only in case or punctuation."""
    headers = header_fields(parse_csv(extracts)).select(
        "object_key", "header", explode(array_distinct("header")).alias("found_header")
    )

    def normalize(name: Column) -> Column:
        return replace(snake_case(name), lit("_"))

    missing_headers = array_except(lit([spec.source for spec in specs]), "header")
    near_matches = F.filter(
        missing_headers,
        lambda expected: normalize(expected) == normalize(col("found_header")),
    )
    return headers.select(
        "object_key", "found_header", explode(near_matches).alias("expected_header")
    )


def header_spellings(files: FileSet) -> DataFrame:
    """Return each distinct header with its normalized name, file count, and the number of headers sharing that name."""
    headers = header_fields(parse_csv(files)).select(
        explode(array_distinct("header")).alias("header")
    )
    header_counts = headers.groupBy("header").agg(count("*").alias("file_count"))
    normalized = header_counts.select(
        "header", snake_case(col("header")).alias("normalized_name"), "file_count"
    )
    return with_group_totals(
        normalized, ["normalized_name"], count("*").alias("spellings")
    )


def check_folder_readiness(store: FileSet) -> DataFrame:
    """Predict both jobs' outcomes from the files directly in each folder, to catch a misconfigured input path.

    The conversion outcome is ``converts`` or ``nothing_to_do``. The consolidation outcome is ``publishes``,
    ``nothing_loads`` (an empty result and no snapshot), or ``no_extracts`` (the job fails).
    """
    key = col("object_key")
    files = store.table.select(key).join(
        audit(select_extracts(store)).select(key, "status"), "object_key", "left"
    )
    folders = files.groupBy(parent_folder(key).alias("folder")).agg(
        count("*").alias("files"),
        count_if(is_workbook(key)).alias("workbooks"),
        count("status").alias("extracts"),
        count_if(col("status") == "loaded").alias("loadable_extracts"),
    )
    return folders.selectExpr(
        "*",
        "if(workbooks > 0, 'converts', 'nothing_to_do') AS conversion",
        """CASE WHEN extracts = 0 THEN 'no_extracts' WHEN loadable_extracts = 0 THEN 'nothing_loads'
                ELSE 'publishes' END AS consolidation""",
    )
