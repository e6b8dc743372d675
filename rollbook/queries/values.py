"""Queries that show each conversion's input and output, so its rules can be validated against real data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, year

from rollbook.functions import dates, numbers, paths, text
from rollbook.plans.ingest.store import EXTRACT_FOLDER
from rollbook.plans.sales.tables import SalesTables
from rollbook.queries import inputs
from rollbook.queries.ingest import list_workbooks


def to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw headcount as an integer."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir),
        "total_apprentice_number",
        numbers.to_integer,
    )


def to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw headcount as a double."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir),
        "total_apprentice_number",
        numbers.to_double,
    )


def to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct product ID in the order lines to a string, without scientific notation."""
    return _convert_distinct_values(
        SalesTables.in_folder(spark, data_dir)["order_lines"],
        "product_id",
        text.to_text,
    )


def parse_date_mdy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw exit date in month-day-year format."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir),
        "exit_date",
        dates.parse_month_day_year,
    )


def parse_datetime_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw start date as a space-separated date and time."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir),
        "start_date",
        dates.parse_spaced_datetime,
    )


def parse_date_ymd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw fiscal date in the year-month-day format used by snapshots."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir),
        "fiscal_year",
        dates.parse_year_month_day,
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year used for reporting from each distinct raw fiscal date."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir),
        "fiscal_year",
        lambda value: year(dates.parse_month_day_year(value)),
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct delivery time as a snapshot timestamp."""
    return _convert_distinct_values(
        inputs.read_raw_records(spark, data_dir), "delivered_at", dates.format_stamp
    )


def path_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored file's name."""
    return inputs.store(spark, data_dir).table.select(
        "object_key", paths.file_name(col("object_key")).alias("file_name")
    )


def path_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored file's name without its last extension."""
    return inputs.store(spark, data_dir).table.select(
        "object_key", paths.file_stem(col("object_key")).alias("stem")
    )


def build_output_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the object key for each workbook's CSV output."""
    output_key = paths.build_csv_key(col("object_key"), EXTRACT_FOLDER).alias(
        "output_key"
    )
    return list_workbooks(spark, data_dir).select("object_key", output_key)


def null_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's percentage markup of list price over cost, or null if the cost is missing or zero."""
    markup = numbers.percent_change(col("list_price"), col("standard_cost")).alias(
        "markup_percent"
    )
    return SalesTables.in_folder(spark, data_dir)["products"].select(
        "product_id", "standard_cost", "list_price", markup
    )


def _convert_distinct_values(
    table: DataFrame, column: str, convert: Callable[[Column], Column]
) -> DataFrame:
    value_counts = table.groupBy(col(column).alias("stored_value")).agg(
        count("*").alias("row_count")
    )
    return value_counts.select(
        "stored_value", convert(col("stored_value")).alias("read_as"), "row_count"
    )
