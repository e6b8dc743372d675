"""Date parsing expressions.

Each parser rewrites the string as year-month-day with a single regex and casts the result. This is
faster than a date formatter, and independent of the session's time zone and parser policy.
"""

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_csv,
    when,
)

_YEAR = r"(?!0000)(\d{4})"
ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_CLOCK_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:(?![6-9]\d)\d"

# Timestamp format for snapshot names, in Python and Spark pattern syntax.
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_SPARK_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"


def parse_month_day_year(text: Column) -> Column:
    """Parse a leading ``M/D/YYYY`` or ``YYYY-MM-DD`` as a date, returning null if invalid."""
    return _parse_date_prefix(text, rf"(\d\d?)/(\d\d?)/{_YEAR}")


def parse_spaced_datetime(text: Column) -> Column:
    """Parse a leading ``M D YYYY H:M:S`` or ``YYYY-MM-DD`` as a date, returning null if invalid.

    The first format requires a valid time component, although it is discarded.
    """
    return _parse_date_prefix(text, rf"(\d\d?) +(\d\d?) +{_YEAR} +{_CLOCK_TIME}")


def _parse_date_prefix(text: Column, mdy_pattern: str) -> Column:
    # Date cells from converted workbooks are in ISO format, regardless of the column's usual format.
    pattern = rf"(?s)^[ \t]*(?:{mdy_pattern}|{ISO_DATE})?.*"
    has_min_length = octet_length(text) >= len("1/1/2000")
    return when(
        has_min_length, regexp_replace(text, pattern, "$3$4-$1$5-$2$6").try_cast("date")
    )


def parse_year_month_day(text: Column) -> Column:
    """Parse ``YYYYMMDD``, or ``YYYY-M-D`` separated by ``-``, ``/`` or ``.``, returning null if invalid."""
    pattern = (
        rf"(?s)^[ \t]*{_YEAR}(?:[-/.](\d\d?)[-/.](\d\d?)|(\d\d)(\d\d))[ \t]*\z|^.*"
    )
    normalised = regexp_replace(text, pattern, "$1-$2$4-$3$5")
    return (
        when(text.rlike(rf"^{ISO_DATE}\z"), text).otherwise(normalised).try_cast("date")
    )


def is_in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in a calendar year, using a range filter to allow Parquet predicate pushdown."""
    if not MINYEAR <= year <= MAXYEAR:
        return lit(False)
    start, end = (
        lit(bound.isoformat()).cast("date")
        for bound in (date(year, 1, 1), date(year, 12, 31))
    )
    return date_col.between(start, end)


def format_stamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYYMMDD_HHMMSS``."""
    # date_format would convert through the session time zone and shift times that fall in a daylight-saving gap.
    return to_csv(struct(timestamp), {"timestampNTZFormat": _SPARK_TIMESTAMP_FORMAT})


def parse_stamp(stamp: Column) -> Column:
    """Parse ``YYYYMMDD_HHMMSS`` as a ``timestamp_ntz``, returning null for an invalid date or time."""
    pattern = rf"(?s)^{_YEAR}(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
    iso = regexp_replace(stamp, pattern, "$1-$2-$3 $4:$5:$6")
    return when(stamp.rlike(pattern), iso.try_cast("timestamp_ntz"))
