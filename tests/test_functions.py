from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rollbook.functions import dates, labels, numbers, paths, text
from tests.support import plain
from tests.support.builders import create_df

DAY = date(2020, 9, 30)

CASES = {
    text.clean_text: {
        "00123": "00123",
        "F": "F",
        " \t a  b\t ": "a  b",
        "\xa0x\n": "\xa0x\n",
        "na": "na",
        " NA ": None,
        "\t": None,
        "": None,
    },
    numbers.to_integer: {
        "7": 7,
        "2.7": 2,
        "-2.7": -2,
        "1e3": 1000,
        " 4 ": 4,
        "+1": 1,
        ".5": 0,
        "2.": 2,
        "2E+00": 2,
        "2147483647": 2147483647,
        "-2147483647": -2147483647,
        "2147483648": None,
        "-2147483648": None,
        "1e999": None,
        "1,234": None,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "0x10": None,
        ".": None,
        "1\n": None,
        "\u0663": None,
        "0.99999999999999999": 0,
        "2.99999999999999999": 2,
        f"-29.{'9' * 60}e-1": -2,
        "2147483647.9999999999": 2147483647,
        "0e999": 0,
        "1e-999": 0,
        "0.0000000000000000000012e22": 12,
        "0" * 50 + "7": 7,
        "1e99999999999999999999": None,
    },
    numbers.to_double: {"2.5": 2.5, "-1e-2\t": -0.01, "NaN": None, "1f": None},
    dates.parse_month_day_year: {
        "9/30/2020": DAY,
        " 09/30/2020": DAY,
        "9/30/2020 0:00\nlater": DAY,
        "2020-09-30T01": DAY,
        "10/10/1582": date(1582, 10, 10),
        "2/30/2020": None,
        "9/30/20": None,
        "1/1/0000": None,
        "2020-9-30": None,
        "30/9/2020": None,
        "\n9/30/2020": None,
        "2020": None,
    },
    dates.parse_spaced_datetime: {
        "09 30 2020 00:00:00": DAY,
        "9  30 2020  23:5:9 pm": DAY,
        "2020-09-30 99": DAY,
        "9 30 2020": None,
        "9 30 2020 24:00:00": None,
        "9 30 2020 0:60:00": None,
        "9 30 2020 0:00:60": None,
        "9/30/2020 00:00:00": None,
    },
    dates.parse_year_month_day: {
        "2020-09-30": DAY,
        "2020/9/30": DAY,
        " 2020.09.30": DAY,
        "20200930": DAY,
        "9/30/2020": None,
        "2020-09-30 00:00": None,
        "0000-01-01": None,
        "2021-02-29": None,
        "2020-09": None,
    },
    dates.parse_stamp: {
        "20250602_081500": datetime(2025, 6, 2, 8, 15),
        "20250230_081500": None,
        "20250602_240000": None,
        "2025": None,
    },
    text.snake_case: {
        "Fiscal Year": "fiscal_year",
        "Fiscal.Year": "fiscal_year",
        "SalesOrderID": "sales_order_id",
        "2nd Contact": "x2nd_contact",
        "Ann\xe9e": "ann_e",
        "": "x",
        "($)": "x",
    },
    text.ascii_upper: {"m\xe4": "M\xe4"},
    text.plain_spelling: {
        " Cafe\u0301\xa0\r\n COOK ": "caf\xe9 cook",
        "E\u0301": "\xc9",
    },
    paths.file_name: {"a/b/FY 20+21%20.CSV": "FY 20+21%20.CSV", "top": "top"},
    paths.file_stem: {"a.b/v1.2.xlsx": "v1.2", "a.b/notes": "notes", "x.t t": "x.t t"},
    paths.parent_folder: {"a/b/c": "a/b/", "c": ""},
}


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [{"value": value} for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, configured, function, ansi):
    configured({"spark.sql.ansi.enabled": ansi})
    cases = {**CASES[function], None: None}
    assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


@pytest.mark.parametrize(
    "function, plain_version, shape",
    [
        (
            numbers.to_integer,
            plain.integer,
            r" ?[+-]?[0-9]{0,11}[.,]?[0-9]{0,2}([eE][+-]?[0-9]{0,3})?[ d]?",
        ),
        (
            dates.parse_month_day_year,
            plain.slashed_date,
            r"\t?[01]?[0-9]/[0-3]?[0-9]/[0-9]{3,5}.?",
        ),
        (
            dates.parse_month_day_year,
            plain.slashed_date,
            r"[0-9]{4}-[01]?[0-9]-[0-3][0-9].?",
        ),
        (
            dates.parse_spaced_datetime,
            plain.spaced_date,
            r"[0-9] +[0-3]?[0-9] [0-9]{4} [0-2]?[0-9](:[0-6]?[0-9]){2}.?",
        ),
        (
            dates.parse_year_month_day,
            plain.snapshot_date,
            r"[0-9]{4}[-/.]?[01]?[0-9][-/.]?[0-3]?[0-9][ x]?",
        ),
        (text.snake_case, plain.snake_case, r"[a-cA-C0-2_. \xe9]{0,8}"),
    ],
)
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_column_functions_match_python_reference_on_generated_text(
    spark, function, plain_version, shape, data
):
    values = data.draw(
        st.lists(st.from_regex(shape, fullmatch=True), min_size=60, max_size=60)
    )
    assert apply_column_function(spark, function, values) == list(
        map(plain_version, values)
    )


def test_snake_case_is_idempotent(spark):
    names = list(CASES[text.snake_case].values())
    assert apply_column_function(spark, text.snake_case, names) == names


def test_timestamp_formatting_ignores_session_time_zone(spark, configured):
    configured({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 5)
    assert apply_column_function(
        spark, dates.format_stamp, [dst_gap_timestamp, None], "timestamp_ntz"
    ) == ["20240310_023005", None]


def test_to_text_formats_integers_without_scientific_notation(spark):
    assert apply_column_function(spark, text.to_text, [100000, 2**40], "bigint") == [
        "100000",
        "1099511627776",
    ]


def test_unknown_codes_pass_through_recode_but_not_decode(spark):
    codes = ["1", "01", None]
    mapping = {"1": "One", "2": "Two"}
    assert apply_column_function(
        spark, lambda code: labels.recode(code, mapping), codes
    ) == ["One", "01", None]
    assert apply_column_function(
        spark, lambda code: labels.decode(code, mapping), codes
    ) == ["One", None, None]


def test_full_name_treats_null_parts_as_empty(spark):
    assert apply_column_function(
        spark, lambda first_name: text.full_name(first_name, lit(None)), ["A", None]
    ) == ["A ", " "]


def test_percent_change_from_zero_or_null_is_null(spark):
    assert apply_column_function(
        spark,
        lambda previous: numbers.percent_change(lit(15), previous),
        [10, 0, None],
        "int",
    ) == [50, None, None]


def test_year_range_is_inclusive(spark):
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 12, 31), date(2021, 1, 1)]
    assert apply_column_function(
        spark, lambda day: dates.is_in_year(day, 2020), days, "date"
    ) == [False, True, True, False]
    assert not any(
        apply_column_function(spark, lambda day: dates.is_in_year(day, 0), days, "date")
    )
