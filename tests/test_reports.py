"""Tests with hand-computed expected results, one for each rule that is easy to get subtly wrong."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rollbook.plans.apprentices import dashboard, growth, outcomes
from rollbook.plans.apprentices.layout import RECORD_COLUMNS
from rollbook.plans.apprentices.records import cast_records, with_labels
from rollbook.plans.sales.analysis import margin_by_labels
from rollbook.plans.sales.checks import find_attribution_gaps
from rollbook.plans.sales.report import REPORT_HEADINGS, build_sales_report
from rollbook.plans.sales.tables import SCHEMAS, SalesTables
from rollbook.queries import inputs
from tests.support.builders import create_delivered_df, create_df
from tests.support.compare import QUERIES, assert_matches_sql, assert_same_rows


def records(spark, *rows):
    return cast_records(create_delivered_df(spark, *rows))


def test_growth_skips_missing_years_and_sorts_null_year_last(spark):
    counts = {
        "2017": [None, None],
        "2018": ["4", "6", None],
        "2019": ["15"],
        "2021": ["12"],
        "?": ["6"],
    }
    rows = (
        {"region": "7", "fiscal_year": f"9/30/{year}", "total_apprentice_number": count}
        for year in counts
        for count in counts[year]
    )
    assert [
        tuple(row) for row in growth.regional_growth(records(spark, *rows)).collect()
    ] == [
        ("7", 2017, 0, None, None),
        ("7", 2018, 10, 0, None),
        ("7", 2019, 15, 10, 50.0),
        ("7", 2021, 12, 15, -20.0),
        ("7", None, 6, 12, -50.0),
    ]


def test_growth_contributions_include_changed_added_and_removed_occupations(spark):
    counts = {
        2019: {"Cook": 10, "Mason": 6, "Welder": 4},
        2021: {"Cook": 15, "Mason": 6, "Roofer": 4},
    }
    rows = (
        {
            "region": "7",
            "occupation": name,
            "fiscal_year": f"9/30/{year}",
            "total_apprentice_number": str(count),
        }
        for year in counts
        for name, count in counts[year].items()
    )
    report = growth.largest_contributions(records(spark, *rows))
    assert_same_rows(
        report.select(
            "year",
            "previous_year",
            "occupation",
            "total_change",
            "driver_rank",
            "growth_points",
        ),
        [
            (2021, 2019, "Cook", 5, 1, 25.0),
            (2021, 2019, "Roofer", 4, 2, 20.0),
            (2021, 2019, "Welder", -4, 2, -20.0),
        ],
    )


def test_cohort_uses_first_record_and_completion_overrides_cancellation(spark):
    histories = {
        "1": ["Cook RE", "Mason CO"],
        "2": ["Cook CA", "Cook CO"],
        "3": ["Cook CA"],
        "4": ["Cook RE"],
    }
    rows = (
        {
            "apprentice_number": number,
            "start_date": f"{year}-01-15",
            "fiscal_year": f"9/30/{year}",
            **dict(zip(["occupation", "apprentice_status_code"], entry.split())),
        }
        for number, history in {
            **histories,
            "5": ["Mason RE"],
            None: ["Cook CO"],
        }.items()
        for year, entry in enumerate(history, 2019)
    )
    expected = [(2019, "Cook", 4, 2, 1, 1, 2 / 3), (2019, "Mason", 1, 0, 0, 1, None)]
    assert_same_rows(outcomes.cohort_outcomes(records(spark, *rows)), expected)


def test_with_labels_is_idempotent(spark):
    labelled_df = with_labels(
        records(
            spark,
            {"region": "8", "apprentice_status_code": "CO"},
            {"apprentice_status_code": "re"},
        )
    )
    assert_same_rows(
        labelled_df.select("region", "apprentice_status_code"),
        [("National Programs", "Completed"), (None, "re")],
    )
    assert_same_rows(with_labels(labelled_df), labelled_df)


def test_trend_groups_by_date_and_detail_groups_by_year(spark):
    df = records(
        spark,
        *(
            {"state": "MA", "fiscal_year": day, "total_apprentice_number": "5"}
            for day in ("3/31/2020", "9/30/2020")
        ),
    )
    trend_df = dashboard.apprentices_by_year(df).drop(*dashboard.SELECTION)
    assert_same_rows(trend_df, [(date(2020, 3, 31), 1, 1), (date(2020, 9, 30), 1, 2)])
    assert_same_rows(
        dashboard.apprentices_detail(df, year=2020),
        [("All", "All", "2020", 2020, "MA", 2, 1)],
    )


def test_null_state_counts_only_under_all_and_adds_no_filter_choice(spark):
    df = records(spark, {"state": "MA"}, {"state": "All"}, {})
    assert dashboard.filter_records(df) is df
    sizes_df = dashboard.selection_sizes(df, state=["All", "MA", "TX"])
    assert_same_rows(
        sizes_df.select("sel_state", "apprentices"), [("All", 3), ("MA", 1)]
    )
    expected_choices = [
        ("state", 1, "All"),
        ("state", 2, "All"),
        ("state", 3, "MA"),
        ("occupation", 1, "All"),
        ("year", 1, "All"),
    ]
    assert_same_rows(dashboard.filter_choices(df), expected_choices)


@pytest.mark.parametrize(
    "selection",
    [
        {"state": "NA"},
        {"state": ["ma", "TX"], "year": [999, "2020"]},
        {"occupation": "\n"},
    ],
)
def test_filtering_before_casting_matches_filtering_after(spark, odd_dir, selection):
    raw_df = inputs.read_raw_records(spark, str(odd_dir))
    expected = dashboard.filter_records(cast_records(raw_df), **selection)
    assert_same_rows(dashboard.filter_raw_records(raw_df, **selection), expected)


@pytest.mark.parametrize("other_apprentices", [0, 2000])
def test_status_history_is_independent_of_key_frequency(spark, other_apprentices):
    early = datetime(2024, 1, 1)
    late = datetime(2025, 1, 1)
    columns = (
        "apprentice_number",
        "fiscal_year",
        "delivered_at",
        "apprentice_status_code",
        "program_number",
    )
    rows = [
        *[("A", "9/30/2018", early, None, None)] * 2,
        ("A", "9/30/2019", early, "RE", "1"),
        (" A", "9/30/2019", late, None, None),
        ("A", "9/30/2021", early, None, "9"),
        ("A", "9/30/2021", early, "RE", None),
        ("A", "9/30/2021", early, "RE", "1"),
        ("A", "9/30/2021", None, "SU", "2"),
        ("A", None, late, "CO", "1"),
        (None, "9/30/2021", late, "CO", "1"),
        ("NA", "9/30/2021", late, "CO", "1"),
        *(
            (str(number), "9/30/2020", early, "RE", "1")
            for number in range(other_apprentices)
        ),
    ]
    typed_df = cast_records(
        create_delivered_df(spark, *(dict(zip(columns, row)) for row in rows)), *columns
    )
    assert_same_rows(
        outcomes.build_status_history(typed_df),
        [
            ("A", 1, None, None, date(2018, 9, 30), date(2021, 9, 30)),
            ("A", 2, "RE", "1", date(2021, 9, 30), None),
            *(
                (str(number), 1, "RE", "1", date(2020, 9, 30), None)
                for number in range(other_apprentices)
            ),
        ],
    )


@pytest.mark.parametrize("rows", [[], [{"fiscal_year": "9/30/2020"}] * 3])
def test_status_history_is_empty_without_apprentice_numbers(spark, rows):
    assert outcomes.build_status_history(
        cast_records(create_delivered_df(spark, *rows), *RECORD_COLUMNS, "delivered_at")
    ).isEmpty()


@pytest.fixture
def catalog_tables(spark):
    """Register sales tables with five synthetic orders as temp views in the catalog."""
    lines = [(1, 1, 10), (1, 1, 20), (1, 2, 5), (2, 1, 1), (3, 1, 2), (4, 1, None)]
    rows_by_table = {
        "order_lines": [
            {
                "sales_order_detail_id": id_,
                "sales_order_id": order_id,
                "product_id": product_id,
                "line_total": total and Decimal(total),
            }
            for id_, (order_id, product_id, total) in enumerate(lines)
        ],
        "order_headers": [
            {"sales_order_id": order_id, "sales_person_id": person_id}
            for order_id, person_id in enumerate([1, None, 2, 3, 1], start=1)
        ],
        "products": [
            {"product_id": 1, "product_subcategory_id": 1, "line_code": "R "},
            {"product_id": 2},
        ],
        "product_subcategories": [
            {"product_subcategory_id": 1, "product_category_id": 1}
        ],
        "product_categories": [{"product_category_id": 1}],
        "sales_people": [
            {"business_entity_id": id_, "territory_id": 1 if id_ < 3 else None}
            for id_ in (1, 2, 3)
        ],
        "employees": [{"business_entity_id": id_} for id_ in (1, 3)],
        "persons": [
            {"business_entity_id": id_, "first_name": "Ann", "last_name": "Lee"}
            for id_ in (1, 2, 3)
        ],
        "sales_territories": [{"territory_id": 1, "territory_name": "North"}],
    }
    for name, schema in SCHEMAS.items():
        create_df(spark, rows_by_table.get(name, []), schema).createOrReplaceTempView(
            f"shop_{name}"
        )
    return SalesTables(spark, {name: f"shop_{name}" for name in SCHEMAS})


def test_sales_report_totals_included_lines_and_keeps_unattributed_orders(
    catalog_tables,
):
    report = build_sales_report(catalog_tables)
    assert_same_rows(
        report.select(
            "sales_order_id",
            "sales_order_total",
            "sales_person_name",
            "territory_name",
            "product_line",
        ),
        [
            (1, 30, "Ann Lee", "North", "Road"),
            (1, 30, "Ann Lee", "North", "Road"),
            (2, 1, " ", None, "Road"),
            (3, 2, " ", "North", "Road"),
            (4, None, "Ann Lee", None, "Road"),
        ],
    )


@pytest.mark.parametrize(
    "repeated, total",
    [
        ("product_subcategories", 60),
        ("product_categories", 60),
        ("products", 60),
        ("sales_territories", 30),
    ],
)
def test_duplicate_keys_fan_out_lines_and_only_product_joins_inflate_total(
    catalog_tables, repeated, total
):
    duplicated_df = catalog_tables[repeated].union(catalog_tables[repeated])
    report = build_sales_report(
        catalog_tables.replacing(**{repeated: duplicated_df})
    ).where("sales_order_id = 1")
    assert_same_rows(
        report.select("line_total", "sales_order_total"), [(10, total), (20, total)] * 2
    )


@pytest.mark.parametrize(
    "emptied, lines",
    [("order_lines", 0), ("product_categories", 0), ("sales_territories", 5)],
)
def test_sales_report_handles_empty_table(catalog_tables, emptied, lines):
    report = build_sales_report(
        catalog_tables.replacing(**{emptied: catalog_tables[emptied].limit(0)})
    )
    assert_same_rows(
        report.select("territory_name", "product_line", "product_class"),
        [(None, "Road", None)] * lines,
    )


def test_lines_with_null_order_or_product_are_excluded_from_report_and_totals(
    spark, catalog_tables
):
    keys = [(1, 1), (1, None), (None, 1)]
    lines = [
        {"sales_order_id": order, "product_id": product, "line_total": Decimal(7)}
        for order, product in keys
    ]
    report = build_sales_report(
        catalog_tables.replacing(
            order_lines=create_df(spark, lines, SCHEMAS["order_lines"])
        )
    )
    assert_same_rows(report.select("sales_order_id", "sales_order_total"), [(1, 7)])


def test_territory_comes_from_salesperson_not_order(catalog_tables):
    headers_df = catalog_tables["order_headers"].selectExpr("*", "2L AS territory_id")
    report = build_sales_report(catalog_tables.replacing(order_headers=headers_df))
    assert_same_rows(
        report.where("sales_order_id = 1").select("territory_name"), [("North",)] * 2
    )


def test_attribution_gaps_report_first_unmatched_join(catalog_tables):
    assert_same_rows(
        find_attribution_gaps(catalog_tables).drop("year"),
        [
            ("none", "no_country", 1, 2, 30),
            ("no_salesperson", "no_salesperson", 1, 1, 1),
            ("not_employee", "no_country", 1, 1, 2),
            ("none", "no_territory", 1, 1, 0),
        ],
    )


def test_margin_sums_only_lines_with_known_cost_and_revenue(spark, catalog_tables):
    base_line = {"sales_order_id": 1, "product_id": 1}
    amounts = [(2, Decimal(10)), (1, Decimal(2)), (None, Decimal(100)), (5, None)]
    lines = [
        {**base_line, "order_qty": quantity, "line_total": total}
        for quantity, total in amounts
    ]
    product = {
        "product_id": 1,
        "product_subcategory_id": 1,
        "standard_cost": Decimal(3),
        "class_code": "H ",
    }
    tables = catalog_tables.replacing(
        order_lines=create_df(spark, lines, SCHEMAS["order_lines"]),
        products=create_df(spark, [product], SCHEMAS["products"]),
    )
    assert_same_rows(
        margin_by_labels(tables), [(None, None, "High", None, 4, 2, 12, 9, 25.0)]
    )


def test_display_headings_only_rename_columns(spark, odd_dir):
    report = QUERIES["project_alias"](spark, str(odd_dir))
    assert report.columns == list(REPORT_HEADINGS.values())
    assert_matches_sql(report.toDF(*REPORT_HEADINGS), "sales_order_detail", odd_dir)
