"""Dashboard datasets: three views with three optional filters, and the choices for each filter.

Functions accept typed records, optionally pre-aggregated. ``apprentices`` is a record count, not the stored
headcount. Each view filter takes a single value, or a list of values to compute every combination in one scan.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    explode,
    grouping,
    length,
    lit,
    row_number,
    when,
)

from rollbook.functions.dates import is_in_year
from rollbook.functions.text import NULL_MARKERS, strip_padding
from rollbook.operators.columns import select_with_labels
from rollbook.operators.conform import converted, stack_by_name
from rollbook.operators.growth import period_window
from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import top_with_ties, with_row_number
from rollbook.operators.rollups import aggregate_filter_cube
from rollbook.operators.tally import count_records, preaggregate
from rollbook.plans.apprentices.layout import RAW_SPECS
from rollbook.plans.apprentices.records import report_year, cast_records
from rollbook.plans.ingest.snapshots import read_published
from rollbook.sources.files import FileSet
from rollbook.sources.stored_table import StoredTable
from rollbook.workspace import materialize

ALL = "All"
TOP_OCCUPATIONS = 10

DASHBOARD_COLUMNS = ("state", "occupation", "fiscal_year")
SELECTION = ("sel_state", "sel_occupation", "sel_year")

# Column labels displayed in the dashboard.
VIEW_HEADINGS = {
    "occupation": "Occupation",
    "fiscal_date": "Fiscal Year",
    "year": "Fiscal Year",
    "state": "State",
    "apprentices": "Total apprentice number",
}

Choice = str | int
Choices = Choice | Sequence[Choice]


def filter_records(
    records: DataFrame,
    state: Choices = ALL,
    occupation: Choices = ALL,
    year: Choices = ALL,
) -> DataFrame:
    """Return records matching the filters. ``All`` disables a filter and keeps nulls, which otherwise never match."""
    for name, choices in _normalize_filters(state, occupation, year).items():
        if ALL not in choices:
            records = records.where(
                reduce(or_, (_matches(name, choice) for choice in choices))
            )
    return records


def filter_raw_records(
    raw_df: DataFrame,
    state: Choices = ALL,
    occupation: Choices = ALL,
    year: Choices = ALL,
) -> DataFrame:
    """Apply the same filters as ``filter_records`` to raw string rows, fully casting only the rows that match."""
    for name, choices in _normalize_filters(state, occupation, year).items():
        if ALL in choices:
            continue
        if name == "year":
            condition = F.year(converted(RAW_SPECS["fiscal_year"], "fiscal_year")).isin(
                *map(int, choices)
            )
        else:
            condition = strip_padding(col(name)).isin(
                [choice for choice in choices if choice not in NULL_MARKERS]
            )
        raw_df = raw_df.where(condition)
    return cast_records(raw_df)


def count_by(records: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count records per group as ``apprentices``. Null keys form their own groups."""
    return records.groupBy(*group_cols).agg(count_records(records).alias("apprentices"))


def selection_sizes(
    records: DataFrame,
    state: Choices = ALL,
    occupation: Choices = ALL,
    year: Choices = ALL,
) -> DataFrame:
    """Count the records in each requested selection, omitting empty selections."""
    return _count_by_selection(records, _normalize_filters(state, occupation, year))


def top_occupations(
    records: DataFrame,
    state: Choices = ALL,
    occupation: Choices = ALL,
    year: Choices = ALL,
) -> DataFrame:
    """Return bar chart data: the ten most common occupations per selection, including ties at the cutoff."""
    counts = _count_by_selection(
        records, _normalize_filters(state, occupation, year), col("occupation")
    )
    return top_with_ties(
        counts, SELECTION, "apprentices", TOP_OCCUPATIONS, "occupation_rank"
    )


def apprentices_by_year(
    records: DataFrame,
    state: Choices = ALL,
    occupation: Choices = ALL,
    year: Choices = ALL,
) -> DataFrame:
    """Return line chart data: counts per selection and full fiscal date, numbered in date order with nulls last."""
    counts = _count_by_selection(
        records,
        _normalize_filters(state, occupation, year),
        col("fiscal_year").alias("fiscal_date"),
    )
    return counts.withColumn(
        "sort_position", row_number().over(period_window(SELECTION, "fiscal_date"))
    )


def apprentices_detail(
    records: DataFrame,
    state: Choices = ALL,
    occupation: Choices = ALL,
    year: Choices = ALL,
) -> DataFrame:
    """Return detail table data: counts per selection, year and state, numbered by state and then year."""
    counts = _count_by_selection(
        records,
        _normalize_filters(state, occupation, year),
        report_year(),
        col("state"),
    )
    return with_row_number(
        counts,
        SELECTION,
        [asc_nulls_last("state"), asc_nulls_last("year")],
        "sort_position",
    )


def format_for_display(view: DataFrame) -> DataFrame:
    """Sort a single selection's view and apply the display labels."""
    order_cols = (
        ["sort_position"]
        if "sort_position" in view.columns
        else ["occupation_rank", "occupation"]
    )
    return select_with_labels(
        view.orderBy(*order_cols),
        {name: VIEW_HEADINGS[name] for name in view.columns if name in VIEW_HEADINGS},
    )


def distinct_choices(records: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each ``dimension`` in the string column ``choice``."""
    values = records.select(
        "state", "occupation", report_year().cast("string").alias("year")
    )
    return values.unpivot([], None, "dimension", "choice").dropna().distinct()


def filter_choices(records: DataFrame) -> DataFrame:
    """Return each dimension's drop-down choices: ``All``, then strings by code point or years in numeric order."""
    all_choice = records.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(["state", "occupation", "year"])).alias("dimension"),
        lit(ALL).alias("choice"),
    )
    # Sorting by length first puts unpadded years in numeric order. "All" has a null tier, so it sorts first.
    tier = when(col("dimension") == "year", length("choice")).otherwise(0)
    choices = stack_by_name(
        [distinct_choices(records).withColumn("tier", tier), all_choice]
    )
    numbered = with_row_number(
        choices,
        ["dimension"],
        [asc_nulls_first("tier"), asc("choice")],
        "sort_position",
    )
    return numbered.select("dimension", "sort_position", "choice")


def selection_counts(records: DataFrame) -> DataFrame:
    """Count the records in every non-empty selection. A null filter column means unfiltered."""
    return aggregate_filter_cube(
        records.withColumn("year", report_year()),
        ["state", "occupation", "year"],
        [count_records(records).alias("apprentices")],
    )


def top_occupations_every_selection(records: DataFrame) -> DataFrame:
    """Return the top occupations and their ``share`` of each state and year selection (null means unfiltered)."""
    filter_cols = ["state", "year"]
    counts = aggregate_filter_cube(
        records.withColumn("year", report_year()),
        filter_cols,
        [count_records(records).alias("apprentices")],
        ["occupation"],
    )
    totals = counts.groupBy(*filter_cols).agg(F.sum("apprentices").alias("selected"))
    top = lookup_join(
        top_with_ties(
            counts, filter_cols, "apprentices", TOP_OCCUPATIONS, "occupation_rank"
        ),
        totals,
        filter_cols,
    )
    return top.withColumn("share", col("apprentices") / col("selected")).drop(
        "selected"
    )


def build_initial_datasets(records: DataFrame) -> DataFrame:
    """Union the three unfiltered views and the three lists of filter choices, identified by ``dataset``."""
    counts = preaggregate(records, DASHBOARD_COLUMNS).withColumns(
        {"fiscal_date": col("fiscal_year"), "year": report_year()}
    )
    keys = ["state", "occupation", "fiscal_date", "year"]
    view_name = (
        when(grouping("occupation") == 0, "top_occupations")
        .when(grouping("fiscal_date") == 0, "trend")
        .otherwise("detail")
    )
    grouped = counts.groupingSets(
        [["occupation"], ["fiscal_date"], ["state", "year"]], *keys
    )
    views = materialize(
        grouped.agg(
            view_name.alias("dataset"), count_records(counts).alias("apprentices")
        )
    )

    is_bar_chart = col("dataset") == "top_occupations"
    bar_chart = top_with_ties(
        views.where(is_bar_chart), ["dataset"], "apprentices", TOP_OCCUPATIONS, "rank"
    )
    choice_dfs = [
        views.select(lit(f"{name}_choices").alias("dataset"), name).dropna()
        for name in ("state", "occupation", "year")
    ]
    datasets = stack_by_name(
        [bar_chart, views.where(~is_bar_chart), stack_by_name(choice_dfs).distinct()]
    )
    return datasets.select("dataset", *keys, "apprentices")


def publish_dashboard(
    spark: SparkSession, snapshot: str | FileSet, output_uri: str
) -> DataFrame:
    """Overwrite the output with a snapshot's initial datasets, partitioned by ``dataset``, and return them."""
    table = StoredTable(spark, output_uri)
    table.replace(
        build_initial_datasets(read_published(spark, snapshot, DASHBOARD_COLUMNS)),
        partition_by=["dataset"],
    )
    return table.read()


def publish_selection_counts(records: DataFrame, output_uri: str) -> DataFrame:
    """Write the count of every selection for dashboard lookups and return the stored table."""
    table = StoredTable(records.sparkSession, output_uri)
    table.replace(
        selection_counts(records).sortWithinPartitions("state", "year", "occupation")
    )
    return table.read()


def _normalize_filters(
    state: Choices, occupation: Choices, year: Choices
) -> dict[str, list[str]]:
    filters = {"state": state, "occupation": occupation, "year": year}
    return {
        name: list(
            dict.fromkeys(
                map(str, [choices] if isinstance(choices, Choice) else choices)
            )
        )
        for name, choices in filters.items()
    }


def _matches(name: str, choice: str) -> Column:
    if choice == ALL:
        return lit(True)
    return (
        is_in_year(col("fiscal_year"), int(choice))
        if name == "year"
        else col(name) == choice
    )


def _count_by_selection(
    records: DataFrame, filters: dict[str, list[str]], *group_cols: Column
) -> DataFrame:
    df = filter_records(records, **filters)
    for selection_col, (name, choices) in zip(SELECTION, filters.items()):
        matched_choices = array(
            *(when(_matches(name, choice), choice) for choice in choices)
        )
        df = df.withColumn(selection_col, explode(matched_choices)).where(
            col(selection_col).isNotNull()
        )
    return count_by(df, *SELECTION, *group_cols)
