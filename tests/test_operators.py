import random
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, pandas_udf

from rollbook.functions.numbers import to_integer
from rollbook.operators.columns import derive, normalize_names, select_with_labels
from rollbook.operators.components import connected_components
from rollbook.operators.conform import ColumnSpec, conform, stack_by_name
from rollbook.operators.history import build_validity_periods
from rollbook.operators.joins import (
    find_exact_hot_keys,
    find_approx_hot_keys,
    salted_join,
    replicate_hot_keys,
    with_group_totals,
)
from rollbook.operators.profile import compare_tables, profile_columns
from rollbook.operators.ranking import top_with_ties, with_row_number, with_rank
from rollbook.operators.sketches import estimate_frequent_values
from rollbook.operators.tally import (
    preaggregate_and_conform,
    count_records,
    sum_over_records,
    preaggregate,
)
from rollbook.workspace import spill
from tests.support.compare import assert_same_rows

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_conform_matches_headers_exactly(spark):
    df = spark.createDataFrame([("a", "b", "c", "d", "2.7", "x")]).toDF(
        "Race", "RACE", "Sex", "Sex", "n.1", "rest"
    )
    specs = [
        ColumnSpec("count", "n.1", "int", to_integer),
        ColumnSpec("race", "Race"),
        ColumnSpec("sex", "Sex"),
        ColumnSpec("born", "race", "date"),
    ]
    conformed_df = conform(df, specs, keep=["rest"])
    assert conformed_df.dtypes == [
        ("count", "int"),
        ("race", "string"),
        ("sex", "string"),
        ("born", "date"),
        ("rest", "string"),
    ]
    assert_same_rows(conformed_df, [(2, "a", None, None, "x")])


def test_conform_accepts_pandas_udf_converter(spark):
    @pandas_udf("string")
    def reverse_text(texts: pd.Series) -> pd.Series:
        return texts.str[::-1]

    df = spark.createDataFrame([("21",), ("x",)], "text string")
    assert_same_rows(
        conform(df, [ColumnSpec("number", "text", "int", reverse_text)]),
        [(12,), (None,)],
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    union_df = stack_by_name([df, df.select("s", "n"), df.select("s")])
    assert_same_rows(union_df, [(1, "a"), (1, "a"), (None, "a")])


def test_colliding_column_names_get_numeric_suffixes(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)]).toDF(
        "Fiscal Year", "Fiscal.Year", "fiscal_year_2", ""
    )
    assert normalize_names(df).columns == [
        "fiscal_year",
        "fiscal_year_3",
        "fiscal_year_2",
        "x",
    ]


def test_derived_columns_support_chaining_and_arbitrary_aliases(spark):
    derived_df = derive(
        spark.range(2, 3), id=col("id") + 1, square=col("id") * col("id")
    )
    assert select_with_labels(
        derived_df, {"square": "Group", "id": "a.b `c`"}
    ).first().asDict() == {"Group": 9, "a.b `c`": 3}


def test_preaggregation_preserves_counts_and_sums(spark):
    raw_df = spark.createDataFrame(
        [("2",), ("2",), (" 2",), ("junk",), ("2147483647",), ("2147483647",)],
        "n string",
    )
    specs = [ColumnSpec("n", "n", "int", to_integer)]
    for df in (
        conform(raw_df, specs),
        preaggregate_and_conform(raw_df, specs),
        preaggregate(preaggregate_and_conform(raw_df, specs), ["n"]),
    ):
        totals_df = df.agg(
            count_records(df),
            count_records(df, col("n") == 2),
            sum_over_records(df, "n"),
        )
        assert tuple(totals_df.first()) == (6, 3, 6 + 2 * 2147483647)


def test_top_n_keeps_ties_at_cutoff(spark):
    counts_df = spark.createDataFrame(
        [("g", n) for n in (20, 20, 18, 17, 16, 15, 14, 13, 12, 11, 11, 10)],
        "g string, n int",
    )
    ranks = sorted(
        row.place for row in top_with_ties(counts_df, ["g"], "n", 10, "place").collect()
    )
    assert ranks == [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10]


@pytest.mark.parametrize(
    "settings", [{}, NO_COALESCE_CONFIG], ids=["one slice", "many slices"]
)
def test_row_numbers_and_ranks_match_sort_order(spark, configured, settings):
    configured(settings)
    rng = random.Random(3)
    rows = [
        (
            id_,
            rng.choice([None, "a", "a", "a", "b"]),
            rng.choice([5] * 20 + [*range(40)]),
        )
        for id_ in range(600)
    ]
    df = spark.createDataFrame(rows, "id int, g string, n int")

    def compute_rank(row, sort_key):
        return 1 + sum(
            other[1] == row[1] and sort_key(other) < sort_key(row) for other in rows
        )

    numbered_df = with_row_number(df, ["g"], [desc("n"), asc("id")], "place")
    assert_same_rows(
        numbered_df,
        [
            (*row, compute_rank(row, lambda other: (-other[2], other[0])))
            for row in rows
        ],
    )
    assert_same_rows(
        with_rank(df, ["g"], "n", "place"),
        [(*row, compute_rank(row, lambda other: -other[2])) for row in rows],
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 2), ("", 4), ("a", None)], "g string, n int"
    )
    expected = [(None, 1, 3), (None, 2, 3), ("", 4, 4), ("a", None, None)]
    assert_same_rows(with_group_totals(df, ["g"], F.sum("n").alias("total")), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS k", "-id AS v")
    detected_keys = find_approx_hot_keys(skewed_df.select("k"))["k"]
    assert 7 in detected_keys and len(detected_keys) <= 100
    for hot_keys in (detected_keys, [], [-1, 14]):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, "k", "id", hot_keys, how),
            skewed_df.join(lookup_df, "k", how),
        )


def test_only_detected_hot_keys_are_replicated(spark):
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) AS product")
    assert find_exact_hot_keys(skewed_df, "product") == [7]
    replica_counts = dict(
        replicate_hot_keys(skewed_df.distinct(), "product", [7])
        .groupBy("product")
        .count()
        .collect()
    )
    assert replica_counts.pop(7) > 1 and set(replica_counts.values()) == {1}


def test_validity_periods_split_only_on_value_change(spark):
    days = [date(year, 9, 30) for year in (2015, 2016, 2019, 2020, 2021)]
    observations_df = spark.createDataFrame(
        [("k", *pair) for pair in zip(days, [None, None, "a", "a", None])],
        "k string, d date, v string",
    )
    expected = [
        ("k", 1, None, days[0], days[2]),
        ("k", 2, "a", days[2], days[4]),
        ("k", 3, None, days[4], None),
    ]
    assert_same_rows(build_validity_periods(observations_df, "k", "d", ["v"]), expected)


def test_profile_uses_native_type_ordering_and_handles_empty_tables(spark):
    df = spark.createDataFrame(
        [(10, "10", None), (9, "9", None), (-1, None, None)], "n int, s string, d date"
    )
    expected = [
        ("n", 3, 0, 3, "-1", "10", "-1", 1),
        ("s", 3, 1, 2, "10", "9", "10", 1),
        ("d", 3, 3, 0, None, None, None, 0),
    ]
    assert_same_rows(profile_columns(df), expected)
    assert_same_rows(
        profile_columns(df.limit(0)),
        [(name, 0, 0, 0, None, None, None, 0) for name in "nsd"],
    )


def test_table_comparison_counts_duplicates_and_is_null_safe(spark):
    old_df, new_df = (
        spark.createDataFrame([(v,) for v in values], "v string")
        for values in ([None, "a", "a", "b"], [None, "a", "c"])
    )
    assert_same_rows(
        compare_tables(old_df, new_df), [("a", 2, 1), ("b", 1, 0), ("c", 0, 1)]
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, capsys):
    nodes = [f"n{number}" for number in range(400)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:397]
    cycle = nodes[397:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = spark.createDataFrame(
        edges * 2 + [("alone", "alone"), ("half", None)], "a string, b string"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    components_df = connected_components(spill(edges_df, "test-links"))
    assert_same_rows(components_df, expected)
    components_df.explain("cost")
    assert (
        "E+" not in capsys.readouterr().out
    ), "size estimates must not compound from pass to pass"


def test_frequent_values_stay_within_bounds_when_the_sketch_overflows(spark):
    # Three quarters of the values are unique; the rest follow a long-tailed distribution.
    df = spark.range(0, 200_000, 1, 6).selectExpr(
        "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 4 > 0 THEN 'u' || id ELSE 'v' || int(200000 / (id + 1)) END AS value"
    )
    exact_counts = Counter(row.value for row in df.dropna().collect())
    min_support = 0.002
    non_null_count = sum(exact_counts.values())
    estimates_by_value = {
        row.frequent_value: row
        for row in estimate_frequent_values(df, ["value"], min_support).collect()
    }
    assert {
        value
        for value, count in exact_counts.items()
        if count > min_support * non_null_count
    } <= set(estimates_by_value)
    for value, row in estimates_by_value.items():
        assert (
            row.filled_rows == non_null_count
            and exact_counts[value] >= min_support / 2 * non_null_count
        )
        assert (
            abs(row.estimated_rows - exact_counts[value])
            <= min_support / 4 * non_null_count
        )


@pytest.mark.parametrize("rows", [0, 1])
def test_frequent_values_handle_empty_partitions_and_null_columns(
    spark, configured, rows
):
    configured(NO_COALESCE_CONFIG)
    df = spark.range(0, rows, 1, 4).selectExpr("id", "string(NULL) AS blank")
    assert_same_rows(
        estimate_frequent_values(df, ["id", "blank"], 0.1), [("id", "0", 1, 1)] * rows
    )
