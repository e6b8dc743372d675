"""Validate results that cannot be expressed in SQL against exact values and known structure."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from rollbook.plans.apprentices.completion import predict_completion
from rollbook.plans.apprentices.insights import find_insights
from rollbook.plans.apprentices.records import cast_records
from rollbook.plans.apprentices.segments import program_segments
from rollbook.queries import inputs
from tests.support.builders import create_delivered_df
from tests.support.compare import QUERIES, assert_same_rows


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return inputs.read_typed_records(spark, str(data_dir)).collect()


@pytest.fixture
def run(spark, data_dir):
    return lambda query: QUERIES[query](spark, str(data_dir)).collect()


def test_approx_distinct_apprentices_are_within_five_percent(run, records):
    ids_by_group = defaultdict(list)
    for record in filter(lambda record: record.apprentice_number, records):
        for state in {record.state, None}:
            for year in {record.fiscal_year and record.fiscal_year.year, None}:
                ids_by_group[state, year].append(record.apprentice_number)
    estimates = run("approx_distinct_apprentices")
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(ids)) for group, ids in ids_by_group.items()],
    )
    for row in estimates:
        exact_count = len(set(ids_by_group[row.state, row.year]))
        assert abs(row.apprentices - exact_count) <= max(3, 0.05 * exact_count)


def test_duration_quantile_rank_error_is_within_one_percent(run, records):
    durations = defaultdict(list)
    for record in records:
        start = record.start_date
        end = record.exit_date
        status = record.apprentice_status_code
        if status in ("CO", "CA") and start and end and end >= start:
            durations[record.occupation, status].append((end - start).days)
    estimates = run("approx_duration_quantiles")
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(days)) for group, days in durations.items()],
    )
    for row in estimates:
        days = sorted(durations[row[:2]])
        assert row.p25_days <= row.p50_days <= row.p90_days
        for quantile, estimate in zip((0.25, 0.5, 0.9), row[3:]):
            assert estimate in days
            assert bisect_left(days, estimate) <= (quantile + 0.01) * len(days)
            assert bisect_right(days, estimate) >= (quantile - 0.01) * len(days)


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(run, records):
    estimates = run("approx_frequent_values")
    for column in ("apprentice_number", "program_number", "occupation"):
        exact_counts = Counter(record[column] for record in records if record[column])
        non_null_count = exact_counts.total()
        estimates_by_value = {
            row.frequent_value: row for row in estimates if row.column_name == column
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count > 0.0004 * non_null_count
        } <= set(estimates_by_value)
        for value, row in estimates_by_value.items():
            assert (
                row.filled_rows == non_null_count
                and exact_counts[value] >= 0.0002 * non_null_count
            )
            assert (
                abs(row.estimated_rows - exact_counts[value]) <= 0.0002 * non_null_count
            )


def test_transfer_groups_match_reference_connected_components(run, records):
    groups = {
        record.program_number: {record.program_number}
        for record in records
        if record.program_number
    }
    first_program = {}
    for record in records:
        if record.program_number and any(
            character in "0123456789" for character in record.apprentice_number or ""
        ):
            merged = (
                groups[record.program_number]
                | groups[
                    first_program.setdefault(
                        record.apprentice_number, record.program_number
                    )
                ]
            )
            groups.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        run("program_transfer_groups"),
        [(name, min(group), len(group)) for name, group in groups.items()],
    )


def test_completion_model_meets_auc_and_calibration_thresholds(
    spark, data_root, tmp_path
):
    records_df = inputs.read_typed_records(spark, str(data_root / "sf0.01"))
    scores, metrics = predict_completion(records_df, str(tmp_path / "model"))
    scores = scores.toPandas()
    assert (
        len(scores)
        == records_df.select("apprentice_number").dropna().distinct().count()
    )
    assert scores.completion_probability.between(0, 1).all()

    holdout = scores[scores.data_split == "test"]
    completed = holdout.label == 1
    auc = (
        holdout.completion_probability.rank()[completed].mean()
        - (completed.sum() + 1) / 2
    ) / (~completed).sum()
    assert len(holdout) == metrics.apprentices >= 1000
    assert auc >= 0.68 and metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert abs(holdout.completion_probability.mean() - completed.mean()) <= 0.05


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(holdout_status, model_name):
        statuses = {
            "A1": "CO",
            "A2": "CO",
            "A3": "CA",
            "A4": "RE",
            "A5": holdout_status,
            "A10": holdout_status,
        }
        rows = (
            {
                "apprentice_number": number,
                "apprentice_status_code": status,
                "state": "MA",
            }
            for number, status in statuses.items()
        )
        records_df = cast_records(
            create_delivered_df(
                spark, *rows, {"apprentice_number": "new", "occupation": "unseen"}, {}
            )
        )
        return (
            predict_completion(records_df, str(tmp_path / model_name))[0]
            .drop("label")
            .collect()
        )

    baseline_scores = compute_scores("CO", "first")
    assert Counter(row.data_split for row in baseline_scores) == {
        "train": 3,
        "test": 2,
        "unlabelled": 2,
    }
    assert_same_rows(compute_scores("CA", "second"), baseline_scores)


def test_clusters_are_compact_and_converged(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    programs = (
        QUERIES["program_segments"](spark, data_dir)
        .toPandas()
        .set_index("program_number")
        .sort_index()
    )
    records = inputs.read_typed_records(spark, data_dir).toPandas()
    status = records.apprentice_status_code
    indicators = pd.concat(
        [records.new_apprentice == 1, status == "CO", status == "CA"], axis=1
    )
    features = programs.drop(columns="segment").to_numpy()
    assert np.allclose(features, indicators.groupby(records.program_number).mean())

    assert set(programs.segment) == set(range(5))
    sq_distances = (
        (features[:, None] - programs.groupby("segment").mean().to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), programs.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_clustering_groups_identical_points_when_fewer_points_than_clusters(spark):
    rows = (
        {"program_number": name, "new_apprentice": new_flag}
        for name, new_flag in [("a", "1"), ("b", "1"), ("c", None)]
    )
    segment_by_program = {
        row.program_number: row.segment
        for row in program_segments(
            cast_records(create_delivered_df(spark, *rows))
        ).collect()
    }
    assert segment_by_program["a"] == segment_by_program["b"] != segment_by_program["c"]


def test_insights_detect_injected_patterns_without_false_positives(spark):
    rows = []
    for year_offset, year in enumerate(range(2015, 2022)):
        for index in range(600):
            state = "TX" if index % 20 == 1 and year != 2018 else "MA"
            occupation = "Coder" if index < 60 + 40 * year_offset else "Mason"
            status = "CO" if index % 4 == 0 or index % 20 == 1 else "CA"
            sex = None if year == 2015 else "FM"[index // 20 % 2]
            rows.append((state, occupation, sex, status, f"9/30/{year}"))
    columns = ("state", "occupation", "sex", "apprentice_status_code", "fiscal_year")
    records_df = cast_records(
        create_delivered_df(spark, *(dict(zip(columns, row)) for row in rows))
    )
    insights = {
        (row.kind, row.subject, row.year): row
        for row in find_insights(records_df, columns[:3]).collect()
    }

    assert insights["trend", "Coder", None].observed == pytest.approx(40 / 600)
    assert (
        insights["outlier", "TX", 2018].summary
        == "State TX has 0 records in 2018, where 26 were expected."
    )
    assert insights["outcome", "TX", None].observed == 1
    assert ("leader", "MA", None) in insights
    assert ("trend", "TX", None) not in insights
    assert [key for key, row in insights.items() if row.dimension == "sex"] == [
        ("gap", None, 2015)
    ]


def test_insights_are_significant_top_ranked_and_have_summaries(run):
    insights = run("dashboard_insights")
    assert insights and all(
        row.summary.endswith(".") and abs(row.score) >= 3 and row.insight_rank <= 3
        for row in insights
    )
