from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.mixing import apply_mix, pivotal_round, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    tokenize_whitespace,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def compute_target_sizes(sizes):
    """Allocate 150% of the total size using cycling weights 5, 2 and 1, capping each source at twice its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_source = next(
            (
                source
                for source in weights
                if size_per_weight * weights[source] > 2 * sizes[source]
            ),
            False,
        )
        if capped_source is False:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        targets[capped_source] = 2 * sizes[capped_source]
        del weights[capped_source]


def assert_plan_meets_targets(plan, rows):
    word_counts = [
        (doc_id, len(tokenize_whitespace(text))) for doc_id, text, *_ in rows
    ]
    assert_same_rows([(row.doc_id, row.size) for row in plan], word_counts)
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in compute_target_sizes(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_pivotal_rounding_preserves_weighted_sum_and_expected_values():
    copies = np.array([0.3, 1.5, 2.0, 0.9, 1.25, 0.5])
    sizes = np.array([10, 1, 4, 7, 100, 7])
    rng = np.random.default_rng(0)
    results = np.array(
        [pivotal_round(copies, sizes, rng.random(6)) for _ in range(8000)]
    )
    assert results @ sizes == pytest.approx(np.full(8000, copies @ sizes))
    assert ((results % 1 != 0).sum(axis=1) <= 1).all() and (
        np.abs(results - copies) < 1
    ).all()
    assert results.mean(axis=0) == pytest.approx(copies, abs=0.02)


def test_deep_tree_meets_targets_regardless_of_row_order_and_partitioning(spark):
    sources = ["hot", "hot", "B", "a", None, "\U0001f600", "\uffff"]
    rows = [
        (doc_id, "w " * (doc_id * 7 % 41), None, sources[doc_id % 7])
        for doc_id in range(1200)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, "", None, "empty"),
        (2, "w " * 9000, None, "long"),
    ]
    rows += [rows[8]] * 30
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    plan = plan_mix(docs_df, **queries.MIX_CONFIG, fan_in=8).collect()
    assert_plan_meets_targets(plan, rows)
    assert_same_rows(
        plan_mix(
            create_documents_df(spark, rows[::-1]).repartition(5),
            **queries.MIX_CONFIG,
            fan_in=8
        ),
        plan,
    )


def test_mix_contains_planned_number_of_copies_per_document(spark):
    rows = [(1, "a b", None, "up")] * 2 + [
        (None, "c d e f", None, None),
        (3, "g h i j", None, "left out"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, {"up": 2, None: 1}))
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "copy"), [(1, 1), (1, 2), (1, 3), (1, 4), (None, 1)]
    )


def test_source_mix_on_exported_documents(spark, exported, read_rows):
    assert_plan_meets_targets(
        queries.source_mix(spark, exported).collect(),
        read_rows("documents", "doc_id", "text"),
    )
