import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jaccard_join, queries, statements
from rollbook.llm.divide_skip import InvertedIndex
from rollbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    tokenize_whitespace,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, run_sql


def compute_expected_clusters(rows, threshold_pct=75, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = tokenize_whitespace(text)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    clusters = list(range(len(rows)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            overlap = len(left & right)
            if (
                100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
                and clusters[i] != clusters[j]
            ):
                clusters = [
                    clusters[i] if cluster == clusters[j] else cluster
                    for cluster in clusters
                ]
    min_id_by_cluster = {}
    for doc_id, cluster in sorted(
        (doc_id, cluster)
        for (doc_id, _), cluster in zip(rows, clusters)
        if doc_id is not None
    ):
        min_id_by_cluster.setdefault(cluster, doc_id)
    return [
        (doc_id, len(shingles), min_id_by_cluster.get(cluster))
        for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters)
    ]


def build_jaccard_edge_cases():
    """Build texts above, below and exactly at the threshold, a transitive chain, a shared passage and very short texts."""
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 90)
    texts = [apply_random_edits(base_text, seed, seed % 9) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{passage} {generate_text(seed, seed % 40)}" for seed in range(100, 160)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A  b\nc",
        "a b c",
        "a b",
        "\xc9 b",
        "\xe9 b",
        "w " * 50,
        "w " * 9,
    ]
    texts += [
        generate_text(4, 40_000),
        apply_random_edits(generate_text(4, 40_000), 1, 500),
    ]
    random.Random(0).shuffle(texts)
    return texts


def generate_unique_words(prefix, count):
    """Generate synthetic words that are unique to ``prefix``."""
    return " ".join(f"{prefix}x{i}" for i in range(count))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 24), min_size=1), st.integers(1, 12), st.booleans()
        ),
        min_size=1,
    )
)
def test_search_returns_exactly_the_eligible_sets_meeting_min_overlap(candidates):
    query = set(range(0, 20))
    sets, min_overlaps, is_eligible = zip((query, 1, True), *candidates)
    index = InvertedIndex([np.array(sorted(elements)) for elements in (*sets, query)])
    expected = [
        i
        for i, elements in enumerate(sets)
        if is_eligible[i] and len(elements & query) >= min_overlaps[i]
    ]
    assert (
        list(index.search(len(sets), np.array(min_overlaps), np.array(is_eligible)))
        == expected
    )


@pytest.mark.parametrize(
    "percent, size, options",
    [
        (75, 5, {}),
        (75, 5, {"block_bytes": 40_000, "frequent_limit": 0}),
        (60, 3, {"block_bytes": 60_000}),
    ],
    ids=["defaults", "small blocks and no frequencies", "other threshold"],
)
def test_clusters_match_brute_force(spark, percent, size, options):
    rows = with_edge_case_rows(build_jaccard_edge_cases())
    clusters_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)),
        percent / 100,
        size,
        **options,
    )
    assert_same_rows(
        clusters_df.drop("digest", "is_first"),
        compute_expected_clusters(rows, percent, size),
    )


def test_clusters_text_with_its_suffixed_copy(spark):
    sizes = [
        (3, 1),
        (16, 3),
        (16, 4),
        (18, 6),
        (48, 16),
        (63, 21),
        (100, 18),
        (100, 25),
        (300, 100),
    ] * 20
    rows = []
    for pair, (num_shingles, suffix_length) in enumerate(sizes):
        text = generate_unique_words(f"text{pair}", num_shingles + 4)
        rows += [
            (2 * pair, text),
            (
                2 * pair + 1,
                f"{text} {generate_unique_words(f'tail{pair}', suffix_length)}",
            ),
        ]
    expected = compute_expected_clusters(rows)
    assert len({cluster for _, _, cluster in expected}) == len(sizes)
    clusters_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), frequent_limit=0
    )
    assert_same_rows(clusters_df.drop("digest", "is_first"), expected)


def test_clusters_long_near_duplicates_with_shared_passage_across_partitions(spark):
    passage = generate_unique_words("passage", 624)
    texts = [
        f"{passage} {generate_unique_words(f'body{pair}', 150)}" for pair in range(20)
    ]
    near_duplicates = [
        f"{text} {generate_unique_words(f'tail{pair}', 230)}"
        for pair, text in enumerate(texts)
    ]
    rows = list(enumerate(texts + near_duplicates))
    # No partition contains the same body twice, so only the shared passage counts as frequent.
    docs_df = create_documents_df(spark, rows[:20]).union(
        create_documents_df(spark, rows[20:])
    )
    clusters_df = find_near_duplicate_groups(docs_df)
    assert_same_rows(
        clusters_df.drop("digest", "is_first"), compute_expected_clusters(rows)
    )
    assert_same_rows(
        drop_near_duplicates(docs_df, clusters_df).select("doc_id", "text"), rows[:20]
    )


def test_large_cluster_needs_about_one_search_per_member(spark, monkeypatch):
    original_search = jaccard_join._search
    search_counts = []

    def search_spy(df, *args):
        search_counts.append(df.count())
        return original_search(df, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    base_text = generate_text(1, 200)
    docs_df = create_documents_df(
        spark,
        [
            (seed, f"{apply_random_edits(base_text, seed, 2)} end{seed}")
            for seed in range(1500)
        ],
    )
    assert (
        find_near_duplicate_groups(docs_df, block_bytes=200_000)
        .where("component_id = 0")
        .count()
        == 1500
    )
    assert sum(search_counts) < 1600


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 80)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, ""),
        (8, ""),
        (None, text),
    ]
    rows += [(5, "another text"), (None, "no id"), (None, "No  ID")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (5,), (7,), (8,), (None,)]
    )


def test_near_duplicates_on_exported_documents(spark, exported, read_rows):
    expected = compute_expected_clusters(read_rows("documents", "doc_id", "text"))
    assert any(doc_id != cluster for doc_id, _, cluster in expected)
    actual = queries.near_duplicates(spark, exported).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(statements.NEAR_DUPLICATES, exported)[1])
