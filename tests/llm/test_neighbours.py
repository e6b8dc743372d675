import itertools
import logging
import re

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.hilbert import fit_curves, compute_hilbert_keys
from rollbook.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows


def create_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_df(spark, records, "vec_id long, embedding array<float>")


def compute_recall(neighbours_df, rows, every):
    """Return the mean recall@10, asserting that scores and ranks are exact."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    results = sorted(neighbours_df.collect())
    recalls = []
    for query_index in np.flatnonzero(ids % every == 0):
        distances = dict(zip(ids, np.linalg.norm(matrix - matrix[query_index], axis=1)))
        del distances[ids[query_index]]
        query_results = [row for row in results if row.query_id == ids[query_index]]
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            sorted(distances[row.vec_id] for row in query_results), abs=1e-12
        )
        expected_ids = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        recalls.append(
            len({row.vec_id for row in query_results}.intersection(expected_ids)) / 10
        )
    return np.mean(recalls)


@pytest.mark.parametrize("axes, side", [(2, 256), (3, 16), (5, 4)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, side):
    cells = np.array(list(itertools.product(range(side), repeat=axes)), np.uint8)
    path = cells[np.lexsort(compute_hilbert_keys(cells).T[::-1])].astype(int)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_first_probe_is_original_vector_and_probe_cells_are_distinct():
    vectors = np.random.default_rng(0).normal(size=(700, 24))
    curves = fit_curves(vectors, curves=3, axes=16, seed=0)
    probe_keys = curves.keys(vectors, probes=16).reshape(700, 16, 3, -1)
    assert (probe_keys[:, 0] == curves.keys(vectors)).all()
    assert np.diff(np.sort(probe_keys[..., 0], axis=1), axis=1).all()


def test_multi_probe_reaches_target_recall_with_fewer_candidates(spark, caplog):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(30_000, 48)).tolist()))
    vectors_df = create_embeddings_df(spark, rows)
    queries_df = vectors_df.where("vec_id % 250 = 0")
    with caplog.at_level(logging.INFO, "rollbook"):
        for max_probes in (1, 16):
            neighbours_df = find_nearest_neighbours(
                vectors_df, queries_df, most_probes=max_probes, sample_rows=60
            )
            assert compute_recall(neighbours_df, rows, every=250) >= 0.9
    search_params = re.findall(r"(\d+) probes with a window of (\d+)", caplog.text)
    single_probe_candidates, multi_probe_candidates = (
        int(probes) * int(window) for probes, window in search_params
    )
    assert multi_probe_candidates < 0.75 * single_probe_candidates


def test_clustered_vectors_use_narrow_window_that_generalizes_to_unseen_queries(
    spark, caplog
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(100, 32))[rng.integers(100, size=6000)] + rng.normal(
        0, 0.1, (6000, 32)
    )
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_embeddings_df(spark, rows)
    with caplog.at_level(logging.INFO, "rollbook"):
        neighbours_df = find_nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 30 = 0"),
            sample_rows=40,
            block_rows=500,
        )
    assert compute_recall(neighbours_df, rows, every=30) >= 0.9
    assert int(re.search(r"window of (\d+)", caplog.text)[1]) <= 100


def test_unclustered_vectors_with_many_duplicates_reach_target_recall(spark):
    matrix = np.random.default_rng(2).normal(size=(4500, 48))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_embeddings_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 25 = 0"), sample_rows=45, block_rows=300
    )
    assert compute_recall(neighbours_df, rows, every=25) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_embeddings_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(neighbours_df, [(0, 1, 4, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)])


def test_handles_empty_vectors_or_queries(spark):
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    empty_df = create_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df).isEmpty()
    )


def test_recall_on_exported_embeddings(spark, exported, read_rows):
    rows = read_rows("embeddings", "vec_id", "embedding")
    assert (
        compute_recall(queries.nearest_embeddings(spark, exported), rows, every=100)
        >= 0.9
    )
