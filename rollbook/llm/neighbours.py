"""Approximate nearest neighbour search using shifted space-filling curves.

Spark sorts all vectors along several Hilbert curves. A query probes each curve at its own position and, because
nearby points can fall in different cells, at its reflections across the closest cell boundaries. Rows within a window
of any probe are candidates. Overlapping windows are merged, and the candidates are ranked by exact distance.

The probe count and window size depend on the data, so they are tuned: a brute-force search gives the ground truth for
a bounded sample of queries, and the setting that reaches the target recall with the fewest candidates is used.
Clustered vectors need very few candidates, while uniform high-dimensional vectors require scanning much of the table.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rollbook.llm.groups import map_groups
from rollbook.llm.hilbert import HilbertCurves, fit_curves
from rollbook.llm.sampling import sample_by_hash
from rollbook.llm.texts import Columns, binary_array, quoted_col, list_array
from rollbook.operators.ranking import with_weighted_row_number
from rollbook.workspace import spill

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_WINDOW_SIZE = 64
_DISTANCE_BATCH_SIZE = 1 << 21


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
    target_recall: float = 0.97,
    num_curves: int = 8,
    num_axes: int = 16,
    most_probes: int = 16,
    sample_rows: int = 256,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

    Both inputs need an integer ``key_col`` and an array ``vector_col``. Distances are Euclidean, computed in double
    precision on the original vectors, with ties broken by the smaller id. Rows with the query's own id are excluded.
    The curves are fitted on at most ``sample_rows`` vectors. The window size and the number of probes per curve (up to
    ``most_probes``) are tuned on at most ``sample_rows`` queries. Every row is indexed.

    Rows are dropped if the key is null, or if the vector is null, all zeros, has a null or non-finite component, or
    differs from the most common dimension. Rows are deduplicated, an id with several vectors uses its minimum
    distance, and a query with fewer than ``k`` candidates returns all of them. Other columns are ignored.
    """
    if min(k, num_curves, num_axes, most_probes) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "The search needs a neighbour, a curve, an axis, a probe, and a recall above 0 and at most 1."
        )
    spark = vectors.sparkSession
    combined_df = _select_valid_vectors(
        vectors, key_col, vector_col, is_query=False
    ).union(_select_valid_vectors(queries, key_col, vector_col, is_query=True))
    points_df = spill(
        combined_df.distinct().withColumn("point", monotonically_increasing_id()),
        "points",
    )
    dimension = (
        points_df.where("NOT is_query")
        .agg(mode(size("vector"), deterministic=True))
        .first()[0]
    )
    if dimension is None:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    points_df = points_df.where(size("vector") == dimension)

    sample = sample_by_hash(
        points_df.where("NOT is_query").select("vector"), sample_rows
    ).toArrow()
    curves = fit_curves(_to_matrix(sample["vector"]), num_curves, num_axes, seed)
    index_df = spill(
        _with_curve_positions(points_df, curves, most_probes), "curve-index"
    )
    num_probes, window_size = _tune_search_params(
        index_df, k, target_recall, sample_rows
    )
    return _merge_top_k(
        _search_windows(
            _explode_by_curve(index_df, num_curves, num_probes),
            k,
            window_size,
            block_rows,
        ),
        k,
    )


def _select_valid_vectors(
    df: DataFrame, key_col: str, vector_col: str, is_query: bool
) -> DataFrame:
    vectors_df = df.select(
        quoted_col(key_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )
    is_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    is_valid = (
        isnotnull("id") & is_finite & exists("vector", lambda component: component != 0)
    )
    return vectors_df.where(is_valid).withColumn("is_query", lit(is_query))


def _with_curve_positions(
    points_df: DataFrame, curves: HilbertCurves, num_probes: int
) -> DataFrame:
    """Add ``places``, the 1-based position among the indexed rows for each slot of ``HilbertCurves.keys``.

    Only the keys are sorted, not the vectors.
    """
    keys_df = _compute_curve_keys(points_df.where("NOT is_query"), curves, 1).union(
        _compute_curve_keys(points_df.where("is_query"), curves, num_probes)
    )
    # If a query's vector has many duplicates, sort the query just before those with the smallest ids, which win ties.
    sort_cols = [
        col("curve_key"),
        col("content"),
        desc("is_query"),
        col("id"),
        col("point"),
    ]
    positions_df = with_weighted_row_number(
        keys_df, ["curve"], sort_cols, (~col("is_query")).cast("int"), "place"
    )
    positions = sort_array(collect_list(struct("slot", "place")))["place"]
    return points_df.join(
        positions_df.groupBy("point").agg(positions.alias("places")), "point"
    ).drop("point")


def _compute_curve_keys(
    points_df: DataFrame, curves: HilbertCurves, num_probes: int
) -> DataFrame:
    """Return one narrow row per point and ``slot``, with its ``curve`` and ``curve_key``."""

    @arrow_udf("array<binary>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(vectors), num_probes)
        num_rows, keys_per_row, key_width = keys.shape
        return list_array(
            binary_array(keys.tobytes(), np.arange(0, keys.size + 1, key_width)),
            [keys_per_row] * num_rows,
        )

    exploded_keys = posexplode(encode_vectors("vector")).alias("slot", "curve_key")
    keys_df = points_df.select(
        "point", "id", "is_query", F.hash("vector").alias("content"), exploded_keys
    )
    return keys_df.withColumn("curve", col("slot") % len(curves))


def _tune_search_params(
    index_df: DataFrame, k: int, target_recall: float, sample_rows: int
) -> tuple[int, int]:
    """Return the probes per curve and one-sided window size that reach ``target_recall`` with the fewest candidates."""
    query_sample = sample_by_hash(index_df.where("is_query"), sample_rows).toArrow()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                pa.record_batch, _find_local_top_k(query_sample, pa.table(batch), k)
            )

    ground_truth_df = _merge_top_k(
        index_df.where("NOT is_query").mapInArrow(
            search_brute_force, f"{_RESULT_SCHEMA}, gaps array<long>"
        ),
        k,
    )
    gaps = np.minimum.accumulate(
        [row.gaps for row in ground_truth_df.select("gaps").collect()] or [[0]], axis=1
    )
    window_sizes = np.maximum(
        np.quantile(gaps, target_recall, axis=0, method="higher"),
        max(_MIN_WINDOW_SIZE, k + 1),
    )
    num_probes, window_size = min(enumerate(window_sizes.tolist(), 1), key=math.prod)
    sample_recall = np.mean(gaps[:, num_probes - 1] <= window_size)
    log.info(
        "%d probes with a window of %d have a recall of %.3f on %d queries.",
        num_probes,
        window_size,
        sample_recall,
        len(query_sample),
    )
    return num_probes, window_size


def _explode_by_curve(
    index_df: DataFrame, num_curves: int, num_probes: int
) -> DataFrame:
    """Return one row per point and ``curve``, limiting ``places`` to the first ``num_probes`` probes on that curve."""
    curve_positions = F.filter(
        F.slice("places", 1, num_probes * num_curves),
        lambda _, slot: slot % num_curves == col("curve"),
    )
    return index_df.withColumn(
        "curve", explode(lit(list(range(num_curves))))
    ).withColumn("places", curve_positions)


def _search_windows(
    points_df: DataFrame, k: int, window_size: int, block_rows: int
) -> DataFrame:
    """Partition curves into blocks of ``block_rows``, and search each by streaming queries whose windows overlap it."""

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        candidate_batches = []
        for batch in batches:
            num_candidates = batch["is_query"].false_count
            if num_candidates:
                candidate_batches.append(batch[:num_candidates])
            if candidate_batches:
                yield from _find_local_top_k(
                    pa.table(batch[num_candidates:]),
                    pa.Table.from_batches(candidate_batches),
                    k,
                    window_size,
                )

    def get_overlapping_blocks(position: Column) -> Column:
        radius = when(col("is_query"), window_size).otherwise(0)
        first = greatest(position - radius, lit(0))
        last = position + radius
        return sequence(floor(first / block_rows), floor(last / block_rows))

    blocks_df = points_df.withColumn(
        "block",
        explode(array_distinct(flatten(transform("places", get_overlapping_blocks)))),
    )
    return map_groups(
        blocks_df,
        ["curve", "block"],
        ["is_query", col("places")[0]],
        search_block,
        StructType.fromDDL(_RESULT_SCHEMA),
    )


def _build_window_mask(
    positions: np.ndarray, centres: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask per row of ``centres``, marking the ascending ``positions`` within ``window_size`` of a centre."""
    deltas = np.zeros((len(centres), len(positions) + 1), np.int32)
    row_indices = np.arange(len(centres))[:, None]
    np.add.at(
        deltas, (row_indices, np.searchsorted(positions, centres - window_size)), 1
    )
    np.add.at(
        deltas,
        (row_indices, np.searchsorted(positions, centres + window_size, "right")),
        -1,
    )
    return deltas.cumsum(axis=1, dtype=np.int32)[:, :-1] > 0


def _find_local_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, window_size: int | None = None
) -> Iterator[Columns]:
    """Yield each query's ``k`` nearest candidates, limited to ``window_size`` around its ``places`` if given.

    A matrix product shortlists candidates, with a tolerance for rounding error, and the shortlist is reranked by exact
    distance. Without a window, ``gaps`` holds each probe's minimum position difference to the neighbour across curves.
    """
    ids = candidates["id"].to_numpy()
    matrix = _to_matrix(candidates["vector"])
    positions = _to_matrix(candidates["places"])
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    for batch in filter(
        len, queries.to_batches(max(1, _DISTANCE_BATCH_SIZE // len(ids)))
    ):
        query_ids = batch["id"].to_numpy()
        query_vectors = _to_matrix(batch["vector"])
        probe_positions = _to_matrix(batch["places"])
        candidate_mask = ids != query_ids[:, None]
        if window_size is not None:
            candidate_mask &= _build_window_mask(
                positions[:, 0], probe_positions, window_size
            )
        approx_scores = np.where(
            candidate_mask, squared_norms - 2 * query_vectors @ matrix.T, np.inf
        )
        tolerance = 1e-12 * (
            squared_norms.max() + np.einsum("ij,ij->i", query_vectors, query_vectors)
        )
        kth = min(k, len(ids)) - 1
        candidate_mask &= ~(
            approx_scores
            > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
        )

        top_indices, scores = [], []
        for query_vector, shortlist in zip(
            query_vectors, map(np.flatnonzero, candidate_mask)
        ):
            distances = np.sqrt(np.square(matrix[shortlist] - query_vector).sum(axis=1))
            top_k = np.lexsort([ids[shortlist], distances])[:k]
            top_indices.append(shortlist[top_k])
            scores.append(distances[top_k])
        query_indices = np.repeat(np.arange(len(batch)), list(map(len, top_indices)))
        neighbour_indices = np.concatenate(top_indices)
        result = {
            "query_id": query_ids[query_indices],
            "vec_id": ids[neighbour_indices],
            "score": np.concatenate(scores),
        }
        if window_size is None:
            positions_by_probe = probe_positions.reshape(
                len(batch), -1, positions.shape[1]
            )
            gaps = (
                np.abs(
                    positions_by_probe[query_indices]
                    - positions[neighbour_indices, None]
                )
                .min(axis=2)
                .astype(np.int64)
            )
            result["gaps"] = list_array(gaps.ravel(), [gaps.shape[1]] * len(gaps))
        yield result


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge block and curve results into each query's top ``k``. The first rank limit runs per task, pre-shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top_k_df = candidates_df.withColumn("rank", dense_rank().over(rank_window)).where(
        col("rank") <= k
    )
    metric_cols = candidates_df.drop("query_id", "vec_id").columns
    deduplicated_df = top_k_df.groupBy("query_id", "vec_id").agg(
        *(F.min(name).alias(name) for name in metric_cols)
    )
    return deduplicated_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", *metric_cols
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)
