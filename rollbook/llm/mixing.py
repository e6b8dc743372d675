"""Mix sources to target weights by sampling whole documents, with near-exact totals.

Each source gets a target word count, which gives each of its documents a fractional copy count. Independent Bernoulli
sampling would miss the target by many documents. Pivotal rounding (Deville and Tillé, 1998) instead randomly shifts
word budget between two documents until one has an integer copy count, preserving both expected values and the total.
Rounding runs as a tree reduction: each node handles a bounded subset of a source and passes the one remaining
fractional document to its parent.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from rollbook.llm.groups import map_groups
from rollbook.llm.texts import Columns, quoted_col, make_temp_column_name, sanitize_text
from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import with_weighted_row_number
from rollbook.workspace import spill

_WORD = r"[^\x20\x09-\x0D]+"
_COPIES_PER_RUN = 1 << 16

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    most_copies: int = 2,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    fan_in: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned round-robin to the sources
    in code point order, nulls last. A ``total_share`` fraction of all words is allocated to the sources by weight. Each
    target is capped at ``most_copies`` times its source's size, and the excess is redistributed by weight.

    Each output row has ``key``, ``source``, ``size`` (word count, split on ASCII whitespace), ``source_size``, the
    source's ``target``, ``copies``, ``taken`` (words sampled), and the ``fingerprint`` that ``apply_mix`` joins on. The
    last fractional copy count at a tree's root is rounded to the nearest integer, so a source misses its target by at
    most half that document. The result depends on the rows and ``seed``, not on row order or partitioning.

    Null is treated as a separate source. Null texts have size 0, and documents of size 0 get no copies. Rows with null
    or duplicate keys count as separate documents. Other columns are ignored.
    """
    if (
        fan_in < 2
        or min(
            weights.values() if isinstance(weights, Mapping) else weights, default=-1
        )
        < 0
    ):
        raise ValueError(
            "There must be weights, none below 0, and the tree's fan-in must be at least 2."
        )
    projected_df = docs.select(
        quoted_col(key).alias("key"),
        quoted_col(source).cast("string").alias("source"),
        regexp_count(sanitize_text(text), lit(_WORD)).cast("long").alias("size"),
        _compute_fingerprint(key, source, text).alias("fingerprint"),
    )
    doc_sizes = spill(projected_df, "sizes")
    sources = _allocate_word_targets(
        _assign_source_weights(doc_sizes, weights), total_share, most_copies
    )

    num_leaves = ceil(col("documents") / fan_in)
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    leaf_columns = {
        "copies": sampling_rate,
        "nodes": num_leaves,
        "node": pmod("fingerprint", num_leaves),
    }
    rounded_df = _round_hierarchically(
        lookup_join(doc_sizes, sources, ["source"]).withColumns(leaf_columns),
        sources,
        fan_in,
        seed,
    )
    copies = col("copies").cast("int")
    return rounded_df.select(
        col("key").alias(key),
        col("source").alias(source),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "fingerprint",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Build the mixed corpus by repeating each document, with all its columns, as many times as ``plan`` specifies.

    ``copy`` numbers the copies from 1 and overwrites any existing column of that name. Rows with the same key, source
    and text are treated as one document, and their planned copy counts are summed.
    """
    join_key = make_temp_column_name()
    copies_col = make_temp_column_name()
    plan_key = concat_ws(":", "fingerprint", quoted_col(key)).alias(join_key)
    copy_counts = (
        plan.where("copies > 0")
        .groupBy(plan_key)
        .agg(F.sum("copies").alias(copies_col))
    )
    doc_key = concat_ws(":", _compute_fingerprint(key, source, text), quoted_col(key))
    selected_df = (
        docs.withColumn(join_key, doc_key)
        .dropDuplicates([join_key])
        .join(copy_counts, join_key)
    )
    # Explode in chunks to keep the arrays small, even for a row that is repeated billions of times.
    chunks_df = selected_df.withColumn(
        "copy", explode(sequence(lit(1), copies_col, lit(_COPIES_PER_RUN)))
    )
    copy_numbers = sequence(
        "copy", least(col("copy") + _COPIES_PER_RUN - 1, copies_col)
    )
    return chunks_df.withColumn("copy", explode(copy_numbers)).drop(
        join_key, copies_col
    )


def pivotal_round(
    copies: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Randomly round ``copies``, leaving at most one fractional and preserving ``copies @ sizes`` and expected values."""
    rounded = np.floor(copies)
    pivot, pivot_size, residual = None, 0, 0.0
    for i in np.flatnonzero(copies != rounded).tolist():
        size = sizes.item(i)
        combined = residual + (copies.item(i) - rounded.item(i)) * size
        # Move the pivot's word budget to its upper or lower bound, with probabilities that preserve its expected value.
        upper = min(pivot_size, combined)
        lower = max(0.0, combined - size)
        pivot_wins = (
            pivot is not None and draws.item(i) * (upper - lower) < residual - lower
        )
        winner, loser = (
            ((pivot, pivot_size), (i, size))
            if pivot_wins
            else ((i, size), (pivot, pivot_size))
        )
        if combined >= winner[1]:
            rounded[winner[0]] += 1
            (pivot, pivot_size), residual = loser, combined - winner[1]
        else:
            (pivot, pivot_size), residual = winner, combined
    if pivot is not None:
        rounded[pivot] += min(1.0, residual / pivot_size)
    return rounded


def _compute_fingerprint(key: str, source: str, text: str) -> Column:
    return xxhash64(
        quoted_col(key), quoted_col(source).cast("string"), sanitize_text(text)
    )


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    numbered_df = with_weighted_row_number(
        source_totals, [], [asc_nulls_last("source")], lit(1), "tree"
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(weight) for weight in weights])[
            ((col("tree") - 1) % len(weights)).cast("int")
        ]
    return spill(numbered_df.withColumn("weight", weight), "sources")


def _allocate_word_targets(
    sources: DataFrame, total_share: float, most_copies: int
) -> DataFrame:
    """Allocate word targets by weight, redistributing the excess from capped sources until no more reach their cap."""
    cap = col("source_size").cast("double") * most_copies
    allocation, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = cap < allocation
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, allocation)).drop("weight")
        allocation = (
            (total_share * total_words - (capped_words or 0))
            * col("weight")
            / uncapped_weight
        )
        prev_capped_count = capped_count


def _round_hierarchically(
    df: DataFrame, sources: DataFrame, fan_in: int, seed: int
) -> DataFrame:
    """Round copy counts level by level. ``node`` is a row's node index among its ``tree``'s ``nodes`` at that level."""
    max_documents = sources.agg(F.max("documents")).first()[0] or 0
    is_integer = col("copies") == floor("copies")
    parent_columns = {
        "node": floor(col("node") / fan_in),
        "nodes": ceil(col("nodes") / fan_in),
    }
    completed_dfs = []
    for level in itertools.count(1):
        df = _round_nodes(df, [seed, level])
        if fan_in**level >= max_documents:
            return reduce(DataFrame.union, completed_dfs, df)
        df = spill(df, "rounded")
        completed_dfs.append(df.where(is_integer))
        df = df.where(~is_integer).withColumns(parent_columns)


def _round_nodes(df: DataFrame, seeds: list[int]) -> DataFrame:
    def round_node(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = pa.Table.from_batches(batches)
        tree_id, node_id, num_nodes = (
            table[name][0].as_py() for name in ("tree", "node", "nodes")
        )
        draws = np.random.default_rng([*seeds, tree_id, node_id]).random(len(table))
        copies = pivotal_round(
            table["copies"].to_numpy(), table["size"].to_numpy(), draws
        )
        yield {
            **dict(zip(table.column_names, table.columns)),
            "copies": copies.round() if num_nodes == 1 else copies,
        }

    return map_groups(
        df, ["tree", "node"], ["fingerprint", "key", "copies"], round_node, df.schema
    )
