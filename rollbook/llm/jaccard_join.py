"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

1. A prefix filter reduces the corpus to the distinct texts that could match another text (``shingles``).
2. Each candidate is assigned to one block, along with the most representative text of its bucket. A T-occurrence
   search within the block (``divide_skip``) merges most of a near-duplicate group of any size at linear cost.
3. Texts that share a prefix shingle but still have different labels are compared one block pair at a time, skipping
   pairs of blocks that hold the same single group. This step makes the result exact.
4. Connected components over the few edges from step 3 produce the final groups.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    desc,
    encode,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.divide_skip import merge_similar_sets
from rollbook.llm.groups import map_groups
from rollbook.llm.shingles import (
    JaccardSimilarity,
    find_candidate_texts,
    find_frequent_shingles,
    compute_shingle_stats,
    text_digest,
)
from rollbook.llm.texts import Columns, quoted_col, make_temp_column_name, sanitize_text
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join, with_group_totals
from rollbook.session import borrowed_settings
from rollbook.workspace import spill

# Fixed overhead added to each text's size, which limits the number of short texts per block.
_TEXT_OVERHEAD_BYTES = 2048

# Each step is materialized to a table, so its shuffle files can be removed without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    text: str = "text",
    key: str = "doc_id",
    block_bytes: int = 4 << 20,
    frequent_limit: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key in its connected component.

    ``digest`` identifies the text, and ``is_first`` flags the canonical document of each group: the one with the
    smallest key (nulls last), with ties broken by the smallest digest.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Two documents match if their shingle sets have a
    Jaccard similarity of at least ``threshold``. Shingles are compared by 64-bit hash. Each task searches two
    blocks of about ``block_bytes`` at a time, and at most ``frequent_limit`` shingles are broadcast; neither
    setting affects the result.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or has no words has no
    shingles and never matches. Rows with null or duplicate keys are processed normally; a group with only null keys
    has a null ID. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    texts_df = docs.select(
        quoted_col(key).alias("key"), sanitize_text(text).alias("text")
    )
    with borrowed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shingle_stats = spill(
            compute_shingle_stats(texts_df, similarity), "shingle-counts"
        )
        candidates = find_candidate_texts(
            texts_df, similarity, find_frequent_shingles(shingle_stats, frequent_limit)
        )
        roots = _find_component_roots(candidates, similarity, block_bytes)

    # Group non-candidates with their exact duplicates by digest. Roots are shorter than digests, so they can't collide.
    with_roots = lookup_join(shingle_stats.drop("repeats"), roots, ["digest"], "left")
    with_groups = with_roots.withColumn(
        "group", coalesce(encode(F.hex("root"), "utf-8"), "digest")
    )
    sort_key = struct(isnull("key").alias("keyless"), "key", "digest")
    canonical = when(col("n_shingles") > 0, col("first")).otherwise(sort_key)
    return with_group_totals(
        with_groups, ["group"], F.min(sort_key).alias("first")
    ).select(
        col("key").alias(key),
        "n_shingles",
        canonical["key"].alias("component_id"),
        "digest",
        (canonical == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Keep the canonical document of each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with the same key and text are deduplicated to a single row.
    """
    join_key = make_temp_column_name()
    canonical_ids = (
        groups.where("is_first")
        .select(struct(quoted_col(key).alias("key"), "digest").alias(join_key))
        .distinct()
    )
    doc_key = struct(
        quoted_col(key).alias("key"), text_digest(sanitize_text(text)).alias("digest")
    )
    return (
        docs.withColumn(join_key, doc_key)
        .dropDuplicates([join_key])
        .join(canonical_ids, join_key)
        .drop(join_key)
    )


def _find_component_roots(
    candidates: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Return each candidate's ``digest`` and the ``root`` that identifies its connected component."""
    # A text with fewer rare shingles of its own directly matches more of its near duplicates.
    typicality = array_max(
        transform(
            "postings",
            lambda posting: (posting.matches + posting.unseen) / posting["size"],
        )
    )
    node_columns = {
        "node": monotonically_increasing_id(),
        "typicality": typicality,
        "weight": octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES,
    }
    nodes = spill(candidates.withColumns(node_columns), "candidates")

    postings = nodes.select("node", "typicality", "weight", inline("postings"))
    cross_label_df = _find_cross_label_postings(
        postings.withColumn("label", col("node")), similarity
    )
    initial_labels = _search(
        _assign_primary_blocks(cross_label_df, block_bytes), nodes, similarity
    )
    initial_labels = spill(initial_labels.select("node", "merged"), "first-labels")

    def with_labels(df: DataFrame) -> DataFrame:
        return (
            df.join(initial_labels, "node", "left")
            .withColumn("label", coalesce("merged", "node"))
            .drop("merged")
        )

    block_pairs = _build_block_pairs(
        _find_cross_label_postings(
            with_labels(cross_label_df.drop("leader")), similarity
        ),
        block_bytes,
    )
    edges = _search(block_pairs, nodes, similarity).select("label", "merged")
    with_roots = lookup_join(
        with_labels(nodes),
        connected_components(edges).toDF("label", "root"),
        ["label"],
        "left",
    )
    return with_roots.select("digest", coalesce("root", "label").alias("root"))


def _find_cross_label_postings(
    postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the postings of shingles that occur under multiple labels, each with the shingle's ``leader``.

    The leader is the shingle's node with the highest typicality and serves as the bucket key (``home``), so matching
    nodes always share a bucket. The smaller node of a match has enough ``reach`` to match a set of its own size. A
    posting is therefore pruned if it cannot match even given the minimum size and maximum reach among the shingle's
    postings that meet this condition.

    A shingle shared by two sets is either matched in both prefixes or unseen in the set whose prefix ends first. A
    posting is therefore also pruned if its matches fall short of the required overlap after adding either its own
    unseen shingles or those of any partner.
    """
    could_be_smaller = similarity.suffices(col("reach"), 2 * col("size"))
    posting_stats = postings.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("mixed"),
        F.min(when(could_be_smaller, col("size"))).alias("smallest"),
        F.max(when(could_be_smaller, col("reach"))).alias("longest"),
        F.max(similarity.surplus(col("unseen"), col("size"))).alias("best_unseen"),
        F.max(struct("typicality", "node")).alias("leader"),
    )
    cross_label_df = lookup_join(
        postings, posting_stats.where("mixed AND smallest IS NOT NULL"), ["shingle"]
    )
    candidates = cross_label_df.where(
        similarity.suffices(least("reach", "longest"), col("size") + col("smallest"))
    )
    passes_own_bound = similarity.suffices(
        col("matches") + col("unseen"), col("size") + col("smallest")
    )
    passes_partner_bound = (
        similarity.surplus(col("matches"), col("size")) + col("best_unseen") >= 0
    )
    filtered_df = candidates.where(passes_own_bound | passes_partner_bound)
    return spill(
        filtered_df.drop("mixed", "smallest", "longest", "best_unseen"), "contested"
    )


def _assign_primary_blocks(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node to one block of its top bucket by typicality, replicating a bucket's top node to all its blocks."""
    members = postings.groupBy("node", "label", "typicality", "weight").agg(
        F.max("leader")["node"].alias("home")
    )
    hub = F.max(struct("typicality", "node"))["node"].alias("hub")
    with_block_counts = with_group_totals(
        members,
        ["home"],
        hub,
        _block_count(F.sum("weight"), block_bytes).alias("blocks"),
    )
    block_ids = when(col("node") == col("hub"), _index_range("blocks")).otherwise(
        array(_hash_to_block("blocks"))
    )
    return with_block_counts.withColumn("left", explode(block_ids)).withColumn(
        "right", col("left")
    )


def _build_block_pairs(postings: DataFrame, block_bytes: int) -> DataFrame:
    """Build block pairs that cover every pair of nodes with different labels in each ``home`` bucket.

    The label with the largest total weight is the core. Non-core nodes are hashed into the first blocks, each of which
    is paired with every block.
    """
    members = postings.select(
        "node", "label", "weight", col("leader.node").alias("home")
    ).distinct()
    label_weights = members.groupBy("home", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets = label_weights.groupBy("home").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        _block_count(F.max("weight"), block_bytes).alias("core_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), block_bytes).alias(
            "other_blocks"
        ),
    )
    is_core = col("label") == col("core")
    other_blocks = col("other_blocks")
    block_id = when(is_core, other_blocks + _hash_to_block("core_blocks")).otherwise(
        _hash_to_block("other_blocks")
    )
    assignments = lookup_join(
        members, buckets.where(other_blocks > 0), ["home"]
    ).withColumns(
        {
            "own": block_id,
            "partners": when(is_core, other_blocks).otherwise(
                other_blocks + col("core_blocks")
            ),
        }
    )
    pairs = assignments.withColumn("partner", explode(_index_range("partners")))
    return pairs.withColumns(
        {"left": least("own", "partner"), "right": greatest("own", "partner")}
    )


def _search(
    assignments: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Merge similar nodes per (``home``, ``left``, ``right``) and return relabelled nodes with their ``merged`` label."""

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = pa.Table.from_batches(batches)
        labels = block["label"].to_numpy()
        if (labels != labels[0]).any():
            shingle_sets = similarity.sets(block["text"].combine_chunks())
            merged = merge_similar_sets(
                shingle_sets, labels, similarity.required_overlap
            )
            changed = merged != labels
            yield {
                "node": block["node"].to_numpy()[changed],
                "label": labels[changed],
                "merged": merged[changed],
            }

    group_keys = ["home", "left", "right"]
    texts_df = assignments.select(*group_keys, "node", "label").join(
        nodes.select("node", "typicality", "text"), "node"
    )
    schema = texts_df.select("node", "label", col("label").alias("merged")).schema
    return map_groups(
        texts_df, group_keys, [desc("typicality"), desc("node")], search_block, schema
    )


def _block_count(weight: Column, block_bytes: int) -> Column:
    return ceil(weight / block_bytes)


def _hash_to_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _index_range(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)
