"""Word shingling and prefix filtering to find candidates for a Jaccard similarity join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    first,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.sampling import select_most_frequent
from rollbook.llm.texts import (
    WHITESPACE,
    Columns,
    annotate_texts,
    distinct,
    hash_words,
    list_array,
    split_words,
)
from rollbook.workspace import spill

# The prefix is extended by one shingle per this many shingles in the set.
_SHINGLES_PER_EXTRA = 64


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of ``words`` words. Two sets are similar if they score at least ``threshold``."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A short, non-empty text yields one shingle."""
        words = split_words(texts, WHITESPACE)
        # Pad each text with zeros so that a short text still fills one shingle.
        padding = self.words - 1
        hashes = np.insert(
            hash_words(words.values), np.repeat(words.bounds[1:], padding), 0
        )
        shingles = np.zeros(len(hashes) - padding, np.uint64)
        for offset in range(self.words):
            shingles ^= shingles >> 29
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles += hashes[offset : offset + len(shingles)]
        lengths = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(lengths - padding, lengths > 0)
        return [
            distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def required_overlap(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size that meets the threshold, given the sum of the two set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-combined_size * numerator // (numerator + denominator))

    def spare(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator

    def prefix_length(self, size: int) -> int:
        """Return the number of shingles to index: those that can be missing, plus a margin against chance matches."""
        return self.spare(size) + 1 + self.words + size // _SHINGLES_PER_EXTRA

    def sure_matches(self, size: Column) -> Column:
        """Return how many of the first shingles shared with any similar set are guaranteed to be in both prefixes.

        This is the prefix length of the smallest possible similar set, minus its allowance for missing shingles.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_size = ceil(size.cast("long") * numerator / denominator)
        return least(
            min_size, 1 + self.words + floor(min_size / _SHINGLES_PER_EXTRA)
        ).cast("int")

    def surplus(self, overlap: Column, combined_size: Column) -> Column:
        """Return the scaled margin of ``overlap`` over the required overlap. It is additive across disjoint subsets."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            - combined_size.cast("long") * numerator
        )

    def suffices(self, overlap: Column, combined_size: Column) -> Column:
        return self.surplus(overlap, combined_size) >= 0


def text_digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def compute_shingle_stats(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Replace the ``text`` column with its ``digest`` and ``n_shingles``.

    The first row of each chunk also carries ``repeats``: the shingles that occur in multiple texts of that chunk.
    Shingles that are frequent in the corpus appear there, so the long tail is never shuffled for counting.
    """

    def compute_chunk_stats(texts: pa.Array) -> Columns:
        shingle_sets = similarity.sets(texts)
        shingles, counts = np.unique(
            np.concatenate(shingle_sets).view(np.int64), return_counts=True
        )
        repeats = pa.StructArray.from_arrays(
            [shingles[counts > 1], counts[counts > 1]], ["shingle", "times"]
        )
        repeats_by_row = list_array(
            repeats, [len(repeats)] + [0] * (len(shingle_sets) - 1)
        )
        return {"n_shingles": list(map(len, shingle_sets)), "repeats": repeats_by_row}

    schema_ddl = "n_shingles long, repeats array<struct<shingle long, times long>>"
    return annotate_texts(
        docs.withColumn("digest", text_digest("text")),
        "text",
        compute_chunk_stats,
        schema_ddl,
    ).drop("text")


def find_frequent_shingles(
    shingle_stats: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` of the most frequent shingles, sorted by hash, and their frequency bands."""
    totals = (
        shingle_stats.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
    )
    table = (
        select_most_frequent(spill(totals, "repeated-shingles"), "times", lit(1), limit)
        .drop("times")
        .toArrow()
    )
    shingles = table["shingle"].to_numpy().view(np.uint64)
    bands = table["band"].to_numpy()
    order = np.argsort(shingles)
    # Append a sentinel with band 0 so that a binary search always returns a valid index.
    return np.append(shingles[order], np.uint64(2**64 - 1)), np.append(
        bands[order], 0
    ).astype(np.uint8)


def find_candidate_texts(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    frequent_shingles: tuple[np.ndarray, np.ndarray],
) -> DataFrame:
    """Return ``digest``, ``text`` and prefix ``postings`` for each distinct text that passes the prefix filter.

    All sets use one global order, rare shingles first; the order does not affect which pairs are similar. The first
    few shingles shared by two similar sets are then in both prefixes. Each posting contains:

    - ``shingle``: a shingle that could be the first one shared with a similar set.
    - ``size``: the size of the set.
    - ``unseen``: the suffix length, i.e. the number of shingles after the prefix.
    - ``matches``: the number of prefix shingles, from this one onward, that may occur in another prefix.
    - ``reach``: an upper bound on the overlap with a similar set if this is their first shared shingle.

    A shingle that occurs in no other prefix may still be in the suffix of a similar set. The bound therefore
    excludes such shingles only up to the last of the ``sure_matches``, which is still within both prefixes.
    """
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(frequent_shingles)

    def compute_prefixes(texts: pa.Array) -> Columns:
        frequent_hashes, frequent_bands = frequent_broadcast.value
        shingle_sets = similarity.sets(texts)
        rare_counts, prefixes = [], []
        for shingles in shingle_sets:
            indices = np.searchsorted(frequent_hashes, shingles)
            bands = frequent_bands[indices] * (frequent_hashes[indices] == shingles)
            prefix_length = similarity.prefix_length(len(shingles))
            rare_counts.append(len(bands) - np.count_nonzero(bands))
            prefixes.append(shingles[np.argsort(bands, kind="stable")[:prefix_length]])
        prefix_array = list_array(
            np.concatenate(prefixes).view(np.int64), list(map(len, prefixes))
        )
        return {
            "size": list(map(len, shingle_sets)),
            "n_rare": rare_counts,
            "prefix": prefix_array,
        }

    keyed_docs = docs.select(xxhash64("text").alias("owner"), "text")
    doc_prefixes = annotate_texts(
        keyed_docs, "text", compute_prefixes, "size int, n_rare int, prefix array<long>"
    )
    shared_postings = spill(
        _find_shared_postings(doc_prefixes, similarity), "shared-prefixes"
    )
    return (
        keyed_docs.join(shared_postings, "owner")
        .groupBy(text_digest("text").alias("digest"))
        .agg(
            first("text").alias("text"),
            flatten(collect_set("postings")).alias("postings"),
        )
    )


def _find_shared_postings(
    doc_prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the possibly shared postings whose overlap bound meets the threshold, for each ``owner`` that has any."""
    suffix_length = (col("size") - F.size("prefix")).alias("unseen")
    postings = doc_prefixes.select(
        "owner",
        "size",
        suffix_length,
        "n_rare",
        posexplode("prefix").alias("place", "shingle"),
    )
    # Frequent shingles are known to be shared and need not be co-located, so salt them by partition ID to avoid skew.
    salt = when(col("place") >= col("n_rare"), spark_partition_id() + 1).otherwise(0)
    shingle_window = Window.partitionBy("shingle", "spread")
    is_shared = F.min("owner").over(shingle_window) != F.max("owner").over(
        shingle_window
    )
    shared_postings = (
        postings.withColumn("spread", salt)
        .withColumn("shared", is_shared)
        .where("shared OR spread > 0")
    )

    def build_posting(entry: Column, n_remaining: Column) -> Column:
        # If too few matches remain, there is no last guaranteed match and the overlap bound is null.
        last_guaranteed_match = get("found", n_remaining + 1 - col("sure"))
        max_overlap = (
            col("sure") + col("size") - last_guaranteed_match.place - 1
        ).alias("reach")
        return struct(
            entry.shingle.alias("shingle"),
            "size",
            "unseen",
            (n_remaining + 1).alias("matches"),
            max_overlap,
        )

    def can_meet_threshold(posting: Column) -> Column:
        return similarity.suffices(posting.reach, posting.reach + col("size"))

    entries_desc = sort_array(collect_set(struct("place", "shingle")), asc=False)
    grouped = shared_postings.groupBy("owner", "size", "unseen").agg(
        entries_desc.alias("found")
    )
    grouped = grouped.withColumn("sure", similarity.sure_matches(col("size")))
    candidate_postings = F.filter(transform("found", build_posting), can_meet_threshold)
    return grouped.select("owner", candidate_postings.alias("postings")).where(
        F.size("postings") > 0
    )
