"""Detect and remove benchmark contamination in training documents, using only built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A benchmark n-gram
is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollbook.functions.text import ascii_lower
from rollbook.llm.texts import quoted_col, make_temp_column_name, sanitize_text
from rollbook.workspace import spill

_WORD_CHARACTERS = r"a-zA-Z0-9\x{80}-\x{10FFFF}"
_WORD = f"[{_WORD_CHARACTERS}]+"
_WORD_SEPARATOR = f"[^{_WORD_CHARACTERS}]*"
_ENTRY_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    key_col: str = "doc_id",
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``n_words``; ``n_hit``, the number of words covered by matching n-grams; ``hit_spans``, their contiguous
    ranges as zero-based ``start`` and exclusive ``end`` word offsets; ``items``, the matched item ids, sorted
    as strings; and ``contaminated``. Input columns with these names are overwritten.

    Benchmark n-grams are broadcast-joined on their hashes and each match is verified word for word, so only true
    matches are shuffled. A benchmark larger than ``broadcast_bytes`` is sharded, with one document scan per shard.

    A null text has no words, and an item without words matches nothing. Items with null ids produce matches but are
    omitted from ``items``; duplicate items are listed once. Documents with null or duplicate keys each get their own
    result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    benchmark_ngrams = _build_benchmark_ngrams(benchmark, window)
    entry_bytes = octet_length(concat_ws(" ", "phrase", "item")) + _ENTRY_OVERHEAD_BYTES
    total_bytes, lengths = benchmark_ngrams.agg(
        F.sum(entry_bytes), collect_set("length")
    ).first()
    n_shards = math.ceil((total_bytes or 1) / broadcast_bytes)

    # Identical texts have identical matches. Including the key avoids skew from heavily duplicated texts.
    join_key = struct(
        quoted_col(key_col).alias("key"),
        xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )
    doc_ngrams = _build_document_ngrams(
        docs.select(join_key.alias("doc"), _tokenize(text_col).alias("words")),
        sorted(lengths) or [window],
    )
    shards = (
        benchmark_ngrams.where(pmod("hash", lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    matches = reduce(
        DataFrame.union,
        (
            spill(_find_verified_matches(doc_ngrams, shard), "benchmark-hits")
            for shard in shards
        ),
    )

    join_col = make_temp_column_name()
    result_col = make_temp_column_name()
    matches_per_doc = spill(_merged(matches), "contamination").select(
        col("doc").alias(join_col), struct("*").alias(result_col)
    )
    result = col(result_col)
    output_columns = {
        "n_hit": coalesce(result["n_hit"], lit(0)).cast("long"),
        "hit_spans": coalesce(result["hit_spans"], array()),
        "items": coalesce(result["items"], array()),
        "contaminated": result.isNotNull(),
    }
    # Compute text-derived columns before the join, so the text is shuffled only if the caller selects it.
    docs_with_counts = docs.withColumns(
        {
            join_col: join_key,
            "n_words": regexp_count(sanitize_text(text_col), lit(_WORD)).cast("long"),
        }
    )
    return (
        docs_with_counts.join(matches_per_doc, join_col, "left")
        .withColumns(output_columns)
        .drop(join_col, result_col)
    )


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Filter the output of ``find_contamination`` to documents that share no n-gram with the benchmark."""
    return annotated_docs.where(~col("contaminated"))


def remove_contaminated_spans(
    annotated_docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Remove each word matched by ``find_contamination``, and its trailing separator, from the text.

    The remaining text keeps its case and spacing. Uncontaminated and null texts are unchanged.
    """

    def drop_matched_tokens(tokens: Column) -> Column:
        starts = array_prepend(col("hit_spans.end"), 0)
        ends = array_append(col("hit_spans.start"), size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    original = sanitize_text(text_col)
    # Binding the tokens to a lambda argument splits the text once instead of once per span.
    clean_tokens = transform(
        array(regexp_extract_all(original, lit(_WORD + _WORD_SEPARATOR), 0)),
        drop_matched_tokens,
    )[0]
    cleaned = concat(
        regexp_extract(original, f"^{_WORD_SEPARATOR}", 0), array_join(clean_tokens, "")
    )
    return annotated_docs.withColumn(
        text_col, when(col("contaminated"), cleaned).otherwise(quoted_col(text_col))
    )


def _tokenize(text_col: str) -> Column:
    text = sanitize_text(text_col)
    # For pure ASCII text, F.lower is equivalent to ascii_lower and many times faster.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        ascii_lower(text)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _current_ngram() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _explode_start_positions(df: DataFrame) -> DataFrame:
    """Explode to one row per valid ``start`` offset of an n-gram of size ``length`` in ``words``."""
    max_start = size("words") - col("length")
    return df.withColumn(
        "start",
        explode(
            when((col("length") > 0) & (max_start >= 0), sequence(lit(0), max_start))
        ),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _tokenize("text").alias("words")
    )
    return _explode_start_positions(
        items.withColumn("length", least(size("words"), lit(window)))
    ).select(
        "item",
        "length",
        xxhash64(_current_ngram()).alias("hash"),
        array_join(_current_ngram(), " ").alias("phrase"),
    )


def _build_document_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Generate a row per document n-gram of each given length. These rows exist only inside a single codegen loop."""
    return _explode_start_positions(
        docs.withColumn("length", explode(array(*map(lit, lengths))))
    )


def _find_verified_matches(
    doc_ngrams: DataFrame, benchmark_ngrams: DataFrame
) -> DataFrame:
    lookup = benchmark_ngrams.groupBy("hash", "phrase").agg(
        collect_set("item").alias("items")
    )
    # An equality check would become part of the join key, forcing Spark to build the string for every n-gram.
    doc_phrase = array_join(_current_ngram(), " ")
    is_exact_match = doc_phrase.startswith(col("phrase")) & col("phrase").startswith(
        doc_phrase
    )
    matches = doc_ngrams.join(
        broadcast(lookup), (xxhash64(_current_ngram()) == col("hash")) & is_exact_match
    )
    return matches.select("doc", "start", "length", "items")


def _merged(matches: DataFrame) -> DataFrame:
    """Aggregate matches to one row per document. Aggregation state is bounded by the document and benchmark sizes."""

    def collect_sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    positions = sequence("start", col("start") + col("length") - 1)
    aggregated = matches.groupBy("doc").agg(
        collect_sorted_union(positions).alias("hit"),
        collect_sorted_union(col("items")).alias("items"),
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = arrays_zip(
        array_except("hit", next_positions).alias("start"),
        array_except(next_positions, "hit").alias("end"),
    )
    return aggregated.select(
        "doc", size("hit").alias("n_hit"), spans.alias("hit_spans"), "items"
    )
