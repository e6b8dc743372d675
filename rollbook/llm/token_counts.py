"""Exact token counts without tokenizing the full corpus.

BPE encodes each pre-token independently, and pre-tokens repeat throughout a corpus. Each distinct pre-token is
therefore tokenized once, and a document's count is the sum of its pre-token frequencies times their token counts.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from rollbook.llm.pre_tokens import PreTokenizer, get_special_tokens
from rollbook.llm.sampling import select_most_frequent
from rollbook.llm.texts import (
    Columns,
    TokenizedTexts,
    annotate_texts,
    quoted_col,
    list_array,
    offsets_to_parent_indices,
    compute_partial_aggregates,
)
from rollbook.workspace import spill

# Pre-tokens that are rarer or longer than these limits cost more to broadcast than to shuffle.
_MIN_COMMON_COUNT = 8
_MAX_COMMON_PRE_TOKEN_BYTES = 1024
_ENTRY_OVERHEAD_BYTES = 8
_PARTIAL_COUNT_ROWS = 500_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    key: str = "doc_id",
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``key``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level BPE ``tokenizer.json``.

    No BOS or EOS tokens are added, a special token in the text counts as one token, and nothing is truncated.
    The most frequent pre-tokens, up to ``broadcast_bytes``, are broadcast and joined map-side. Only the rest are
    shuffled, so the join has no hot keys. The tokenizer file is only needed on the driver.

    Null or empty texts have a count of 0. Each row is counted separately, even if its key is null or duplicated.
    Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    special_tokens = get_special_tokens(tokenizer_json)
    vocabulary = spill(
        _with_token_counts(
            _count_pre_tokens(docs, text, special_tokens), tokenizer_json
        ),
        "pre-tokens",
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_common_pre_tokens(vocabulary, broadcast_bytes)
    )

    def count_common_tokens(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts),
            **_join_common_pre_tokens(
                PreTokenizer(special_tokens).split(texts), common_broadcast.value
            ),
        }

    keyed_docs = docs.select(
        quoted_col(key).alias("key"), quoted_col(text).alias("text")
    )
    schema_ddl = "n_bytes long, common_tokens long, rare array<struct<pre_token string, times long>>"
    doc_counts = annotate_texts(
        keyed_docs, "text", count_common_tokens, schema_ddl
    ).drop("text")
    doc_counts = spill(
        doc_counts.withColumn("row", monotonically_increasing_id()), "token-counts"
    )

    rare_pre_tokens = doc_counts.select("row", inline("rare")).join(
        vocabulary, "pre_token"
    )
    rare_totals = rare_pre_tokens.groupBy("row").agg(
        F.sum(col("times") * col("pieces")).alias("rare_tokens")
    )
    total = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return doc_counts.join(rare_totals, "row", "left").select(
        col("key").alias(key), "n_bytes", total.alias("n_tokens")
    )


def _count_pre_tokens(
    docs: DataFrame, text_col: str, special_tokens: list[str]
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``pre_token`` in the corpus."""

    def count_partition(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
        pre_tokenizer = PreTokenizer(special_tokens)
        buffered_counts = []
        for texts in chunks:
            buffered_counts.append(
                pa.RecordBatch.from_struct_array(
                    pc.value_counts(pre_tokenizer.split(texts).values)
                )
            )
            if sum(map(len, buffered_counts)) >= _PARTIAL_COUNT_ROWS:
                yield _merge_partial_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield _merge_partial_counts(buffered_counts)

    partial_counts = compute_partial_aggregates(
        docs, text_col, count_partition, "pre_token string, occurrences long"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _merge_partial_counts(batches: list[pa.RecordBatch]) -> Columns:
    sums = (
        pa.Table.from_batches(batches)
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
    )
    return {"pre_token": sums["values"], "occurrences": sums["counts_sum"]}


def _with_token_counts(pre_tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    @arrow_udf("int")
    def count_bpe_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            lengths = [
                len(tokenizer.encode(pre_token, add_special_tokens=False))
                for pre_token in batch.to_pylist()
            ]
            yield pa.array(lengths, pa.int32())

    return pre_tokens.withColumn("pieces", count_bpe_tokens("pre_token"))


def _collect_common_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    size = octet_length("pre_token")
    candidates = vocabulary.where(
        (col("occurrences") >= _MIN_COMMON_COUNT)
        & (size <= _MAX_COMMON_PRE_TOKEN_BYTES)
    )
    most_frequent = select_most_frequent(
        candidates, "occurrences", size + _ENTRY_OVERHEAD_BYTES, max_bytes
    )
    return most_frequent.select("pre_token", "pieces").toArrow().combine_chunks()


def _join_common_pre_tokens(
    pre_tokens: TokenizedTexts, common_lookup: pa.Table
) -> Columns:
    """Return each text's token count from common pre-tokens, and the frequencies of its remaining pre-tokens."""
    n_texts = len(pre_tokens.bounds) - 1
    encoded = pre_tokens.values.dictionary_encode()
    packed_keys, occurrences = np.unique(
        offsets_to_parent_indices(pre_tokens.bounds) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    text_indices = packed_keys >> 32
    codes = packed_keys & 0xFFFFFFFF
    token_counts_by_code = common_lookup["pieces"].take(
        pc.index_in(encoded.dictionary, common_lookup["pre_token"].cast(pa.string()))
    )
    token_counts = token_counts_by_code.fill_null(-1).to_numpy()[codes]
    is_rare = token_counts < 0
    frequencies = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[is_rare]), occurrences[is_rare]],
        ["pre_token", "times"],
    )
    return {
        "common_tokens": np.bincount(
            text_indices, occurrences * np.maximum(token_counts, 0), n_texts
        ).astype(np.int64),
        "rare": list_array(
            frequencies, np.bincount(text_indices[is_rare], minlength=n_texts)
        ),
    }
