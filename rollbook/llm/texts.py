"""Vectorized processing of text columns, in small chunks to keep worker memory bounded."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from rollbook.operators.columns import quoted
from rollbook.sources.tasks import arrow_schema

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_CHUNK_BYTES = 2 << 20
_CHUNK_ROWS = 1024

Columns = Mapping[str, Sequence]


class TokenizedTexts(NamedTuple):
    """The flattened tokens of multiple texts. The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def quoted_col(name: str) -> Column:
    """Reference a top-level column, escaping any special characters in its name."""
    return col(quoted(name))


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(text_col).cast("string"), lit("")))


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def annotate_texts(
    docs: DataFrame, text_col: str, func: Callable[[pa.Array], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of texts to add or replace the columns declared in ``schema_ddl``.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    schema = arrow_schema(schema_ddl)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                yield pa.record_batch(
                    dict(func(batch[chunk_slice])), schema=schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    annotate_udf = arrow_udf(annotate_batches, schema_ddl).asNondeterministic()
    result_col = make_temp_column_name()
    new_columns = {name: col(result_col)[name] for name in schema.names}
    return (
        docs.withColumn(result_col, annotate_udf(sanitize_text(text_col)))
        .withColumns(new_columns)
        .drop(result_col)
    )


def compute_partial_aggregates(
    docs: DataFrame,
    text_col: str,
    func: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Compute partial aggregates by passing each partition's text chunks to ``func``."""
    schema = arrow_schema(schema_ddl)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partial in func(
            batch[0][chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch[0])
        ):
            yield from pa.table(dict(partial), schema=schema).to_batches()

    return docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        aggregate_partition, schema_ddl
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices capped by bytes and rows. An oversized text gets its own slice and is never split."""
    offsets = _get_offsets(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + _CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    offsets = _get_offsets(texts)
    content = (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
        if offsets[-1] > offsets[0]
        else b""
    )
    return content, offsets - offsets[0]


def binary_array(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the slices between consecutive ``offsets``, without copying ``content``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts on ``separators``, which must include the space character."""
    content, offsets = to_utf8_buffer(texts)
    normalized = content.lower().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return TokenizedTexts(
        binary_array(
            normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
        ),
        np.searchsorted(starts, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]


def _get_offsets(texts: pa.Array) -> np.ndarray:
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    return np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
