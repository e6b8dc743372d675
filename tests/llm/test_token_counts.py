import itertools
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.errors import RollbookError
from rollbook.llm import queries
from rollbook.llm.pre_tokens import PreTokenizer
from rollbook.llm.token_counts import count_tokens
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows

SPECIAL_TOKEN = "<|endoftext|>"
EDGE_CASE_FRAGMENTS = [
    *" '\n\t\x0b\x1c\x85\xa0\u3000sStrevmld1\xb2!<\xe9\u0301\U0001f600",
    "  ",
    "'ll",
    SPECIAL_TOKEN,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_pre_tokens_matches_encoding_full_text(encode, texts):
    pre_tokens = PreTokenizer([SPECIAL_TOKEN]).split(pa.array(texts))
    for text, (start, end) in zip(texts, itertools.pairwise(pre_tokens.bounds)):
        assert [
            token
            for pre_token in pre_tokens.values[start:end].to_pylist()
            for token in encode(pre_token)
        ] == encode(text)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["all shuffled", "common ones broadcast"]
)
def test_token_counts_match_reference_tokenizer(
    spark, tokenizer_file, encode, broadcast_bytes
):
    texts = [
        generate_text(1, 50),
        f"It's  done.{SPECIAL_TOKEN} {SPECIAL_TOKEN}",
        generate_text(2, 60_000, "fr"),
        "z" * 5000,
        generate_text(3, 9, "de"),
    ]
    rows = with_edge_case_rows(texts)
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer_file,
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        counts_df,
        [(id_, len((text or "").encode()), len(encode(text))) for id_, text in rows],
    )


def test_empty_input_produces_no_counts(spark, tokenizer_file):
    assert count_tokens(create_documents_df(spark, []), tokenizer_file).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(RollbookError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            str(Path(tokenizer_file).with_name("word_bpe_49k.json")),
        )


def test_token_counts_on_exported_documents(spark, exported, read_rows, encode):
    expected_counts = [
        (id_, len(text.encode()), len(encode(text)))
        for id_, text in read_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.token_counts(spark, exported),
        [(*row, row[2] > 512) for row in expected_counts],
    )
