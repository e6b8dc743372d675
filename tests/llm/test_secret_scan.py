"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.automaton import compile_patterns
from rollbook.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows

GENERIC_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
FRAGMENTS = [
    *"token TOKEN= PassWd api_key apikey secret: to\u212aen AKIA ABCDEFGH 0123456789ab abc".split(),
    *"=:'\" \n\xe9\U0001f600",
    " " * 300,
]


def compute_expected_secret_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            GENERIC_SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES)


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=60).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_automaton_matches_backtracking_regex_engine(scanner, texts):
    for text, spans in zip(texts, scanner.spans(pa.array(texts))):
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == compute_expected_secret_spans(text)


def test_automaton_is_minimal_and_vectorized_trace_matches_sequential_scan():
    assert (
        len(compile_patterns(["(a|b)*abb"], "anchored").moves) == 4 + 1
    ), "the textbook's four states, and a dead one"
    automaton = compile_patterns(["<[^>]*>", "(?i:ab){2,3}c"], "search")
    content = (
        b"<"
        + b"x" * 1000
        + b">"
        + bytes(np.random.default_rng(0).choice(list(b"aAbc"), 2000).tolist())
    )
    state, expected = 0, []
    for byte in content:
        expected.append(state := automaton.moves[state, automaton.byte_classes[byte]])
    assert (
        automaton.trace(content).tolist() == expected
        and automaton.accepts[expected[1001]] == 1
    )


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "^a", "a+?", r"\d"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], "search")


def test_each_format_rule_detects_its_secret_type(scanner):
    body = "Zz9" * 14
    prefixes = [
        "ghp_",
        "xoxb-",
        "sk_live_",
        "AIza",
        "eyJx.eyJy.",
        "-----BEGIN EC PRIVATE KEY-----\n",
    ]
    spans_per_text = scanner.spans(
        pa.array([f"see {prefix}{body} and {prefix}Z" for prefix in prefixes])
    )
    assert [[span.kind for span in spans] for spans in spans_per_text] == [
        [rule.kind] for rule in FORMAT_RULES
    ]


def test_scans_edge_case_and_long_texts_without_truncation(spark):
    long_text = f"{generate_text(1, 500_000, 'fr')} secret: 'hunter2'"
    rows = with_edge_case_rows(
        ["token=token = abcdefg", long_text, "f" * 30_000, "a" * 23]
    )
    scanned_rows = find_secrets(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    spans = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.secrets])
        for row in scanned_rows
    ]
    assert_same_rows(
        spans, [(id_, compute_expected_secret_spans(text)) for id_, text in rows]
    )
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_masking_preserves_context_and_merges_overlapping_spans(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, f'\xe9 token = "{"ab12" * 8}" and AKIA{"X" * 16}.'),
            (2, "clean"),
            (3, None),
        ],
    )
    expected = [(1, '\xe9 token = "[SECRET]" and [SECRET].'), (2, "clean"), (3, None)]
    assert_same_rows(mask_secrets(docs_df).select("doc_id", "text"), expected)


def test_secret_spans_on_exported_documents(spark, exported, read_rows):
    expected = []
    for id_, text in read_rows("documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in compute_expected_secret_spans(text)
        )
        expected.append(
            (
                id_,
                *map(serialized_spans.count, GENERIC_SECRET_PATTERNS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, exported), expected)
