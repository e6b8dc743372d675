"""Credential detection and masking. A single pass over the bytes scans for any number of rules."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rollbook.llm.automaton import SEPARATOR, compile_patterns
from rollbook.llm.texts import (
    Columns,
    annotate_texts,
    quoted_col,
    make_temp_column_name,
    to_utf8_buffer,
)


class SecretRule(NamedTuple):
    """A rule that matches ``context`` followed by ``secret``. Secrets shorter than ``least_bytes`` are ignored."""

    kind: str
    secret: str
    context: str = ""
    least_bytes: int = 1


class SecretSpan(NamedTuple):
    """The code point offsets of a match, with an exclusive ``end``. The context precedes ``secret_start``."""

    kind: str
    start: int
    secret_start: int
    end: int


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
GENERIC_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        """(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", least_bytes=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]+", least_bytes=40),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", least_bytes=20),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", least_bytes=28),
    SecretRule("google", "AIza[A-Za-z0-9_-]+", least_bytes=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least_bytes=40
    ),
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/][A-Za-z0-9+/=\r\n]*",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\r\n]+",
        40,
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Finds match end offsets with a combined automaton, then runs per-rule automata only there to resolve spans."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._rules = list(rules)
        self._combined = compile_patterns(patterns, "search")
        self._backward = [
            compile_patterns([pattern], "backward") for pattern in patterns
        ]
        self._forward = [
            compile_patterns([pattern], "anchored") for pattern in patterns
        ]
        self._context = [
            compile_patterns([rule.context] if rule.context else [], "anchored")
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> list[list[SecretSpan]]:
        content, text_offsets = to_utf8_buffer(texts)
        content = np.insert(
            np.frombuffer(content, np.uint8), text_offsets[1:], SEPARATOR
        ).tobytes()
        text_offsets = text_offsets + np.arange(len(text_offsets))
        matches = np.array(sorted(self._matches(content)), np.int64).reshape(-1, 4)
        spans_by_text: list[list[SecretSpan]] = [[] for _ in range(len(texts))]
        match_offsets = np.searchsorted(matches[:, 0], text_offsets)
        for text_index in np.flatnonzero(np.diff(match_offsets)):
            text_matches = matches[
                match_offsets[text_index] : match_offsets[text_index + 1]
            ]
            span_offsets = _to_code_point_offsets(
                content[text_offsets[text_index] : text_offsets[text_index + 1]],
                text_matches[:, [0, 2, 3]] - text_offsets[text_index],
            )
            spans_by_text[text_index] = [
                SecretSpan(self._rules[rule_index].kind, *offsets)
                for rule_index, offsets in zip(
                    text_matches[:, 1], span_offsets.tolist()
                )
            ]
        return spans_by_text

    def _matches(self, content: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, secret_start, end)`` for each match, using byte offsets."""
        states = self._combined.trace(content)
        accept_offsets = np.flatnonzero((self._combined.accepts != 0)[states])
        rule_bitmasks = self._combined.accepts[states[accept_offsets]]
        for rule_index, rule in enumerate(self._rules):
            ends = accept_offsets[rule_bitmasks >> rule_index & 1 == 1] + 1
            end = 0
            for start in self._backward[rule_index].match_starts(
                content, ends.tolist()
            ):
                if start >= end:
                    end = self._forward[rule_index].longest_match(content, start)
                    secret_start = self._context[rule_index].longest_match(
                        content, start
                    )
                    if end - secret_start >= rule.least_bytes:
                        yield start, rule_index, secret_start, end


def find_secrets(
    docs: DataFrame, text_col: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add a ``secrets`` column with one ``SecretSpan`` per match, sorted by start offset and then by rule order.

    Each rule produces non-overlapping, leftmost-longest matches. Matches from different rules may overlap.
    Null and empty texts have no matches. Duplicate rows are preserved, an existing ``secrets`` column is overwritten,
    and no shuffle is needed.
    """
    scanner = SecretScanner(rules)
    output_schema = (
        "secrets array<struct<kind string, start long, secret_start long, end long>>"
    )
    return annotate_texts(
        docs, text_col, lambda texts: {"secrets": scanner.spans(texts)}, output_schema
    )


def mask_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``mask``, keeping its context. Overlapping secrets are replaced with a single mask.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner = SecretScanner(rules)
    masked_col = make_temp_column_name()

    def mask_batch(texts: pa.Array) -> Columns:
        texts_with_spans = zip(texts, scanner.spans(texts))
        return {
            masked_col: [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    scanned_df = annotate_texts(docs, text_col, mask_batch, f"{masked_col} string")
    return scanned_df.withColumn(
        text_col, coalesce(masked_col, quoted_col(text_col))
    ).drop(masked_col)


def _to_code_point_offsets(content: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(
        np.frombuffer(content, np.uint8) & 0xC0 == 0x80
    )
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def _mask_spans(text: str, spans: list[SecretSpan], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
