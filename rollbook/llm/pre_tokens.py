r"""Pre-tokenization for byte-level BPE tokenizers. BPE merges never cross pre-token boundaries.

These tokenizers extract special tokens first and split the remaining text with this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on the classes of the adjacent characters, so a few vectorised operations find the
boundaries for a whole batch of texts.
"""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.errors import RollbookError
from rollbook.llm.texts import TokenizedTexts, binary_array, to_utf8_buffer

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def get_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the special tokens in a tokenizer's JSON. Raise ``RollbookError`` if its splitting is unsupported."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise RollbookError(
            "Only byte-level tokenizers that leave the text as it is can be counted by pre-token."
        )
    return [token["content"] for token in added_tokens]


class PreTokenizer:
    """Splits texts exactly as the tokenizer library does. Create one per task, as it caches character classes."""

    def __init__(self, special_tokens: list[str]):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._library = ByteLevel(add_prefix_space=False)
        self._known_kinds: dict[str, int] = {}
        self._ascii_kinds = bytes(self._kind(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        content, text_offsets = to_utf8_buffer(texts)
        special_spans = [
            match.span() for match in self._find_specials(content, text_offsets)
        ]
        is_hard_boundary = np.zeros(len(content) + 1, bool)
        is_hard_boundary[text_offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True

        char_classes = self._kinds(content)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        byte_values = np.frombuffer(content, np.uint8)
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces + 1] = byte_values[last_spaces] != ord(" ")
        while (is_continuation := byte_values[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_boundary[last_spaces] = True

        for start, end in map(re.Match.span, _CONTRACTION.finditer(content)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        token_offsets = np.flatnonzero(is_boundary)
        return TokenizedTexts(
            binary_array(content, token_offsets).view(pa.string()),
            np.searchsorted(token_offsets, text_offsets),
        )

    def _find_specials(
        self, content: bytes, text_offsets: np.ndarray
    ) -> list[re.Match]:
        if self._special is None:
            return []
        return [
            match
            for span in zip(text_offsets, text_offsets[1:])
            for match in self._special.finditer(content, *span)
        ]

    def _kinds(self, content: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            content.translate(self._ascii_kinds), np.uint8
        ).copy()
        byte_values = np.frombuffer(content, np.uint8)
        non_ascii_indices = np.flatnonzero(byte_values >= 0x80)
        code_points = np.frombuffer(
            byte_values[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        code_point_classes = np.array(
            [self._kind(chr(code)) for code in unique_code_points], np.uint8
        )[inverse]
        char_classes[non_ascii_indices] = np.repeat(
            code_point_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character by how the library splits it, since its Unicode tables may differ from Python's."""
        if character not in self._known_kinds:
            examples = {_LETTER: "a", _NUMBER: "0", _OTHER: "!"}
            split = self._library.pre_tokenize_str
            matching_classes = (
                char_class
                for char_class, example in examples.items()
                if len(split(example + character)) == 1
            )
            self._known_kinds[character] = next(matching_classes, _SPACE)
        return self._known_kinds[character]
