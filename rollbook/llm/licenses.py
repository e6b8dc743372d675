"""Detect license names and notices using a positional index of their rarest words.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word. The second looks
up only the high-IDF words in each text. Each posting votes for its template's start position, and the template's key
phrases are verified at positions with enough votes.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.license_templates import TEMPLATES, LicenseTemplate
from rollbook.llm.texts import (
    NOT_ALPHANUMERIC,
    Columns,
    annotate_texts,
    distinct,
    offsets_to_parent_indices,
    split_words,
    compute_partial_aggregates,
)

_OUTPUT_SCHEMA = "n_words long, licenses array<struct<first_word long, template string, label string, score double>>"
_MIN_MATCHING_POSTINGS = 2
_UNKNOWN_WORD_ID = -1
_DOC_COUNT_KEY = -1


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template with its words encoded as vocabulary IDs."""

    template: LicenseTemplate
    words: list[int]
    key_phrases: list[list[int]]

    def verify(
        self, word_ids: np.ndarray, start: int, idf: np.ndarray
    ) -> tuple[int, float] | None:
        """Return the first key phrase's position and the score, or None if the passage at ``start`` lacks a key phrase."""
        slack = (len(self.words) - max(map(len, self.key_phrases))) // 3
        passage_start = max(0, start - slack)
        passage = word_ids[passage_start : start + len(self.words) + slack].tolist()
        positions = [_find_phrase(phrase, passage) for phrase in self.key_phrases]
        if None in positions:
            return None
        # Match words by template bigram rather than by position, so insertions don't misalign the remaining words.
        bigrams = set(zip(passage, passage[1:]))
        matched = np.array(
            [
                len(self.words) == 1,
                *(bigram in bigrams for bigram in zip(self.words, self.words[1:])),
                False,
            ]
        )
        weights = idf[self.words]
        return passage_start + positions[0], float(
            weights[matched[:-1] | matched[1:]].sum() / weights.sum()
        )


class _RareWordIndex:
    """A positional inverted index over the rarest half of each template's words (at least two)."""

    def __init__(
        self,
        vocabulary: pa.Array,
        templates: list[_EncodedTemplate],
        idf: np.ndarray,
        min_score: float,
    ):
        self._vocabulary = vocabulary
        self._templates = templates
        self._idf = idf
        self._least_score = min_score
        self._postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            rarest_first = np.argsort(-idf[template.words], kind="stable").tolist()
            for position in rarest_first[
                : max(_MIN_MATCHING_POSTINGS, math.ceil(len(template.words) / 2))
            ]:
                self._postings[template.words[position]].append((template_id, position))

    def scan(self, texts: pa.Array) -> Columns:
        word_ids, offsets = _encode_texts(texts, self._vocabulary)
        rare_positions = np.flatnonzero(np.isin(word_ids, list(self._postings)))
        per_text = zip(
            offsets,
            offsets[1:],
            np.split(rare_positions, np.searchsorted(rare_positions, offsets[1:-1])),
        )
        matches = [
            self._matches(word_ids[start:end], positions - start)
            for start, end, positions in per_text
        ]
        return {"n_words": np.diff(offsets), "licenses": matches}

    def _matches(self, word_ids: np.ndarray, rare_positions: np.ndarray) -> list[tuple]:
        votes = Counter(
            (template_id, text_pos - template_pos)
            for text_pos, word_id in zip(
                rare_positions.tolist(), word_ids[rare_positions].tolist()
            )
            for template_id, template_pos in self._postings[word_id]
        )
        # An edited notice yields several candidate start positions, so deduplicate by key phrase position.
        best_matches = {}
        for (template_id, start), vote_count in votes.items():
            encoded = self._templates[template_id]
            has_enough_votes = vote_count >= min(
                _MIN_MATCHING_POSTINGS, len(encoded.words)
            )
            if has_enough_votes and (
                match := encoded.verify(word_ids, start, self._idf)
            ):
                phrase_pos, score = match
                if (
                    score >= self._least_score
                    and score > best_matches.get((template_id, phrase_pos), [0])[-1]
                ):
                    best_matches[template_id, phrase_pos] = (
                        max(0, start),
                        encoded.template.name,
                        encoded.template.label,
                        score,
                    )
        return sorted(best_matches.values())


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array of matches: ``first_word`` (0-based), ``template``, ``label``, ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The score is the
    IDF-weighted fraction of the template found in the passage. Exact matches are always detected and score 1.
    Matches of different templates may overlap; they are sorted by position, then template name.

    Null or empty texts have no words and no matches. Duplicate rows are preserved, and existing columns with the
    output names are overwritten. Only the counts of template words are shuffled.
    """
    phrases = [
        phrase
        for template in templates
        for phrase in (template.wording, *template.key_phrases)
    ]
    phrase_words = split_words(pa.array(phrases, pa.string()), NOT_ALPHANUMERIC)
    if not phrases or not np.diff(phrase_words.bounds).all():
        raise ValueError(
            "There must be a template, and every wording and key phrase needs a word."
        )
    vocabulary = pc.unique(phrase_words.values)
    encoded_templates = [
        _encode_template(template, vocabulary) for template in templates
    ]
    index = _RareWordIndex(
        vocabulary,
        encoded_templates,
        _compute_corpus_idf(docs, text, vocabulary),
        min_score,
    )
    return annotate_texts(docs, text, index.scan, _OUTPUT_SCHEMA)


def _compute_corpus_idf(docs: DataFrame, text: str, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word across all documents."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for texts in chunks:
            word_ids, offsets = _encode_texts(texts, vocabulary)
            in_vocab = word_ids != _UNKNOWN_WORD_ID
            np.add.at(
                counts,
                distinct(
                    offsets_to_parent_indices(offsets)[in_vocab] * vocab_size
                    + word_ids[in_vocab]
                )
                % vocab_size,
                1,
            )
            counts[_DOC_COUNT_KEY] += len(texts)
        yield {"word": np.arange(vocab_size + 1), "texts": counts}

    partial_counts = compute_partial_aggregates(
        docs, text, count_doc_frequencies, "word int, texts long"
    )
    totals = np.zeros(vocab_size + 1)
    for word_id, doc_count in (
        partial_counts.groupBy("word").agg(F.sum("texts")).collect()
    ):
        totals[word_id] = doc_count
    return 1 + np.log((1 + totals[_DOC_COUNT_KEY]) / (1 + totals[:vocab_size]))


def _encode_template(
    template: LicenseTemplate, vocabulary: pa.Array
) -> _EncodedTemplate:
    word_ids, offsets = _encode_texts(
        pa.array([template.wording, *template.key_phrases]), vocabulary
    )
    words, *key_phrases = (
        phrase.tolist() for phrase in np.split(word_ids, offsets[1:-1])
    )
    return _EncodedTemplate(template, words, key_phrases or [words])


def _encode_texts(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    return (
        pc.index_in(words.values, vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy(),
        words.bounds,
    )


def _find_phrase(phrase: list[int], passage: list[int]) -> int | None:
    return next(
        (
            i
            for i in range(len(passage) - len(phrase) + 1)
            if passage[i : i + len(phrase)] == phrase
        ),
        None,
    )
