"""Two-stage language identification: predict the language family, then the language within it.

Related languages differ in only a few n-grams, which get little weight in a model trained on all languages. Each
family therefore has its own one-vs-one support vector machines (SVMs), trained only on that family's languages.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    xxhash64,
)

from rollbook.errors import RollbookError
from rollbook.llm.svm import OneVsOneClassifier, fit_one_vs_one
from rollbook.llm.texts import (
    NOT_ALPHANUMERIC,
    Columns,
    annotate_texts,
    lengths_to_offsets,
    quoted_col,
    offsets_to_parent_indices,
    to_utf8_buffer,
    sanitize_text,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"

# ISO 639-1 codes by family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 4
_STEP_BYTES = 1 << 18
_NOT_LETTERS = NOT_ALPHANUMERIC + b"0123456789"


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier plus one language classifier per family."""

    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]

    @property
    def languages(self) -> list[str]:
        return sorted(
            language
            for classifier in self.within_family.values()
            for language in classifier.classes
        )

    def predict(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within_family:
            features = _compute_ngram_profiles(texts)
            has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )
            families, family_scores = self.between_families.decide(features)
            for family, classifier in self.within_family.items():
                mask = has_letter & (families == family)
                languages[mask], language_scores = classifier.decide(features[mask])
                scores[mask] = family_scores[mask] * language_scores
        return {"lang_pred": languages, "score": scores.round(9)}


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_rows: int = 4000,
) -> LanguageModel:
    """Train a model on at most ``sample_rows`` full texts, balanced across the languages in ``label``.

    Sampling is based on a hash of the text, so duplicates count once and row order does not matter.
    Rows with a null label or no letters are ignored. A language missing from ``families`` is treated as its own
    family. Raises ``RollbookError`` if there are more languages than ``sample_rows``.
    """
    examples = docs.select(
        sanitize_text(text).alias("text"),
        quoted_col(label).cast("string").alias("label"),
    )
    sampled_df = _sample_balanced(
        examples.where(isnotnull("label") & col("text").rlike(LETTER)), sample_rows
    )
    profiles_df = annotate_texts(
        sampled_df, "text", _compute_packed_profiles, "profile binary"
    ).drop("text")
    sample = profiles_df.orderBy("turn", "label").limit(sample_rows).collect()

    family_lookup = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    label_to_family = {
        row.label: family_lookup.get(row.label, f"{row.label} alone") for row in sample
    }
    # Sort so that each family and language is a contiguous slice of one matrix, which avoids copies during fitting.
    sample.sort(key=lambda row: (label_to_family[row.label], row.label))
    labels = [row.label for row in sample]
    features = np.empty((len(sample), 1 << _FEATURE_BITS), np.float32)
    for row in features[::-1]:
        row[:] = np.frombuffer(sample.pop().profile, np.float16)

    by_language = _slice_by_name(features, labels)
    by_family = _slice_by_name(features, [label_to_family[name] for name in labels])
    within_family = {
        family: fit_one_vs_one(
            {
                name: rows
                for name, rows in by_language.items()
                if label_to_family[name] == family
            }
        )
        for family in by_family
    }
    return LanguageModel(fit_one_vs_one(by_family), within_family)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, classifying each full text independently without a shuffle.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties are broken alphabetically by family, then language. Duplicate rows are preserved, and existing
    columns with the output names are overwritten.
    """
    return annotate_texts(docs, text, model.predict, "lang_pred string, score double")


def _sample_balanced(examples: DataFrame, sample_rows: int) -> DataFrame:
    """Sample a similar number of distinct texts per label (at least one), with a per-label rank ``turn`` in [0, 1)."""
    hashed_df = examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    label_stats = hashed_df.groupBy("label").agg(
        approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")
    )
    label_rows = label_stats.limit(sample_rows + 1).collect()
    if len(label_rows) > sample_rows:
        raise RollbookError(
            f"There are more languages than the {sample_rows} rows of the sample."
        )
    quota = sample_rows / max(1, len(label_rows))
    lookup_df = examples.sparkSession.createDataFrame(
        pa.table(
            {name: [row[name] for row in label_rows] for name in label_stats.columns}
        ),
        label_stats.schema,
    )
    sample_rank = (col("draw") - col("least")) * col("texts") / quota
    ranked_df = hashed_df.join(broadcast(lookup_df), "label").select(
        "text", "label", sample_rank.alias("turn")
    )
    return ranked_df.where("turn < 1").distinct()


def _slice_by_name(rows: np.ndarray, names: list[str]) -> dict[str, np.ndarray]:
    """Split ``rows`` into one slice per name. Equal names must be contiguous."""
    counts = Counter(names)
    return dict(
        zip(counts, np.split(rows, lengths_to_offsets(list(counts.values()))[1:]))
    )


def _compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed byte n-grams."""
    content, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    letters = np.frombuffer(
        content.translate(bytes.maketrans(_NOT_LETTERS, bytes(len(_NOT_LETTERS)))),
        np.uint8,
    )
    # Zero-pad each text to mark its first and last word and to prevent n-grams from spanning two texts.
    pad_width = _MAX_NGRAM_LENGTH - 1
    padded = np.insert(letters, np.repeat(offsets, pad_width), 0)
    offsets = offsets + pad_width * np.arange(len(offsets))

    counts = np.zeros(len(texts) << _FEATURE_BITS)
    for start in range(0, offsets[-1], _STEP_BYTES):
        row_starts = (
            offsets_to_parent_indices(np.clip(offsets, start, start + _STEP_BYTES))
            << _FEATURE_BITS
        )
        ngrams = np.zeros(len(row_starts), np.uint32)
        for length in range(_MAX_NGRAM_LENGTH):
            ngrams = (
                ngrams << 8 | padded[start + length : start + length + len(row_starts)]
            )
            buckets = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
            np.add.at(counts, row_starts + buckets, 1.0)
    counts = counts.reshape(len(texts), -1)
    counts[:, 0] = (
        0  # Runs of padding and non-letters hash to bucket 0 and carry no language signal.
    )
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _compute_packed_profiles(texts: pa.Array) -> Columns:
    return {
        "profile": [
            row.tobytes() for row in _compute_ngram_profiles(texts).astype(np.float16)
        ]
    }
