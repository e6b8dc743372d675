"""Small corpora for tests. All languages, texts and credentials here are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for four synthetic languages. The two languages in each family share most of their syllables.
SYLLABLES = {
    "en": "an er in st nd en th ing wh".split(),
    "de": "an er in st nd en sch ung \xfc".split(),
    "fr": "la que de ra te mi eau oi \xe8".split(),
    "es": "la que de ra te mi ci\xf3n os \xf1".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "42 ... !!",
    "\x00",
    "\u0130\u212a \xc9T\xc9\xa0\u2028\U0001f600 \u4e2d\u6587",
]

# Names that collide with the operators' own columns or need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred n_words n_hit items contaminated secrets licenses copy copies size key row label node digest "
    "component_id words start hash payload vector target a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    columns = ["doc_id", "text", "lang", "source"]
    return create_df(
        spark,
        [{**dict(zip(columns, row)), "n_chars": len(row[1] or "")} for row in rows],
        DOCUMENT_SCHEMA,
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return ``(id, text)`` rows for the texts, plus edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (0, texts[-1]), (None, texts[0])]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
