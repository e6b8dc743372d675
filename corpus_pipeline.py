"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of exported tables, and processes the
previous stage's full output. Extra columns pass through every stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from rollbook.llm.decontamination import drop_contaminated, find_contamination
from rollbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from rollbook.llm.language import LETTER, fit_language_model, identify_languages
from rollbook.llm.mixing import apply_mix, plan_mix
from rollbook.llm.queries import MIX_CONFIG, table
from rollbook.llm.secret_scan import mask_secrets
from rollbook.workspace import spill

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the ``lang`` labels. If no row is labelled, every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(LETTER))
    return (
        identify_languages(_wrap_row_in_struct(docs), model)
        .where(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id (nulls last). Texts without words are kept."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram. Null texts and uncontaminated duplicate rows are kept."""
    return drop_contaminated(
        find_contamination(_wrap_row_in_struct(docs), table(spark, sf_dir, "benchmark"))
    ).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for modified texts. All rows are kept, including null texts."""
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        mask_secrets(_wrap_row_in_struct(docs)).select(row.alias("row")).select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, numbering each occurrence in ``copy``.

    A null source is treated as its own source. Texts without words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, **MIX_CONFIG))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result to the shared directory for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select the id, text and a ``row`` struct that protects the input columns from being overwritten by operators."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
