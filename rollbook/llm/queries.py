"""Queries that run each corpus operator with its production settings on a directory of exported tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    isnull,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.jaccard_join import find_near_duplicate_groups
from rollbook.llm.language import fit_language_model, identify_languages
from rollbook.llm.license_templates import LICENSE_NAMES
from rollbook.llm.licenses import find_licenses
from rollbook.llm.mixing import plan_mix
from rollbook.llm.neighbours import find_nearest_neighbours
from rollbook.llm.quality import fit_quality_model, score_quality
from rollbook.llm.secret_scan import GENERIC_RULES, find_secrets
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.warc import (
    ORIGINAL_PAGE_FIELD,
    PAGE_FIELD,
    read_archives,
    write_archives,
)
from rollbook.sources.tables import read_table, table_uri
from rollbook.workspace import new_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
QUALITY_THRESHOLD = 0.7
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "most_copies": 2}


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return read_table(spark, table_uri(data_dir, name)).select(*columns or "*")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs = table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts_df = count_tokens(table(spark, data_dir, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return find_contamination(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and best score. The ``base`` columns cover only bare MIT/Apache/GPL names."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_names = [template.name for template in LICENSE_NAMES]
    licenses_df = find_licenses(table(spark, data_dir, "documents", "doc_id", "text"))
    return licenses_df.withColumn(
        "base", F.filter("licenses", lambda match: match.template.isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        _array_size(col("base")).alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return the records read back. A corrupt record fails the job."""
    archive_dir = new_scratch_dir(spark, "warc")
    records_df = read_archives(
        write_archives(table(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    fields = col("fields")
    corruption_error = raise_error(
        format_string("%s at %d: %s", "object_key", "offset", "problem")
    )
    return records_df.select(
        fields[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        when(isnull("problem"), col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        fields[ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for the quarter marked ``held_out`` are excluded from training."""
    is_held_out = _is_in_fold(2, of=4)
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    model = fit_quality_model(
        docs, table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(table(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    plan_df = plan_mix(table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a stable hash of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array: Column) -> Column:
    return size(array).cast("long")
