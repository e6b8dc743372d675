"""Predict completion probability with a model trained on finished apprenticeships.

The model is additive in log-odds: an intercept plus one effect per feature value. Features are fitted
sequentially, each to the residuals of the previous ones. Effects are stored as tables, fitted with aggregations
and applied with joins, so they are easy to inspect and the number of programs is not limited by one machine's memory.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    floor,
    isnull,
    lit,
    log1p,
    lower,
    substring,
    when,
)

from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.joins import lookup_join
from rollbook.plans.apprentices.records import completion_outcome
from rollbook.workspace import materialize

FEATURES = ("occupation", "state", "industry", "program_number")

# Pseudo-count added to each feature value at its expected completion rate, shrinking rare values' effects toward 0.
PRIOR_APPRENTICES = 20

_BASE = "base"
_SCORE_BINS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelMetrics:
    """Evaluation metrics for the holdout set."""

    apprentices: int
    area_under_roc: float | None = None
    mean_probability: float | None = None
    mean_label: float | None = None


def predict_completion(
    records: DataFrame, model_uri: str
) -> tuple[DataFrame, ModelMetrics]:
    """Train the model, save it to a new URI, and return all apprentice scores and the holdout metrics."""
    profiles = materialize(build_apprentice_profiles(records))
    train_model(profiles, model_uri)
    scores = score(profiles, model_uri)
    metrics = evaluate_holdout(scores)
    log.info("Saved the completion model at %s: %s", model_uri, metrics)
    return scores, metrics


def build_apprentice_profiles(records: DataFrame) -> DataFrame:
    """Return one row per apprentice with features, ``label`` (1 completed, 0 cancelled) and ``data_split``.

    Apprentice numbers ending in 0 or 5 are held out for testing. Conflicting feature values for an apprentice
    are resolved by taking the minimum, which avoids target leakage.
    """
    profiles = (
        records.dropna(subset="apprentice_number")
        .groupBy("apprentice_number")
        .agg(
            completion_outcome().alias("label"),
            *(lower(F.min(name)).alias(name) for name in FEATURES),
        )
    )
    is_holdout = substring("apprentice_number", -1, 1).isin("0", "5")
    data_split = (
        when(isnull("label"), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    return profiles.withColumn("data_split", data_split)


def train_model(profiles: DataFrame, model_uri: str) -> None:
    """Fit the model on the training split and save one effects table per feature to a new URI."""
    spark = profiles.sparkSession
    grouped = profiles.where("data_split = 'train'").groupBy(*FEATURES)
    counts = materialize(
        grouped.agg(count("*").alias("apprentices"), F.sum("label").alias("completed"))
    )
    apprentices = sum_or_zero("apprentices")
    completed = sum_or_zero("completed")
    counts.agg(
        _logit((completed + 1) / (apprentices + 2)).alias("effect")
    ).write.parquet(f"{model_uri}/{_BASE}")

    expected_rate = F.sum(col("apprentices") * _predicted_probability()) / apprentices
    smoothed_rate = (completed + PRIOR_APPRENTICES * expected_rate) / (
        apprentices + PRIOR_APPRENTICES
    )
    effect = (_logit(smoothed_rate) - _logit(expected_rate)).alias("effect")
    scored = counts.withColumn("log_odds", _load_base_log_odds(spark, model_uri))
    for feature in FEATURES:
        scored.dropna(subset=feature).groupBy(feature).agg(effect).write.parquet(
            f"{model_uri}/{feature}"
        )
        scored = _add_feature_effect(scored, model_uri, feature)


def score(profiles: DataFrame, model_uri: str) -> DataFrame:
    """Predict ``completion_probability`` with a saved model. Null or unseen feature values have no effect."""
    scored = profiles.withColumn(
        "log_odds", _load_base_log_odds(profiles.sparkSession, model_uri)
    )
    for feature in FEATURES:
        scored = _add_feature_effect(scored, model_uri, feature)
    return scored.select(
        "apprentice_number",
        "data_split",
        "label",
        _predicted_probability().alias("completion_probability"),
    )


def evaluate_holdout(scores: DataFrame) -> ModelMetrics:
    """Compute holdout metrics from a score histogram. Scores in the same bin are treated as ties."""
    probability = col("completion_probability")
    histogram = scores.where("data_split = 'test'").groupBy(
        floor(probability * _SCORE_BINS)
    )
    bins = sorted(
        histogram.agg(
            F.sum("label"), F.sum(1 - col("label")), F.sum(probability)
        ).collect()
    )
    completed = cancelled = concordant_pairs = probability_sum = 0
    for _, bin_completed, bin_cancelled, bin_probability_sum in bins:
        concordant_pairs += bin_completed * (cancelled + bin_cancelled / 2)
        completed = completed + bin_completed
        cancelled = cancelled + bin_cancelled
        probability_sum += bin_probability_sum
    if not bins:
        return ModelMetrics(0)
    apprentices = completed + cancelled
    auc = (
        concordant_pairs / (completed * cancelled) if completed and cancelled else None
    )
    return ModelMetrics(
        apprentices, auc, probability_sum / apprentices, completed / apprentices
    )


def _load_base_log_odds(spark: SparkSession, model_uri: str) -> Column:
    return lit(
        spark.read.schema("effect double")
        .parquet(f"{model_uri}/{_BASE}")
        .first()
        .effect
    )


def _add_feature_effect(df: DataFrame, model_uri: str, feature: str) -> DataFrame:
    effects = df.sparkSession.read.schema(f"{feature} string, effect double").parquet(
        f"{model_uri}/{feature}"
    )
    joined = lookup_join(df, effects, [feature], "left")
    return joined.withColumn("log_odds", expr("log_odds + coalesce(effect, 0)")).drop(
        "effect"
    )


def _predicted_probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def _logit(probability: Column) -> Column:
    return F.log(probability) - log1p(-probability)
