import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm.network import fit_temperature
from rollbook.llm.quality import fit_quality_model, score_quality
from rollbook.llm.random_indexing import learn_word_vectors, pool_word_vectors
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def text_of(seed):
    """Generate prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    text = generate_text(seed, 40 + seed % 60)
    low_quality_texts = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 70,
    ]
    return low_quality_texts[seed % 3] if seed % 2 else text


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_unseen_low_quality_text_scores_low_and_edge_case_rows_are_scored(spark):
    rows = with_edge_case_rows([*map(text_of, range(500)), generate_text(1, 400_000)])
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    edge_case_labels = [(1, None), (None, 1), (3, 7), (9999, 1), (2, 1)]
    labels_df = create_labels_df(
        spark, [(id_, 1 - id_ % 2) for id_ in range(400)] + edge_case_labels
    )
    scored_rows = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, with_conflicting_columns(labels_df), sample_rows=300
        ),
    ).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.doc_id in range(400, 500)]
    assert [
        (row.score, row.text)
        for row in held_out_rows
        if (row.score > 0.5) == row.doc_id % 2
    ] == []
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(1, 1), (2, 1)], 0.75)],
    ids=["no labels", "one class"],
)
def test_scores_fall_back_to_prior_without_both_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two words")])
    model = fit_quality_model(
        docs_df if labels else create_documents_df(spark, []),
        create_labels_df(spark, labels),
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [score] * 2
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    pets, numbers = ["cat", "dog"], ["seven", "nine"]
    texts = [f"my old {word} sleeps well" for word in pets] + [
        f"it costs {word} euros today" for word in numbers
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    vectors = learn_word_vectors(docs_df.repartition(3))
    cat, dog, seven, nine = pool_word_vectors(pa.array(pets + numbers), vectors)[:, :-3]
    assert min(cat @ dog, seven @ nine) > max(cat @ seven, dog @ nine) + 0.3
    assert (vectors == learn_word_vectors(docs_df.coalesce(1))).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-log_odds))
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy_on_exported_documents(spark, exported, read_rows):
    true_labels = dict(read_rows("labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, exported).collect()
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.93
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
