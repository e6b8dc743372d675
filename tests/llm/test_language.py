import pytest

from rollbook.llm import queries
from rollbook.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def generate_labelled_rows(seeds, words=60):
    return [
        (seed, generate_text(seed, words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (1, "123", "xx"),
        (2, generate_text(0, 50), None),
    ]
    return fit_language_model(
        create_documents_df(spark, generate_labelled_rows(range(60)) + invalid_rows),
        sample_rows=160,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.within_family.items()
    } == {
        "germanic": ("de", "en"),
        "romance": ("es", "fr"),
    }
    predictions = identify_languages(
        create_documents_df(spark, generate_labelled_rows(range(100, 130), words=25)),
        model,
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = generate_text(1, 100_000, "en") + " " + generate_text(2, 300_000, "es")
    assert (
        identify_languages(create_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "es"
    )


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions_df = identify_languages(docs_df, model)
    assert (
        predictions_df.columns == docs_df.columns
        and predictions_df.count() == 2 * predictions_df.distinct().count()
    )
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_learns_unlisted_language_from_duplicates_of_one_text(spark):
    docs_df = create_documents_df(
        spark,
        generate_labelled_rows(range(10))
        + [(doc_id, "kuku zyzzy " * 9, "zz") for doc_id in range(500)],
    )
    predictions_df = identify_languages(
        docs_df.where("lang = 'zz'"), fit_language_model(docs_df, sample_rows=25)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"zz"}


def test_handles_empty_input_or_training_set(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert identify_languages(
        create_documents_df(spark, [(1, "words")]), empty_model
    ).first()[-2:] == ("und", 0)


def test_held_out_accuracy_on_exported_documents(spark, exported, read_rows):
    ground_truth = dict(read_rows("documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, exported).collect()
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(ground_truth)
        and 0.25 < len(is_correct) / len(predictions) < 0.42
    )
    assert sum(is_correct) >= 0.98 * len(is_correct)
