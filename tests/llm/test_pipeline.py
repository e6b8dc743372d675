import pytest

import corpus_pipeline
from rollbook.workspace import spill
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.builders import write_parquet
from tests.support.compare import assert_same_rows

LEAKED_TEXT = generate_text(77, 15)


@pytest.fixture
def folder(tmp_path) -> str:
    write_parquet(
        tmp_path / "benchmark.parquet",
        [{"item_id": 1, "text": LEAKED_TEXT}],
        "item_id long, text string",
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    languages = list(SYLLABLES)
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 80, languages[doc_id % 4]),
            languages[doc_id % 4],
            f"s{doc_id % 3}",
        )
        for doc_id in range(60)
    ]
    clean_rows += [
        (60, generate_text(60, 50_000), None, None),
        (None, generate_text(61, 50), "en", "s0"),
        (7, generate_text(62, 50), "en", "s0"),
    ]
    dirty_rows = [
        (100, None, "en", "s0"),
        (101, "12 + 34", "en", "s0"),
        (102, *clean_rows[0][1:]),
        (103, apply_random_edits(clean_rows[4][1], 1, 1) + " end", "en", "s0"),
        (104, f"{generate_text(104, 50)} {LEAKED_TEXT}", "en", "s0"),
        # Dummy password, not a real credential.
        (105, f"{generate_text(105, 50)} password: opensesame", "en", "s0"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, *dirty_rows, clean_rows[1]])
    )
    columns = docs_df.columns
    input_ids = {row.doc_id for row in docs_df.collect()}
    results = {}
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, {104}, set(), None]
    ):
        docs_df = spill(stage(spark, docs_df, folder), name)
        results[name] = docs_df.collect()
        output_ids = {row.doc_id for row in results[name]}
        assert docs_df.columns == columns and (
            output_ids <= input_ids
            if removed_ids is None
            else output_ids == input_ids - removed_ids
        ), name
        input_ids = output_ids

    redacted_text = f"{generate_text(105, 50)} password: [SECRET]"
    expected = [
        (*row, len(row[1])) for row in [*clean_rows, (105, redacted_text, "en", "s0")]
    ]
    assert_same_rows([row[:5] for row in results["secret_scan"]], expected)
    assert {value for row in results["secret_scan"] for value in row[5:]} == {"extra"}
    assert {row["copy"] for row in results["source_mix"]} == {1, 2}


def test_pipeline_handles_empty_input(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.isEmpty() and mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
