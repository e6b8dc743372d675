from rollbook.llm import queries
from rollbook.llm.license_templates import TEMPLATES
from rollbook.llm.licenses import find_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    tokenize_alphanumeric,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.builders import write_parquet
from tests.support.compare import assert_same_rows

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
LICENSE_TEXTS = {template.name: template.wording for template in TEMPLATES}


def compute_expected_licenses(rows):
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matches = {
            start: label
            for name, label in LICENSE_LABELS.items()
            for start in range(len(words))
            if words[start : start + name.count(" ") + 1] == name.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        yield doc_id, len(words), len(matches), min(matches, default=None), max(
            matches, default=None
        ), labels


def test_finds_every_license_name_occurrence(spark, tmp_path):
    texts = [
        "MIT-License, mit license; the GNU General\nPublic LICENSE",
        "ends with mit",
        "license begins, public license, permit license, mit licensed, mit \xe9license",
        f"{generate_text(1, 500_000)} Apache License",
        "general public " * 3 + "license",
    ]
    rows = with_edge_case_rows(texts)
    write_parquet(
        tmp_path / "documents.parquet",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        queries.license_scan(spark, str(tmp_path)).drop("labels", "score"),
        compute_expected_licenses(rows),
    )


def test_matches_every_template_at_correct_offset(spark):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 7)} {template.wording} x")
            for doc_id, template in enumerate(TEMPLATES)
        ],
    )
    for row in find_licenses(with_conflicting_columns(docs_df)).collect():
        assert (7, *TEMPLATES[row.doc_id][:2], 1.0) in row.licenses


def test_edited_notice_matches_unless_key_phrase_changes(spark):
    notice = LICENSE_TEXTS["mit-notice"]
    texts = [
        notice.replace("any person", "any kind of body"),
        notice.replace("without", "with"),
    ]
    edited_row, key_phrase_edited_row = (
        find_licenses(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    [match] = edited_row.licenses
    assert match.label == "mit" and 0.8 < match.score < 1
    assert key_phrase_edited_row.licenses == []


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(create_documents_df(spark, [])).isEmpty()


def test_license_scan_on_exported_documents(spark, exported, read_rows):
    actual = queries.license_scan(spark, exported).collect()
    assert_same_rows(
        [row[:-2] for row in actual],
        compute_expected_licenses(read_rows("documents", "doc_id", "text")),
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(row.score == bool(row.labels) for row in actual) and "cc-by-nc" in {
        row.labels for row in actual
    }
