import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from rollbook.llm import decontamination, queries, statements
from rollbook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    tokenize_alphanumeric,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_same_rows, run_sql


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def compute_expected_contamination(rows, items, ngram_size=10):
    """Yield each document's ID, word count, matched word count and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 6000], ids=["one scan", "several scans"]
)
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    passage = generate_text(1, 30)
    other_passage = generate_text(2, 12, "fr")
    items = [(9, passage), (10, passage), (10, passage), (3, "Two Words")]
    items += [(None, other_passage), (4, None), (5, "?!"), (6, "\xe9t\xe9")]
    texts = [
        f"{generate_text(3, 20)}. {passage.upper().replace(' ', ', ')}! two\nwords",
        " ".join(passage.split()[5:14]),
        " ".join(passage.split()[5:15]),
        f"{generate_text(4, 150_000)} {other_passage}",
        "two words two words, three",
    ]
    rows = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"),
        compute_expected_contamination(rows, items),
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        decontamination.F, "xxhash64", lambda value: original_hash(value) % 2
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b c d e f g ab")]),
        create_benchmark_df(spark, [(1, "c d"), (2, "g a")]),
    )
    assert_same_rows(result_df.select("n_hit", "items"), [(2, ["1"])])


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "- Keep: One two, THREE! Also\nthis. one two three"),
            (2, "Clean."),
            (3, None),
        ],
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(1, "one two three")]), window=2
    )
    assert result_df.where("doc_id = 1").first().hit_spans == [(1, 4), (6, 9)]
    cleaned_df = remove_contaminated_spans(result_df).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(1, "- Keep: Also\nthis. "), (2, "Clean."), (3, None)]
    )
    assert_same_rows(drop_contaminated(result_df).select("doc_id"), [(2,), (3,)])


def test_unselected_text_column_is_pruned_before_shuffle(spark, configured, capsys):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b c"), (None, "b"), (2, None)]),
        create_benchmark_df(spark, [(1, "b")]),
    )
    counts_df = result_df.select("doc_id", "n_words", "n_hit")
    counts_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert_same_rows(counts_df, [(1, 3, 1), (None, 1, 1), (2, 0, 0)])


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    ).first()[-5:] == (1, 0, [], [], False)


def test_benchmark_overlap_on_exported_documents(spark, exported, read_rows):
    ground_truth = compute_expected_contamination(
        read_rows("documents", "doc_id", "text"),
        read_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in ground_truth
    ]
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_overlap(spark, exported).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(statements.BENCHMARK_OVERLAP, exported)[1])
