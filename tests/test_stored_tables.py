"""Tests for StoredTable and the jobs that maintain a stored table across runs."""

from datetime import datetime
from decimal import Decimal

import pytest

from rollbook.errors import MissingInputError, OutputExistsError, RowCountError
from rollbook.plans.apprentices import quality, stored
from rollbook.plans.apprentices.records import cast_records
from rollbook.plans.ingest.jobs import LOAD_LOG, consolidate, load_new_extracts
from rollbook.plans.ingest.snapshots import publish, read_published
from rollbook.plans.sales.report import build_sales_report
from rollbook.plans.sales.stored import merge_report
from rollbook.plans.sales.tables import SalesTables
from rollbook.queries import inputs
from rollbook.sources import stored_table
from rollbook.sources.stored_table import StoredTable
from tests.support.builders import create_delivered_df, write_files
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import stopped_before_writing
from tests.support.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "k string, v int").coalesce(1)


def test_read_raises_when_table_has_no_version(table):
    with pytest.raises(MissingInputError):
        table.read()


def test_upsert_replaces_all_rows_for_key_and_keeps_history(spark, table):
    table.replace(
        create_key_value_df(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5))
    )
    table.upsert(
        create_key_value_df(spark, ("a", 6), (None, 7), ("d", 8)),
        ["k"],
        cleared=create_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    table.append(create_key_value_df(spark, ("a", 9)))
    expected = [("a", 6), ("a", 9), (None, 7), ("c", 5), ("d", 8)]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert len(table.version().layers) == 1
    assert_same_rows(table.read(), expected)
    assert table.read(number=1).count() == 5


def test_auto_compaction_does_not_restore_deleted_keys(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "UNMERGED_LAYERS", 2)
    monkeypatch.setattr(stored_table, "MERGE_FACTOR", 0.5)
    table.replace(
        create_key_value_df(spark, ("gone", 0), ("kept", 0)), notes={"first": 1}
    )
    table.upsert(
        create_key_value_df(spark),
        ["k"],
        cleared=create_key_value_df(spark, ("gone", 0)),
    )
    for value in range(1, 5):
        table.upsert(
            create_key_value_df(spark, ("hot", value)), ["k"], notes={"last": value}
        )
    assert len(table.version().layers) <= 3 and table.version().notes == {
        "first": 1,
        "last": 4,
    }
    assert_same_rows(table.read(), [("kept", 0), ("hot", 4)])


@pytest.mark.parametrize("keyed", [False, True], ids=["appends", "upserts"])
def test_auto_compaction_bounds_layer_count_without_rewriting_large_layer(
    spark, table, keyed
):
    base_df = spark.range(0, 200_000, 1, 1).selectExpr("id AS k", "xxhash64(id) AS v")
    table.replace(base_df)
    base_layer = table.version().layers[0]
    for i in range(100):
        batch_df = spark.range(0, 1, 1, 1).selectExpr(f"{i % 10}L AS k", f"{i}L AS v")
        if keyed:
            table.upsert(
                batch_df, ["k"], cleared=base_df.where("k = 10") if i == 0 else None
            )
        else:
            table.append(batch_df)
        layers = table.version().layers
        assert len(layers) <= 12 and layers[0] == base_layer
    changes = [(i % 10, i) for i in range(100)]
    expected = changes[-10:] if keyed else changes + base_df.take(11)
    assert_same_rows(table.read().where("k <= 10"), expected)
    assert table.read().where("k > 10").count() == 200_000 - 11


def test_interrupted_write_preserves_previous_version(spark, table):
    table.replace(create_key_value_df(spark, ("a", 1)))
    with stopped_before_writing("_versions"):
        table.replace(create_key_value_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1)])


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    stale_version = table.version()
    StoredTable(spark, table.uri).replace(create_key_value_df(spark, ("first", 1)))
    with monkeypatch.context() as patch, pytest.raises(OutputExistsError):
        patch.setattr(table, "version", lambda: stale_version)
        table.replace(create_key_value_df(spark, ("second", 2)))
    assert_same_rows(table.read(), [("first", 1)])


def test_tables_and_snapshots_work_on_hadoop_viewfs(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.made-up.link./data", f"file://{tmp_path}"
    )
    records_df = cast_records(create_delivered_df(spark, {"state": "MA"}))
    table = StoredTable(spark, "viewfs://made-up/data/table")
    table.append(
        read_published(spark, publish(records_df, "viewfs://made-up/data").uri)
    )
    assert_same_rows(table.read(), records_df)

    write_files(tmp_path / "in", {"_a.csv": b"Region\n1\n", "empty.csv": b""})
    result = consolidate(
        spark, "viewfs://made-up/data/in", "viewfs://made-up/data/new/store"
    )
    assert_same_rows(result.records.select("region", "source_file"), [("1", "_a.csv")])
    assert result.audit.count() == 2


def test_reload_year_overwrites_or_clears_only_target_partition(spark, table, tmp_path):
    stored.load_by_year(
        create_delivered_df(
            spark, {"fiscal_year": "9/30/2019"}, {"fiscal_year": "9/30/2020"}, {}
        ),
        table,
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    corrected_df = create_delivered_df(
        spark, *[{"fiscal_year": "3/31/2020"}] * 2, {"fiscal_year": "9/30/2021"}
    )
    for _ in range(2):
        stored.reload_year(corrected_df, table, 2020)
    assert_same_rows(
        table.read().groupBy("year").count(), [(2019, 1), (2020, 2), (None, 1)]
    )
    assert {
        path.parent.name
        for path in tmp_path.rglob("*.parquet")
        if initial_mtimes.get(path) != path.stat().st_mtime_ns
    } == {"year=2020"}

    stored.reload_year(corrected_df, table, None)
    assert_same_rows(table.read().groupBy("year").count(), [(2019, 1), (2020, 2)])


@pytest.mark.parametrize(
    "merge, query",
    [
        (stored.merge_deliveries, "replace_redelivered_files"),
        (stored.upsert_current, "upsert_current_apprentices"),
    ],
)
def test_merge_is_order_independent_restartable_and_idempotent(
    spark, odd_dir, table, merge, query
):
    raw_df = inputs.read_raw_records(spark, str(odd_dir))
    early_df = raw_df.where("delivered_at < '2022-01-02'")
    late_df = raw_df.where("delivered_at >= '2022-01-02'")
    merge(late_df, table)
    with stopped_before_writing("_versions"):
        merge(early_df, table)
    merge(early_df, table)
    merge(late_df, table)
    assert_matches_sql(table.read(), query, odd_dir)


def test_incremental_load_ingests_each_file_exactly_once_after_crash(
    spark, table, tmp_path
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": b"Region\n1\n1\n", "bad.csv": b""}
    )
    load_new_extracts(spark, input_dir, table)
    write_files(tmp_path / "in", {"sub/a.csv": b"Region\n2\n"})
    with stopped_before_writing("_versions"):
        load_new_extracts(spark, input_dir, table)
    assert table.read().count() == 2
    load_new_extracts(spark, input_dir, table)
    load_new_extracts(spark, input_dir, table)

    assert table.version().number == 2
    assert_same_rows(table.read().select("region"), [("1",), ("1",), ("2",)])
    expected_log = [
        ("a.csv", "loaded", 1),
        ("bad.csv", "failed", 1),
        ("sub/a.csv", "loaded", 2),
    ]
    assert_same_rows(
        table.read(LOAD_LOG).select("object_key", "status", "run_no"), expected_log
    )


def test_merged_sales_report_matches_rebuild_with_updated_reassigned_and_excluded_lines(
    spark, odd_dir, table, tmp_path
):
    merge_report(SalesTables.in_folder(spark, str(odd_dir)), table)
    updated_data = generate_edge_case_tables()
    now = datetime(2025, 1, 1)
    lines = updated_data["order_lines"]
    changes = [
        {"line_total": Decimal(7)},
        {"product_id": None},
        {"sales_order_id": lines[0]["sales_order_id"]},
    ]
    for i, line in enumerate(lines[::4]):
        line.update(changes[i % 3], modified_at=now)
    for header in updated_data["order_headers"][::9]:
        header.update(status_code=6, modified_at=now)
    tables = SalesTables.in_folder(
        spark, str(write_tables(tmp_path / "later", updated_data))
    )

    expected = build_sales_report(tables).collect()
    for _ in range(2):
        merge_report(tables, table)
        assert_same_rows(table.read(), expected)


def test_merged_sales_report_matches_rebuild_regardless_of_modified_at(
    spark, table, tmp_path
):
    """The first run has one future-dated line and omits 10% of the lines, which arrive later with old timestamps."""
    initial_data = generate_edge_case_tables()
    updated_data = generate_edge_case_tables()
    del initial_data["order_lines"][::10]
    initial_data["order_lines"][0]["modified_at"] = updated_data["order_lines"][1][
        "modified_at"
    ] = datetime(2099, 1, 1)
    for line in updated_data["order_lines"][2::10]:
        line.update(line_total=Decimal(7), modified_at=datetime(2025, 1, 1))
    del updated_data["order_lines"][3::10]
    for name, data in (("first", initial_data), ("later", updated_data)):
        tables = SalesTables.in_folder(spark, str(write_tables(tmp_path / name, data)))
        merge_report(tables, table)
    assert_same_rows(table.read(), build_sales_report(tables))


def test_load_with_quarantine_splits_valid_and_invalid_rows(spark, tmp_path):
    input_df = create_delivered_df(
        spark,
        {"exit_date": "NA", "new_apprentice": "1.5"},
        {"exit_date": " open", "new_apprentice": "Y"},
    )
    result = quality.load_with_quarantine(
        input_df, str(tmp_path / "accepted"), str(tmp_path / "quarantined")
    )
    assert_same_rows(result.accepted.select("exit_date", "new_apprentice"), [(None, 1)])
    assert_same_rows(
        result.quarantined.select("exit_date", "lost_columns"),
        [(" open", "exit_date,new_apprentice")],
    )


def test_load_with_quarantine_raises_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    input_df = create_delivered_df(spark, {})
    monkeypatch.setattr(input_df, "count", lambda: 2)
    with pytest.raises(RowCountError):
        quality.load_with_quarantine(
            input_df, str(tmp_path / "accepted"), str(tmp_path / "quarantined")
        )
