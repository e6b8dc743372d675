"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
import random

import pytest

from rollbook.plans.apprentices import dashboard
from rollbook.plans.ingest.jobs import LOAD_LOG
from rollbook.plans.sales.tables import SalesTables
from rollbook.sources.stored_table import StoredTable
from rollbook.sources.tables import stream_table
from rollbook.streaming import apprentices, sales
from rollbook.streaming.sink import StreamOptions
from tests.support.builders import write_parquet
from tests.support.compare import QUERIES, assert_matches_sql, assert_same_rows
from tests.support.faults import stopped_before_writing
from tests.support.odd_tables import ALL_SCHEMAS, generate_edge_case_tables

PARTS = 3
STATE_PARTITIONS = 3


@pytest.fixture
def replay(spark, tmp_path, configured):
    """Stream randomly ordered rows in micro-batches, crashing once before and once after a batch is committed."""
    configured({"spark.sql.shuffle.partitions": "2"})
    table = StoredTable(spark, str(tmp_path / "table"))
    source_data = generate_edge_case_tables()

    def run(start_query, *table_names):
        def write_input_batch(batch_index):
            for name in table_names:
                rows = random.Random(1).sample(
                    source_data[name], len(source_data[name])
                )
                path = tmp_path / name / f"{batch_index}.parquet"
                write_parquet(path, rows[batch_index::PARTS], ALL_SCHEMAS[name])
                # Backdate each file's modification time to years before that of the previous batch.
                os.utime(path, (0, 1_700_000_000 - batch_index * 100_000_000))

        def process_available_batches():
            streams = [
                stream_table(
                    spark, str(tmp_path / name), ALL_SCHEMAS[name], files_per_batch=1
                )
                for name in table_names
            ]
            start_query(
                *streams, table, StreamOptions(STATE_PARTITIONS)
            ).awaitTermination()

        write_input_batch(0)
        with stopped_before_writing("_versions/00000001"):
            process_available_batches()
        write_input_batch(1)
        with stopped_before_writing("_versions/00000002", after=True):
            process_available_batches()
        write_input_batch(2)
        process_available_batches()
        assert table.version().notes["batch_no"] == PARTS - 1
        for operator_dir in tmp_path.glob("table/_checkpoint/state/*"):
            assert len(list(operator_dir.glob("[0-9]*"))) == STATE_PARTITIONS
        return table

    return run


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["broadcast products", "shuffled products"]
)
def test_lines_and_headers_join_regardless_of_arrival_order(
    spark, replay, odd_dir, configured, broadcast_limit
):
    configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})

    def start_query(lines_df, headers_df, table, options):
        tables = SalesTables.in_folder(spark, str(odd_dir)).replacing(
            order_lines=lines_df, order_headers=headers_df
        )
        return sales.order_totals(tables, [1, 2], table, options)

    assert_matches_sql(
        replay(start_query, "order_lines", "order_headers").read(),
        "stream_sales_order_totals",
        odd_dir,
    )


def test_stream_loads_files_exactly_once_and_logs_failures(spark, replay, odd_dir):
    table = replay(apprentices.consolidate_arrivals, "stored_files")
    assert_same_rows(table.read(), QUERIES["source_file_lineage"](spark, str(odd_dir)))
    audit_df = QUERIES["ingest_audit"](spark, str(odd_dir))
    assert_same_rows(table.read(LOAD_LOG).select(audit_df.columns), audit_df)


def test_dashboard_views_from_streaming_counts_match_sql(spark, odd_dir):
    counts_df = apprentices.to_dashboard_input(
        QUERIES["stream_dashboard_counts"](spark, str(odd_dir))
    )
    for view in (
        dashboard.top_occupations,
        dashboard.apprentices_by_year,
        dashboard.apprentices_detail,
    ):
        assert_matches_sql(
            view(counts_df, ["All", "MA"], ["All", "Electrician"], ["All", 2020]),
            view.__name__,
            odd_dir,
        )


def test_stream_preserves_session_config(spark, odd_dir):
    original_conf = dict(spark.conf.getAll)
    QUERIES["stream_region_growth"](spark, str(odd_dir))
    assert dict(spark.conf.getAll) == original_conf
