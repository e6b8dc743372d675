"""Compare queries on stored files with a file-by-file reference implementation in pure Python."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from rollbook.plans.apprentices.layout import (
    EXTRACT_HEADERS,
    RECORD_COLUMNS,
    SNAPSHOT_SPECS,
)
from rollbook.queries.inputs import PREVIOUS_TIMESTAMP, REPORTING_TIMESTAMP
from tests.support import plain
from tests.support.compare import QUERIES, assert_same_rows


class ReferenceFileStore:
    """Parse the stored files sequentially, without Spark, to provide expected results."""

    def __init__(self, data_dir):
        rows = pq.read_table(data_dir / "stored_files.parquet").to_pylist()
        self.files = {row["object_key"]: row["file_bytes"] for row in rows}
        self.modified = {row["object_key"]: row["modified_at"] for row in rows}
        self.extracts = self.read(r"raw_excel_data/.*\.(?i:csv)", plain.csv_table)
        self.readable = {key: table for key, table in self.extracts.items() if table}
        self.tab_files = self.read(r"raw_excel_data/.*\.tsv", plain.tab_table)
        self.sheets = self.read(r"workbooks/[^/]*\.xlsx", plain.sheet_table)
        self.records = parse_typed_records(self.extracts)

    def read(self, pattern, reader):
        return {
            key: reader(content)
            for key, content in self.files.items()
            if re.fullmatch(pattern, key)
        }

    def snapshot_files(self, timestamp):
        return self.read(
            rf"processed_apprentice_data/union_apprentice_data_{timestamp}/[^/]*\.csv",
            plain.csv_table,
        )

    def snapshot(self, timestamp=REPORTING_TIMESTAMP):
        return [
            record
            for table in self.snapshot_files(timestamp).values()
            for record in plain.parse_snapshot_records(table)
        ]


def parse_typed_records(tables):
    return [
        record
        for key, table in tables.items()
        for record in plain.parse_extract_records(key, table)
    ]


def records_to_tuples(records):
    return [tuple(record.values()) for record in records]


def get_load_status(table):
    return "failed" if table is None else "loaded" if table[1:] else "empty"


def sum_apprentice_totals(records):
    return sum(record["total_apprentice_number"] or 0 for record in records)


@pytest.fixture(scope="module")
def store(data_dir):
    return ReferenceFileStore(data_dir)


@pytest.fixture
def run(spark, data_dir):
    return lambda query: QUERIES[query](spark, str(data_dir))


def test_consolidation_publishes_all_records_from_readable_extracts(run, store):
    assert store.records
    assert_same_rows(run("consolidate_extracts"), records_to_tuples(store.records))


@pytest.mark.parametrize("query", ["source_file_lineage", "fill_missing_columns"])
def test_records_include_source_file_lineage(run, store, query):
    tables = {
        key: table
        for key, table in store.readable.items()
        if query == "source_file_lineage"
        or any(table[0].count(name) != 1 for name in EXTRACT_HEADERS)
    }
    expected = [
        (*row[:-1], key, row[-1])
        for key, table in tables.items()
        for row in records_to_tuples(parse_typed_records({key: table}))
    ]
    assert_same_rows(run(query), expected)


def test_untyped_scans_preserve_raw_text(run, store):
    expected = [
        (*(plain.get_field(header, record, name) for name in EXTRACT_HEADERS), key)
        for key, (header, *records) in store.readable.items()
        for record in records
    ]
    assert_same_rows(run("scan_csv_drift"), expected)
    renamed_df = run("select_rename")
    assert tuple(renamed_df.columns) == RECORD_COLUMNS
    assert_same_rows(renamed_df, [row[:-1] for row in expected])


def test_tsv_files_load_with_custom_reader(run, store):
    assert None in store.tab_files.values()
    assert_same_rows(
        run("custom_reader"), records_to_tuples(parse_typed_records(store.tab_files))
    )
    assert_same_rows(
        run("union_by_name"),
        records_to_tuples(store.records + parse_typed_records(store.tab_files)),
    )


def test_audit_accounts_for_every_extract(run, store):
    expected = []
    for key, table in store.extracts.items():
        header, *records = table or [[]]
        missing_count = sum(header.count(name) != 1 for name in EXTRACT_HEADERS)
        metrics = (
            (
                len(header),
                missing_count,
                sum(len(record) != len(header) for record in records),
            )
            if table
            else [None] * 3
        )
        expected.append(
            (
                key,
                key.rsplit("/", 1)[1],
                get_load_status(table),
                len(records),
                *metrics,
                table is None,
            )
        )
    assert_same_rows(
        [(*row[:-1], bool(row.error)) for row in run("ingest_audit").collect()],
        expected,
    )


def test_parse_problems_reports_first_five_per_file(run, store):
    expected = []
    for key, (header, *records) in store.readable.items():
        problems = [
            (record_no, len(record))
            for record_no, record in enumerate(records, 1)
            if len(record) != len(header)
        ]
        expected += [
            (key, record_no, len(header), field_count, len(problems))
            for record_no, field_count in problems[:5]
        ]
    assert max(row[-1] for row in expected) > 5
    assert_same_rows(run("parse_problems"), expected)


def test_schema_drift(run, store):
    column_mapping = dict(zip(EXTRACT_HEADERS, RECORD_COLUMNS))
    expected = []
    for key, (header, *_) in store.readable.items():
        for position, name in enumerate(header, 1):
            finding = (
                "extra"
                if name not in column_mapping
                else "doubled" if header.count(name) > 1 else "matched"
            )
            expected.append((key, position, name, finding, column_mapping.get(name)))
        expected += [
            (key, None, name, "missing", target)
            for name, target in column_mapping.items()
            if name not in header
        ]
    assert_same_rows(run("schema_drift_report"), expected)


def test_misspelled_headers(run, store):
    expected = {
        (key, actual_name, expected_name)
        for key, (header, *_) in store.readable.items()
        for actual_name in header
        for expected_name in set(EXTRACT_HEADERS) - set(header)
        if re.findall("[a-z0-9]", actual_name.lower())
        == re.findall("[a-z0-9]", expected_name.lower())
    }
    assert ("RACE", "Race") in {row[1:] for row in expected}
    assert_same_rows(run("misspelled_headers"), expected)


def test_inferred_column_types(run, store):
    expected = []
    for key, (header, *records) in store.readable.items():
        for index, name in enumerate(header):
            values = [
                value
                for record in records
                for value in map(plain.text, record[index : index + 1])
                if value
            ]
            expected.append(
                (key, index + 1, name, plain.infer_column_type(values), len(values))
            )
    assert_same_rows(run("infer_csv_column_types"), expected)


def test_header_name_normalization(run, store):
    tables = [
        *store.readable.values(),
        *filter(None, store.snapshot_files(r"\d{8}_\d{6}").values()),
    ]
    file_counts = Counter(name for header, *_ in tables for name in set(header))
    variant_counts = Counter(map(plain.snake_case, file_counts))
    expected = [
        (name, plain.snake_case(name), count, variant_counts[plain.snake_case(name)])
        for name, count in file_counts.items()
    ]
    assert_same_rows(run("normalize_header_names"), expected)


def test_folder_readiness(run, store):
    keys_by_folder = defaultdict(list)
    for key in store.files:
        keys_by_folder[key[: key.rfind("/") + 1]].append(key)
    expected = []
    for folder, keys in keys_by_folder.items():
        workbook_count = sum(key.endswith((".xlsx", ".xls")) for key in keys)
        statuses = [
            get_load_status(plain.csv_table(store.files[key]))
            for key in keys
            if key.lower().endswith(".csv")
        ]
        outcome = (
            "publishes"
            if "loaded" in statuses
            else "nothing_loads" if statuses else "no_extracts"
        )
        counts = (len(keys), workbook_count, len(statuses), statuses.count("loaded"))
        expected.append(
            (
                folder,
                *counts,
                "converts" if workbook_count else "nothing_to_do",
                outcome,
            )
        )
    assert_same_rows(run("empty_input"), expected)


def test_incremental_load_processes_each_file_exactly_once(run, store):
    expected = []
    for key, table in store.extracts.items():
        records = parse_typed_records({key: table})
        run_no = 1 if store.modified[key] < datetime(2021, 1, 1) else 2
        expected.append(
            (
                key,
                run_no,
                get_load_status(table),
                len(records),
                sum_apprentice_totals(records),
            )
        )
    assert_same_rows(run("incremental_consolidation"), expected)


def test_streaming_load_matches_consolidated_records(run, store):
    groups = defaultdict(list)
    for record in store.records:
        groups[record["source_file"], plain.get_fiscal_year(record)].append(record)
    expected = [
        (
            *group,
            len(records),
            sum(row[name] is not None for row in records for name in RECORD_COLUMNS),
            sum_apprentice_totals(records),
        )
        for group, records in groups.items()
    ]
    assert_same_rows(run("stream_consolidate_extracts"), expected)


def test_workbook_cells(run, store):
    expected = [
        (key, row_no, column_index + 1, sheet[0][column_index], value)
        for key, sheet in store.sheets.items()
        for row_no, row in enumerate((sheet or [])[1:], 1)
        for column_index, value in enumerate(row)
        if value
    ]
    assert_same_rows(run("scan_workbooks"), expected)


def test_conversion_reports_and_writes_each_workbook(run, store):
    null_fields = [None] * 4
    expected_report = [
        (key, "unsupported", *null_fields)
        for key in store.read(r"workbooks/[^/]*\.xls", len)
    ]
    expected_outputs = []
    for key, sheet in store.sheets.items():
        if sheet:
            csv_metadata = (
                f"raw_excel_data/{key.removeprefix('workbooks/')[:-5]}.csv",
                len(sheet) - 1,
                len(sheet[0]),
            )
            expected_report.append(
                (
                    key,
                    "converted",
                    *csv_metadata,
                    sum(bool(value) for row in sheet[1:] for value in row),
                )
            )
            expected_outputs.append((*csv_metadata, 0))
        else:
            expected_report.append(
                (key, "failed" if sheet is None else "empty", *null_fields)
            )
    assert_same_rows(run("convert_workbooks"), expected_report)
    assert_same_rows(
        run("sink_csv_per_source").select(
            "object_key", "row_count", "column_count", "problem_records"
        ),
        expected_outputs,
    )


def test_end_to_end_pipeline_computes_growth_from_workbooks(run, store):
    assert_same_rows(
        run("workbooks_to_growth"),
        plain.compute_regional_growth(parse_typed_records(store.sheets)),
    )


def test_snapshot_scan_returns_typed_records(run, store):
    assert_same_rows(run("scan_snapshot"), records_to_tuples(store.snapshot()))


def test_snapshot_scan_infers_column_types(run, store):
    headers = [spec.source for spec in SNAPSHOT_SPECS]
    tables = store.snapshot_files(REPORTING_TIMESTAMP).values()
    columns = []
    for name in headers:
        values = [
            plain.text(plain.get_field(header, record, name))
            for header, *records in tables
            for record in records
        ]
        parser = {"number": float, "date": date.fromisoformat}.get(
            plain.infer_column_type(list(filter(None, values))), str
        )
        columns.append([value and parser(value) for value in values])
    expected = Counter(zip(*columns))
    assert Counter(map(tuple, run("scan_csv").select(*headers).collect())) == expected
    assert (
        Counter(
            map(
                tuple,
                run("normalize_names")
                .select(*map(plain.snake_case, headers))
                .collect(),
            )
        )
        == expected
    )


def test_snapshot_growth_is_sorted_by_region_and_year(run, store):
    report = run("yoy_growth_by_region").collect()
    assert_same_rows(report, plain.compute_regional_growth(store.snapshot()))
    assert report == sorted(
        report,
        key=lambda row: (row.region is None, row.region, row.year is None, row.year),
    )


def test_dashboard_from_snapshot(run, store):
    records = store.snapshot()
    occupation_counts = Counter(record["occupation"] for record in records)
    trend_counts = Counter(record["fiscal_year"] for record in records)
    detail_counts = Counter(
        (record["state"], plain.get_fiscal_year(record)) for record in records
    )
    cutoff = sorted(occupation_counts.values())[-10]
    expected = [
        *(
            ("top_occupations", None, name, None, None, count)
            for name, count in occupation_counts.items()
            if count >= cutoff
        ),
        *(
            ("trend", None, None, day, None, count)
            for day, count in trend_counts.items()
        ),
        *(
            ("detail", state, None, None, year, count)
            for (state, year), count in detail_counts.items()
        ),
        *{
            ("state_choices", state, None, None, None, None)
            for state, _ in detail_counts
            if state
        },
        *{
            ("occupation_choices", None, name, None, None, None)
            for name in occupation_counts
            if name
        },
        *{
            ("year_choices", None, None, None, year, None)
            for _, year in detail_counts
            if year
        },
    ]
    assert_same_rows(run("dashboard_from_snapshot"), expected)


def test_snapshot_diff(run, store):
    old, new = (
        Counter(records_to_tuples(store.snapshot(timestamp)))
        for timestamp in (PREVIOUS_TIMESTAMP, REPORTING_TIMESTAMP)
    )
    assert_same_rows(
        run("snapshot_diff"),
        [(*row, old[row], new[row]) for row in old | new if old[row] != new[row]],
    )


def test_snapshot_catalog(run, store):
    timestamps = {
        key.split("/")[1][-15:] for key in store.snapshot_files(r"\d{8}_\d{6}")
    }
    timestamps = {
        timestamp for timestamp in timestamps if plain.snapshot_date(timestamp[:8])
    }
    expected = []
    for timestamp in timestamps:
        tables, records = list(
            store.snapshot_files(timestamp).values()
        ), store.snapshot(timestamp)
        counts = (
            len(tables),
            tables.count(None),
            len(records),
            len({name for table in tables if table for name in table[0]}),
        )
        latest_fiscal_year = max(
            filter(None, (record["fiscal_year"] for record in records)), default=None
        )
        expected.append(
            (
                timestamp,
                datetime.strptime(timestamp, "%Y%m%d_%H%M%S"),
                *counts,
                latest_fiscal_year,
                timestamp == max(timestamps),
            )
        )
    assert_same_rows(run("snapshot_catalog"), expected)
