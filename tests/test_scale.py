"""Tests for the query plan properties that determine scalability on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64

from rollbook.errors import RollbookError
from rollbook.operators import components, joins
from rollbook.operators.joins import (
    find_approx_hot_keys,
    salted_join,
    with_group_totals,
)
from rollbook.plans.apprentices import dashboard, outcomes, quality, stored
from rollbook.plans.apprentices.layout import RECORD_COLUMNS, SNAPSHOT_SPECS
from rollbook.plans.sales.analysis import margin_by_labels, top_products
from rollbook.plans.sales.checks import find_dropped_lines
from rollbook.plans.sales.report import build_sales_report
from rollbook.plans.sales.tables import SalesTables
from rollbook.queries import inputs, streams
from rollbook.sources import stored_table
from rollbook.sources.csv_files import has_records
from rollbook.sources.files import files_from_table
from rollbook.sources.stored_table import StoredTable
from rollbook.workspace import new_scratch_dir, get_shared_dir, spill
from tests.support.compare import QUERIES, assert_same_rows

# Simulate cluster-scale adaptive query execution (AQE): disable auto-broadcast and lower size thresholds to kilobytes.
SMALL_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def final_plan(capsys, configured):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    configured({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query, columns_read",
    [
        ("top_occupations", 3),
        ("apprentices_by_year", 3),
        ("top_occupations_every_selection", 3),
        ("growth_drivers", 4),
        ("demographic_mix", 6),
        ("cohort_outcomes", 5),
        ("column_profile", 16),
        ("yoy_growth_by_region", 2),
        ("ingest_audit", 2),
    ],
)
def test_reports_scan_once_prune_columns_and_stay_in_jvm(
    spark, odd_dir, final_plan, query, columns_read
):
    plan = final_plan(QUERIES[query](spark, str(odd_dir)))
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schema.count(":") == columns_read
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_each_file_is_split_into_records_once(spark, odd_dir, final_plan):
    plan = final_plan(QUERIES["source_file_lineage"](spark, str(odd_dir)))
    assert (
        plan.count("regexp_extract_all(text") == 2
    ), "once to cut a long file, once to read a piece"
    assert "StringStartsWith(object_key,raw_excel_data/)" in plan


def test_has_records_skips_remaining_partitions_after_first_record(spark):
    content_expr = "if(spark_partition_id() = 0, binary('a\\n1'), raise_error('read too far')) AS file_bytes"
    files_df = (
        spark.range(0, 64, 1, 1)
        .repartition(8)
        .selectExpr("id || '.csv' AS object_key", content_expr)
    )
    assert has_records(files_from_table(files_df))


def test_rank_limit_applies_before_shuffle(spark, odd_dir, final_plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        final_plan(QUERIES["top_products_by_territory"](spark, str(odd_dir))),
    )


def test_dashboard_filters_are_pushed_down_to_typed_table_scan(
    spark, odd_dir, tmp_path, final_plan
):
    table = StoredTable(spark, str(tmp_path))
    stored.load_by_year(inputs.read_raw_records(spark, str(odd_dir)), table)
    plan = final_plan(
        dashboard.filter_records(
            table.read().where("year = 2020"), state="MA", year=2020
        )
    )
    assert (
        "EqualTo(state,MA)" in plan
        and "GreaterThanOrEqual(fiscal_year,2020-01-01)" in plan
    )
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2020", plan)


@pytest.mark.parametrize(
    "query", ["conform_extract_rows", "recode_labels", "filtered_records"]
)
def test_cast_codegen_stays_under_jit_limit(spark, odd_dir, capsys, query):
    """The JVM does not JIT-compile methods over 8,000 bytes; interpreting them halves the speed of every load."""
    QUERIES[query](spark, str(odd_dir)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_snapshot_read_decodes_and_validates_each_field_once(
    spark, odd_dir, configured, final_plan
):
    configured({"spark.sql.debug.maxToStringFields": "100"})
    post_scan_plan, _ = final_plan(
        QUERIES["sink_csv_snapshot"](spark, str(odd_dir))
    ).split("FileScan csv")
    assert post_scan_plan.count("encode(") == len(SNAPSHOT_SPECS)
    assert post_scan_plan.count("concat_ws(") == 1


def test_snapshot_read_codegen_stays_under_jit_limit(
    spark, odd_dir, configured, capsys
):
    configured({"spark.sql.adaptive.enabled": "false"})
    QUERIES["publish_snapshot"](spark, str(odd_dir)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.fixture
def skewed_sales(spark, odd_dir, configured):
    """Build sales tables with skewed join keys.

    One order and one product each account for a third of the lines, and half the orders have no salesperson.
    """
    configured(SMALL_SCALE_CONFIG)
    tables = SalesTables.in_folder(spark, str(odd_dir))

    def generate_table(name, num_rows, **exprs):
        columns = (
            expr(exprs.get(column, "NULL")).cast(dtype).alias(column)
            for column, dtype in tables[name].dtypes
        )
        return spark.range(0, num_rows, 1, 16).select(*columns)

    return tables.replacing(
        order_lines=generate_table(
            "order_lines",
            90_000,
            sales_order_detail_id="xxhash64(id)",
            sales_order_id="if(id % 3 = 0, 0, id)",
            product_id="if(id % 3 = 1, 0, id % 3000)",
            line_total="hash(id)",
        ),
        order_headers=generate_table(
            "order_headers",
            90_000,
            sales_order_id="id",
            sales_person_id="if(id % 2 = 0, NULL, id)",
        ),
        products=generate_table(
            "products", 3000, product_id="id", product_subcategory_id="1"
        ),
    )


def test_sales_report_salts_order_product_and_salesperson_joins(
    skewed_sales, final_plan
):
    plan = final_plan(build_sales_report(skewed_sales))
    for key in ("sales_person_id", "sales_order_id", "product_id"):
        assert re.search(rf"Join\S* \[{key}#\w+, _salt", plan), key
    assert "Window" not in plan


def test_sales_report_joins_lines_to_products_once(skewed_sales, final_plan):
    materialized_tables = {
        name: spill(skewed_sales[name], name) for name in ("order_lines", "products")
    }
    plan = final_plan(build_sales_report(skewed_sales.replacing(**materialized_tables)))
    assert len(re.findall(r"Join\S* \[product_id", plan)) == 1
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(sales_order_id#\w+, _salt", plan
    )


def test_sales_report_shuffles_no_labels_and_broadcasts_only_lookup_tables(
    skewed_sales, configured, capsys
):
    configured({"spark.sql.adaptive.enabled": "false"})
    materialized_tables = {
        name: spill(skewed_sales[name], name) for name in ("order_headers", "products")
    }
    build_sales_report(skewed_sales.replacing(**materialized_tables)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffled_cols, broadcast_cols = (
        set(
            re.findall(
                r"(\w+)#", "".join(re.findall(rf"\) {operator}\nInput .*", plan))
            )
        )
        for operator in ("Exchange", "BroadcastExchange")
    )
    name_cols = {
        "subcategory_name",
        "category_name",
        "territory_name",
        "territory_group",
        "country_region_name",
    }
    label_cols = {
        f"product_{kind}"
        for kind in ("subcategory", "category", "line", "class", "style")
    }
    assert "line_total" in shuffled_cols
    assert not shuffled_cols & {*name_cols, *label_cols, "order_status"}
    assert broadcast_cols == {
        *name_cols,
        "product_subcategory_id",
        "product_category_id",
        "territory_id",
        "country_region_code",
    }


def test_connected_components_runs_distributed_iterations_on_small_input(
    spark, odd_dir, configured, monkeypatch
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files_per_iteration = []

    def spy_spill(df, purpose):
        materialized_df = spill(df, purpose)
        files_per_iteration.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(components, "spill", spy_spill)
    QUERIES["program_transfer_groups"](spark, str(odd_dir))
    assert len(files_per_iteration) > 1 and min(files_per_iteration) > 1


@pytest.mark.parametrize(
    "rows, entries, key, spread_by",
    [
        ("order_lines", "order_headers", "sales_order_id", "sales_order_detail_id"),
        ("order_lines", "products", "product_id", "sales_order_detail_id"),
        ("order_headers", "sales_people", "sales_person_id", "sales_order_id"),
    ],
)
def test_salting_balances_partitions_without_aqe(
    skewed_sales, configured, rows, entries, key, spread_by
):
    configured({"spark.sql.adaptive.enabled": "false"})
    rows = skewed_sales[rows]
    entries = skewed_sales[entries].withColumnRenamed("business_entity_id", key)
    joined_df = salted_join(
        rows,
        entries,
        key,
        spread_by,
        find_approx_hot_keys(rows.select(key))[key],
        "left",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


def test_aqe_splits_skewed_partitions_in_unsalted_joins(skewed_sales, final_plan):
    totals_df = with_group_totals(
        skewed_sales["order_lines"], ["sales_order_id"], count("*").alias("lines")
    )
    assert "Join(skew=true) [coalesce(sales_order_id" in final_plan(totals_df)
    plan = final_plan(find_dropped_lines(skewed_sales))
    assert (
        "Join(skew=true) [sales_order_id" in plan
        and "Join(skew=true) [product_id" in plan
    )
    for build_report in (top_products, margin_by_labels):
        assert "Join(skew=true) [sales_order_id" in final_plan(
            build_report(skewed_sales)
        ), build_report.__name__


def generate_yearly_records(spark, number_expr):
    """Generate typed records over five years, using the SQL expression ``number_expr`` as the apprentice number."""
    return spark.range(0, 20_000, 1, 4).selectExpr(
        f"{number_expr} AS apprentice_number",
        "string(id) AS program_number",
        "'RE' AS apprentice_status_code",
        "make_date(2020 + int(id % 5), 9, 30) AS fiscal_year",
        "make_timestamp_ntz(2025, 1, 1, 0, 0, 0) AS delivered_at",
    )


def test_status_history_shuffles_records_once(spark, final_plan):
    plan = final_plan(
        outcomes.build_status_history(
            generate_yearly_records(spark, "string(id DIV 5)")
        )
    )
    assert plan.count("Exchange ") == 1


def test_placeholder_apprentice_number_does_not_skew_status_history(
    spark, configured, monkeypatch
):
    configured({"spark.sql.adaptive.enabled": "false"})
    captured_dfs = []
    greatest_per_key = outcomes.greatest_per_key

    def spy_greatest_per_key(df, *args):
        captured_dfs.append(df)
        return greatest_per_key(df, *args)

    monkeypatch.setattr(outcomes, "greatest_per_key", spy_greatest_per_key)
    history_df = outcomes.build_status_history(
        generate_yearly_records(
            spark, "if(id DIV 5 % 5 = 0, 'PENDING', string(id DIV 5))"
        )
    )
    partition_sizes = [
        row["count"]
        for row in captured_dfs[-1].groupBy(spark_partition_id()).count().collect()
    ]
    assert history_df.count() == sum(partition_sizes) == 16_000 + 5
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


SOURCE_FILE_PARTITIONING = "hashpartitioning(coalesce(source_file"


@pytest.fixture
def deliveries(spark, configured):
    """Generate deliveries of 5,000 rows: four files in 2021, and the first redelivered in 2023 with 500 rows corrected.

    The list of files fits under the broadcast threshold, but even 1% of the rows exceeds it.
    """
    configured({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    record_id_expr = "if(id < 20500, id, id - 20000)"
    df = spark.range(0, 25_000, 1, 4).selectExpr(
        *(f"sha1('{name}' || {record_id_expr}) AS {name}" for name in RECORD_COLUMNS),
        "(id DIV 5000 % 4) || '.csv' AS source_file",
        "make_timestamp_ntz(if(id < 20000, 2021, 2023), 1, 1, 0, 0, 0) AS delivered_at",
    )
    return spill(df, "deliveries")


def test_replacing_files_shuffles_neither_delivered_nor_stored_rows(
    spark, deliveries, tmp_path, final_plan, monkeypatch
):
    table = StoredTable(spark, str(tmp_path))
    upsert, plans = table.upsert, []

    def spy_upsert(df, key, **kwargs):
        plans.append(final_plan(df))
        upsert(df, key, **kwargs)

    monkeypatch.setattr(table, "upsert", spy_upsert)
    for year in (2021, 2023):
        stored.merge_deliveries(deliveries.where(F.year("delivered_at") == year), table)
    for df in (table.read(), stored.get_latest_deliveries(deliveries)):
        plans.append(final_plan(df))
        assert_same_rows(
            df.groupBy(F.year("delivered_at")).count(), [(2021, 15_000), (2023, 5000)]
        )
    assert [SOURCE_FILE_PARTITIONING in plan for plan in plans] == [False] * 4


def test_compacted_layers_still_list_replaced_and_deleted_keys(
    spark, deliveries, tmp_path, final_plan, monkeypatch
):
    monkeypatch.setattr(stored_table, "UNMERGED_LAYERS", 2)
    table = StoredTable(spark, str(tmp_path))
    redelivered_df = deliveries.where("year(delivered_at) = 2023")
    table.replace(deliveries)
    table.upsert(
        redelivered_df.limit(1),
        ["source_file"],
        spark.sql("SELECT '1.csv' AS source_file"),
        list_keys=True,
    )
    for _ in range(2):
        table.upsert(redelivered_df, ["source_file"], list_keys=True)
    assert len(table.version().layers) == 3
    assert SOURCE_FILE_PARTITIONING not in final_plan(table.read())
    assert_same_rows(
        table.read().groupBy("source_file").count(),
        [(f"{file_id}.csv", 5000) for file_id in (0, 2, 3)],
    )


def test_unique_records_are_filtered_out_before_records_are_shuffled(
    deliveries, configured, final_plan
):
    configured(SMALL_SCALE_CONFIG)
    duplicates_df = quality.find_duplicate_records(deliveries)
    assert not re.search("SortMergeJoin|ShuffledHashJoin", final_plan(duplicates_df))
    assert_same_rows(
        duplicates_df.groupBy("copies", "file_count").count(), [(2, 1, 4500)]
    )


def test_duplicate_detection_codegen_stays_under_jit_limit(
    deliveries, configured, capsys
):
    configured({"spark.sql.adaptive.enabled": "false"})
    quality.find_duplicate_records(deliveries).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_bloom_filter_keeps_each_match_once_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BLOCKS", 256)
    df = spark.range(50_000).withColumn("hashed", xxhash64("id"))
    filtered_df = joins.apply_bloom_filter(
        df, df.where("id < 5000").select("hashed"), "hashed"
    )
    assert_same_rows(filtered_df.where("id < 5000"), df.where("id < 5000"))
    assert filtered_df.where("id >= 5000").count() < 450


def test_saturated_bloom_filter_does_not_change_detected_duplicates(
    deliveries, monkeypatch
):
    expected = quality.find_duplicate_records(deliveries).collect()
    monkeypatch.setattr(joins, "_SIEVE_BLOCKS", 1)
    assert_same_rows(quality.find_duplicate_records(deliveries), expected)


def test_redelivery_diff_does_not_shuffle_files_delivered_once(deliveries, final_plan):
    diff_df = quality.diff_redeliveries(deliveries)
    assert SOURCE_FILE_PARTITIONING not in final_plan(diff_df)
    assert_same_rows(
        diff_df.drop("delivered_at", "replaces"), [("0.csv", 4500, 500, 500)]
    )


@pytest.mark.parametrize(
    "rows, partitions", [(0, 8), (10_000_000, 10), (20_000_001, 21)]
)
def test_state_partitions_scale_with_row_count_of_compressed_input(
    spark, tmp_path, monkeypatch, rows, partitions
):
    spark.range(rows).selectExpr("'a.csv' AS source_file").write.parquet(
        str(tmp_path / "apprentice_extracts.parquet")
    )
    monkeypatch.setattr(streams, "run_stream", lambda *args: args[-1])
    assert (
        streams.stream_distinct_records(spark, str(tmp_path)).state_partitions
        == partitions
    )


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_scratch_dir(spark, "x")
    second_dir = new_scratch_dir(spark, "x")
    assert first_dir != second_dir and first_dir.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RollbookError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
