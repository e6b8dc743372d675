"""Queries on the order database: the sales report, its intermediate transformations, and related analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.columns import select_with_labels
from rollbook.operators.joins import with_group_totals
from rollbook.plans.sales import analysis, checks, stored
from rollbook.plans.sales.report import REPORT_HEADINGS, build_sales_report
from rollbook.plans.sales.tables import (
    SalesTables,
    order_status,
    product_label,
    sales_person_name,
)
from rollbook.sources.stored_table import StoredTable
from rollbook.workspace import new_scratch_dir

# Cutoff for the initial load when replaying the incremental merge.
FIRST_MERGE_AT = "2024-01-01"


def sales_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales report: order lines with their order, salesperson, territory, product and order total."""
    return build_sales_report(SalesTables.in_folder(spark, data_dir))


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales report with columns aliased to their display headings."""
    return select_with_labels(sales_order_detail(spark, data_dir), REPORT_HEADINGS)


def sales_report_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report up to ``FIRST_MERGE_AT``, merge all later changes, and return each line's merge action."""
    tables = SalesTables.in_folder(spark, data_dir)
    report = StoredTable(spark, new_scratch_dir(spark, "sales-report"))
    before_cutoff = f"modified_at < TIMESTAMP_NTZ '{FIRST_MERGE_AT}'"
    initial_tables = tables.replacing(
        **{
            name: tables[name].where(before_cutoff)
            for name in stored.INCREMENTAL_TABLES
        }
    )
    initial_version = stored.merge_report(initial_tables, report)
    stored.merge_report(tables, report)
    return stored.get_changes_since(report, initial_version).select(
        "sales_order_detail_id",
        "sales_order_id",
        "line_total",
        "sales_order_total",
        "merge_action",
    )


def sales_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines excluded from the report, with the join that failed to match."""
    return checks.find_dropped_lines(SalesTables.in_folder(spark, data_dir))


def sales_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's reported total against the sum of all its lines."""
    return checks.reconcile_orders(SalesTables.in_folder(spark, data_dir))


def sales_attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported revenue that lacks a salesperson name or country, grouped by the failed lookup."""
    return checks.find_attribution_gaps(SalesTables.in_folder(spark, data_dir))


def sales_territory_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales with subtotals by territory group, country and territory."""
    return analysis.territory_drilldown(SalesTables.in_folder(spark, data_dir))


def sales_yoy_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth for each product subcategory."""
    return analysis.growth_by_subcategory(SalesTables.in_folder(spark, data_dir))


def top_products_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per territory and year, including ties."""
    return analysis.top_products(SalesTables.in_folder(spark, data_dir))


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all salespeople by yearly revenue."""
    return analysis.salesperson_ranking(SalesTables.in_folder(spark, data_dir))


def product_margin_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, cost and margin by product category, line, class and style."""
    return analysis.margin_by_labels(SalesTables.in_folder(spark, data_dir))


def order_fulfilment_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and shipping delays by month and order status."""
    return analysis.fulfilment_by_status(SalesTables.in_folder(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines as stored."""
    return SalesTables.in_folder(spark, data_dir)["order_lines"]


def join_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their headers to add the order, due and ship dates."""
    tables = SalesTables.in_folder(spark, data_dir)
    lines = tables["order_lines"].join(tables["order_headers"], "sales_order_id")
    return lines.select(
        "sales_order_detail_id",
        "sales_order_id",
        "order_date",
        "due_date",
        "ship_date",
        "line_total",
    )


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to products to add the product name and list price."""
    tables = SalesTables.in_folder(spark, data_dir)
    lines = tables["order_lines"].join(tables["products"], "product_id")
    return lines.select(
        "sales_order_detail_id",
        "product_id",
        "product_name",
        "unit_price",
        "list_price",
    )


def join_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join products to their subcategory and category to add both names."""
    tables = SalesTables.in_folder(spark, data_dir)
    return tables.with_hierarchy(tables["products"]).select(
        "product_id", "product_name", "product_subcategory", "product_category"
    )


def left_join_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to salespeople to add the salesperson's territory ID."""
    tables = SalesTables.in_folder(spark, data_dir)
    orders = tables["order_headers"].join(
        tables.sales_people(), "sales_person_id", "left"
    )
    return orders.select("sales_order_id", "sales_person_id", "territory_id")


def left_join_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all salespeople, with first and last names for those who are employees."""
    tables = SalesTables.in_folder(spark, data_dir)
    return tables.with_names(tables.sales_people()).select(
        "sales_person_id", "first_name", "last_name"
    )


def left_join_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all salespeople, with territory and country where available."""
    tables = SalesTables.in_folder(spark, data_dir)
    return tables.with_places(tables.sales_people()).select(
        "sales_person_id", *analysis.TERRITORY_LEVELS
    )


def partition_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order total to every order line, including lines excluded from the report."""
    lines = scan_table(spark, data_dir).select(
        "sales_order_detail_id", "sales_order_id", "line_total"
    )
    return with_group_totals(
        lines, ["sales_order_id"], F.sum("line_total").alias("sales_order_total")
    )


def concat_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's name as formatted in the report."""
    return SalesTables.in_folder(spark, data_dir)["persons"].select(
        "business_entity_id", sales_person_name()
    )


def decode_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status code and label."""
    return SalesTables.in_folder(spark, data_dir)["order_headers"].select(
        "sales_order_id", "status_code", order_status()
    )


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's line code and label."""
    return _product_labels(spark, data_dir, "line")


def decode_product_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's class code and label."""
    return _product_labels(spark, data_dir, "class")


def decode_product_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's style code and label."""
    return _product_labels(spark, data_dir, "style")


def _product_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return SalesTables.in_folder(spark, data_dir)["products"].select(
        "product_id", f"{kind}_code", product_label(kind)
    )
