"""Referential integrity checks on the exported tables: rows that the sales report drops or cannot attribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from rollbook.functions.numbers import sum_or_zero
from rollbook.operators.conform import stack_by_name
from rollbook.plans.sales.analysis import yearly_sales_by_person
from rollbook.plans.sales.tables import SalesTables


def find_dropped_lines(tables: SalesTables) -> DataFrame:
    """Return the order lines that the report omits, with the first unmatched join as the ``reason``."""
    headers = tables["order_headers"].selectExpr("sales_order_id", "true AS has_header")
    products = tables["products"].selectExpr(
        "product_id", "product_subcategory_id", "true AS has_product"
    )
    subcategories = tables["product_subcategories"].withColumn(
        "has_subcategory", lit(True)
    )
    categories = tables["product_categories"].withColumn("has_category", lit(True))
    joined = (
        tables["order_lines"]
        .join(headers, "sales_order_id", "left")
        .join(products, "product_id", "left")
        .join(subcategories, "product_subcategory_id", "left")
        .join(categories, "product_category_id", "left")
    )
    lookups = ("header", "product", "subcategory", "category")
    reason = coalesce(
        *(when(col(f"has_{name}").isNull(), f"no_{name}") for name in lookups)
    ).alias("reason")
    lines = joined.select(
        "sales_order_detail_id", "sales_order_id", "product_id", "line_total", reason
    )
    return lines.dropna(subset="reason")


def reconcile_orders(tables: SalesTables) -> DataFrame:
    """Reconcile each order's reported line count and total against the source, with the outcome in ``finding``."""
    classified = tables.classified_products.selectExpr(
        "product_id", "true AS classified"
    )
    lines = tables["order_lines"].join(classified, "product_id", "left")
    # Union the headers with the lines so that a single aggregation also acts as the full outer join.
    unioned = stack_by_name(
        [
            lines.selectExpr(
                "sales_order_id", "line_total", "classified", "false AS is_header"
            ),
            tables["order_headers"].selectExpr("sales_order_id", "true AS is_header"),
        ]
    )
    orders = unioned.groupBy("sales_order_id").agg(
        F.max("is_header").alias("has_header"),
        count_if(~col("is_header")).alias("all_lines"),
        count("classified").alias("classified_lines"),
        sum_or_zero("line_total").alias("full_total"),
        sum_or_zero(when(col("classified"), col("line_total"))).alias(
            "classified_total"
        ),
    )
    return orders.selectExpr(
        "sales_order_id",
        "all_lines",
        "if(has_header, classified_lines, 0) AS reported_lines",
        "full_total",
        "if(has_header, classified_total, 0) AS reported_total",
        """CASE WHEN NOT has_header THEN 'no_header'
                WHEN all_lines = 0 THEN 'no_lines'
                WHEN classified_lines = 0 THEN 'all_dropped'
                WHEN classified_lines < all_lines THEN 'some_dropped'
                ELSE 'complete' END AS finding""",
    )


def find_attribution_gaps(tables: SalesTables) -> DataFrame:
    """Group yearly reported sales by the first unmatched join in each of the salesperson name and country lookups."""
    sales_people = tables.with_places(
        tables.with_names(tables.sales_people())
    ).withColumn("is_known", lit(True))
    sales = yearly_sales_by_person(tables).join(sales_people, "sales_person_id", "left")

    def find_first_gap(**extra_checks: str) -> Column:
        null_checks = {
            "no_salesperson": "sales_person_id",
            "unknown_salesperson": "is_known",
            **extra_checks,
        }
        return coalesce(
            *(when(isnull(column), reason) for reason, column in null_checks.items()),
            lit("none"),
        )

    name_gap = find_first_gap(not_employee="is_employee", no_person="is_person").alias(
        "name_gap"
    )
    location_gap = find_first_gap(
        no_territory="has_territory", no_country="has_country"
    ).alias("place_gap")
    aggregates = (
        F.sum(name).alias(name) for name in ("order_count", "line_count", "revenue")
    )
    return sales.groupBy("year", name_gap, location_gap).agg(*aggregates)
