"""Aggregations over the order lines in the sales report. Each aggregates first, then joins in the names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, trunc, when, year

from rollbook.functions.numbers import percent_of, sum_or_zero
from rollbook.operators.growth import with_growth
from rollbook.operators.ranking import top_with_ties, with_rank
from rollbook.operators.rollups import rollup_hierarchy
from rollbook.plans.sales.tables import (
    PRODUCT_LABELS,
    SalesTables,
    order_status,
    product_label,
    sales_person_name,
)

TERRITORY_LEVELS = ("territory_group", "country_region_name", "territory_name")


def order_year() -> Column:
    return year("order_date").alias("year")


def yearly_sales_by_person(tables: SalesTables) -> DataFrame:
    """Aggregate reported orders, lines, units and revenue by year and ``sales_person_id`` (may be null or unknown)."""
    orders = tables.reported_orders(
        F.count("*").alias("line_count"),
        sum_or_zero("order_qty").alias("units"),
        sum_or_zero("line_total").alias("revenue"),
    )
    return orders.groupBy("sales_person_id", order_year()).agg(
        F.count("*").alias("order_count"),
        *(F.sum(name).alias(name) for name in ("line_count", "units", "revenue")),
        F.max("revenue").alias("largest_order"),
    )


def territory_drilldown(tables: SalesTables) -> DataFrame:
    """Roll up yearly orders, units and revenue, with subtotals by territory group, country and territory."""
    sales = yearly_sales_by_person(tables).join(
        tables.with_places(tables.sales_people()), "sales_person_id", "left"
    )
    aggregates = [
        F.sum(name).alias(name) for name in ("order_count", "units", "revenue")
    ]
    return rollup_hierarchy(sales, ["year"], TERRITORY_LEVELS, aggregates)


def salesperson_ranking(tables: SalesTables) -> DataFrame:
    """Rank salespeople by revenue within each year, with their order count and largest order. Ties share a rank."""
    sales = yearly_sales_by_person(tables).join(
        tables.with_names(tables.sales_people()), "sales_person_id"
    )
    summary = sales.select(
        "sales_person_id",
        "year",
        sales_person_name(),
        "order_count",
        "revenue",
        "largest_order",
    )
    return with_rank(summary, ["year"], "revenue", "revenue_rank")


def growth_by_subcategory(tables: SalesTables) -> DataFrame:
    """Compute yearly revenue per product subcategory, with the change from the subcategory's preceding year."""
    revenue = (
        _reported_lines(tables)
        .groupBy("product_subcategory_id", "year")
        .agg(sum_or_zero("line_total").alias("revenue"))
    )
    enriched = tables.with_hierarchy(revenue).select(
        "product_subcategory_id",
        "year",
        "product_subcategory",
        "product_category",
        "revenue",
    )
    return with_growth(
        enriched,
        ["product_subcategory_id"],
        "revenue",
        previous_name="previous_revenue",
    )


def top_products(tables: SalesTables, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by units sold per territory and year, including ties at the cutoff."""
    sales_people = tables.sales_people().join(
        tables["sales_territories"], "territory_id", "left_semi"
    )
    orders = tables["order_headers"].join(sales_people, "sales_person_id", "left")
    lines = tables["order_lines"].join(
        orders.select("sales_order_id", "territory_id", order_year()), "sales_order_id"
    )
    product_sales = lines.groupBy("territory_id", "year", "product_id").agg(
        sum_or_zero("order_qty").alias("units"),
        sum_or_zero("line_total").alias("revenue"),
    )
    enriched = product_sales.join(tables.classified_products, "product_id").select(
        "territory_id", "year", "product_id", "product_name", "units", "revenue"
    )
    return top_with_ties(
        enriched, ["territory_id", "year"], "units", count, "product_rank"
    )


def margin_by_labels(tables: SalesTables) -> DataFrame:
    """Compute revenue, standard cost and margin by product category, line, class and style.

    Monetary measures include only the ``costed_lines``: those with a non-null line total, quantity and product cost.
    """
    cost = col("order_qty") * col("standard_cost")
    is_costed = col("line_total").isNotNull() & cost.isNotNull()
    measures = {
        "line_count": F.count("*"),
        "costed_lines": count_if(is_costed),
        "revenue": sum_or_zero(when(is_costed, col("line_total"))),
        "total_cost": sum_or_zero(when(is_costed, cost)).cast("decimal(38,6)"),
    }
    by_code = (
        _reported_lines(tables)
        .groupBy("product_subcategory_id", *(f"{kind}_code" for kind in PRODUCT_LABELS))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    by_label = (
        tables.with_hierarchy(by_code)
        .groupBy("product_category", *map(product_label, PRODUCT_LABELS))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return by_label.withColumn(
        "margin_percent", percent_of(col("revenue") - col("total_cost"), col("revenue"))
    )


def fulfilment_by_status(tables: SalesTables) -> DataFrame:
    """Compute monthly orders, revenue, late shipments and mean days to ship per status, ignoring time of day."""
    order_date, due_date, ship_date = (
        col(name).cast("date") for name in ("order_date", "due_date", "ship_date")
    )
    orders = tables.reported_orders(sum_or_zero("line_total").alias("revenue"))
    return orders.groupBy(
        trunc(order_date, "month").alias("month_start"), order_status()
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        F.count(ship_date).alias("shipped_orders"),
        count_if(ship_date > due_date).alias("late_orders"),
        avg(datediff(ship_date, order_date)).alias("mean_days_to_ship"),
    )


def _reported_lines(tables: SalesTables) -> DataFrame:
    """Return the reported order lines joined with their order ``year`` and product columns."""
    order_years = tables["order_headers"].select("sales_order_id", order_year())
    return (
        tables["order_lines"]
        .join(order_years, "sales_order_id")
        .join(tables.classified_products, "product_id")
    )
