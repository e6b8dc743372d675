"""The sales report: one denormalised row per order line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from rollbook.functions.labels import decode
from rollbook.operators.conform import stack_by_name
from rollbook.operators.joins import (
    find_approx_hot_keys,
    salted_join,
    repartition_for_salted_join,
)
from rollbook.plans.sales.tables import (
    PRODUCT_LABELS,
    SalesTables,
    order_status,
    product_label,
    sales_person_name,
)

# Report columns in output order, mapped to the display headings that consumers expect.
REPORT_HEADINGS = {
    "sales_order_id": "SalesOrderID",
    "order_date": "OrderDate",
    "due_date": "DueDate",
    "ship_date": "ShipDate",
    "order_status": "Order Status",
    "sales_person_name": "Sales Person Name",
    "sales_order_detail_id": "SalesOrderDetailID",
    "order_qty": "OrderQty",
    "unit_price": "UnitPrice",
    "unit_price_discount": "UnitPriceDiscount",
    "line_total": "LineTotal",
    "sales_order_total": "SalesOrderTotal",
    "territory_name": "Territory Name",
    "territory_group": "Territory Group",
    "country_region_name": "Country Region Name",
    "product_name": "Name",
    "standard_cost": "StandardCost",
    "list_price": "ListPrice",
    "days_to_manufacture": "DaysToManufacture",
    "product_line": "Product Line",
    "product_class": "Product Class",
    "product_style": "Product Style",
    "product_subcategory": "Product Subcategory",
    "product_category": "Product Category",
}


def build_sales_report(tables: SalesTables) -> DataFrame:
    """Return the order lines that match a header, product, subcategory and category, with labels and order totals.

    The total covers the reported lines only. Name, territory and country come from the salesperson, where known.
    Lines are shuffled twice: for the product join, and then by order. Both the totals and the output rows reuse
    the second shuffle. A window would put all lines of a very large order in one task, so totals are joined back.
    The rows are wide and are not reduced by aggregation, so a key-only pre-pass finds hot keys for the joins to salt.
    To keep the shuffles small, rows carry IDs and label indexes, and the labels are looked up last.
    """
    lines = tables["order_lines"]
    line_id = "sales_order_detail_id"
    join_key_dfs = [
        lines.select("sales_order_id", "product_id"),
        tables["order_headers"].select("sales_person_id"),
    ]
    hot_keys = find_approx_hot_keys(stack_by_name(join_key_dfs))

    def join_with_salt(
        left: DataFrame, right: DataFrame, key: str, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        return salted_join(left, right, key, salt_by, hot_keys[key], how)

    label_indexes = {
        f"{kind}_label_no": _encode_label_index(kind) for kind in PRODUCT_LABELS
    }
    lines = join_with_salt(
        lines,
        tables.classified_products.withColumns(label_indexes),
        "product_id",
        line_id,
    )
    lines = _select_report_columns(lines, "product_subcategory_id", *label_indexes)
    lines = repartition_for_salted_join(
        lines, "sales_order_id", line_id, hot_keys["sales_order_id"]
    )

    # A duplicate subcategory or category row fans out its lines in the report, and therefore in the total too.
    totals = (
        tables.with_hierarchy(lines)
        .groupBy("sales_order_id")
        .agg(F.sum("line_total").alias("sales_order_total"))
    )
    sales_people = tables.with_names(tables.sales_people())
    orders = _select_report_columns(
        tables["order_headers"], "status_code", "sales_person_id"
    ).join(totals, "sales_order_id")
    orders = join_with_salt(
        orders, sales_people, "sales_person_id", "sales_order_id", "left"
    ).select("*", sales_person_name())

    report = tables.with_places(
        tables.with_hierarchy(join_with_salt(lines, orders, "sales_order_id", line_id))
    )
    return report.select(
        "*", order_status(), *map(_decode_label_index, PRODUCT_LABELS)
    ).select(*REPORT_HEADINGS)


def _select_report_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the report columns present in ``df``, plus ``extra_columns``."""
    return df.select(
        *(name for name in df.columns if name in REPORT_HEADINGS), *extra_columns
    )


def _encode_label_index(kind: str) -> Column:
    """Return the 1-based index of a product's label in its code list, or null for an unknown code."""
    return array_position(lit(list(PRODUCT_LABELS[kind].values())), product_label(kind))


def _decode_label_index(kind: str) -> Column:
    labels = dict(enumerate(PRODUCT_LABELS[kind].values(), start=1))
    return decode(col(f"{kind}_label_no"), labels).alias(f"product_{kind}")
