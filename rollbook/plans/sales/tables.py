"""Table schemas, code mappings and shared joins for the order database.

Only subcategories, categories, territories and countries have a broadcast hint, as they do not grow with sales volume.
For other joins, adaptive query execution broadcasts a side if its runtime size allows, and otherwise splits partitions
skewed by a hot product, order or salesperson key.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, rtrim

from rollbook.functions.labels import decode
from rollbook.functions.text import full_name
from rollbook.sources.tables import read_table, table_uri

SCHEMAS = {
    "order_lines": """
        sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, order_qty int,
        unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(38,6),
        modified_at timestamp_ntz""",
    "order_headers": """
        sales_order_id bigint, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz,
        status_code int, sales_person_id bigint, modified_at timestamp_ntz""",
    "products": """
        product_id bigint, product_name string, standard_cost decimal(19,4), list_price decimal(19,4),
        days_to_manufacture int, line_code string, class_code string, style_code string,
        product_subcategory_id bigint""",
    "product_subcategories": "product_subcategory_id bigint, product_category_id bigint, subcategory_name string",
    "product_categories": "product_category_id bigint, category_name string",
    "sales_people": "business_entity_id bigint, territory_id bigint",
    "employees": "business_entity_id bigint",
    "persons": "business_entity_id bigint, first_name string, last_name string",
    "sales_territories": """
        territory_id bigint, territory_name string, territory_group string, country_region_code string""",
    "country_regions": "country_region_code string, country_region_name string",
}

# Code-to-label mappings from the order database.
ORDER_STATUS_LABELS = {
    1: "In Process",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
    6: "Cancelled",
}
PRODUCT_LABELS = {
    "line": {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Standard"},
    "class": {"H": "High", "M": "Medium", "L": "Low"},
    "style": {"W": "Womens", "M": "Mens", "U": "Universal"},
}


def order_status() -> Column:
    return decode(col("status_code"), ORDER_STATUS_LABELS).alias("order_status")


def product_code(kind: str) -> Column:
    """Return the trimmed line, class or style code. The source pads codes to a fixed width with trailing spaces."""
    return rtrim(f"{kind}_code")


def product_label(kind: str) -> Column:
    """Return the ``product_line``, ``product_class`` or ``product_style`` label, or null for an unknown code."""
    return decode(product_code(kind), PRODUCT_LABELS[kind]).alias(f"product_{kind}")


def sales_person_name() -> Column:
    return full_name(col("first_name"), col("last_name")).alias("sales_person_name")


class SalesTables:
    """Lazily loaded tables defined in ``SCHEMAS``. Each source is a catalog name, a path or a DataFrame."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, str | DataFrame]):
        self.spark = spark
        self._sources = dict(sources)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "SalesTables":
        return cls(spark, {name: table_uri(data_dir, name) for name in SCHEMAS})

    def __getitem__(self, name: str) -> DataFrame:
        if not isinstance(self._sources[name], DataFrame):
            self._sources[name] = read_table(
                self.spark, self._sources[name], SCHEMAS[name]
            )
        return self._sources[name]

    def replacing(self, **tables: DataFrame) -> "SalesTables":
        return SalesTables(self.spark, {**self._sources, **tables})

    @cached_property
    def classified_products(self) -> DataFrame:
        """Products with both a subcategory and a category. Reports include only order lines for these products."""
        subcategories = self["product_subcategories"].join(
            self["product_categories"], "product_category_id", "left_semi"
        )
        return self["products"].join(
            subcategories, "product_subcategory_id", "left_semi"
        )

    def with_hierarchy(self, df: DataFrame) -> DataFrame:
        """Add the ``product_subcategory`` and ``product_category`` names, dropping rows unmatched in either join."""
        hierarchy = self["product_subcategories"].join(
            broadcast(self["product_categories"]), "product_category_id"
        )
        return df.join(
            broadcast(hierarchy), "product_subcategory_id"
        ).withColumnsRenamed(
            {
                "subcategory_name": "product_subcategory",
                "category_name": "product_category",
            }
        )

    def reported_orders(self, *aggregates: Column) -> DataFrame:
        """Return headers of orders with lines for classified products, with ``aggregates`` over those lines.

        Lines are pre-aggregated to one row per order before the join to the headers, so a large order costs no
        more to shuffle than a small one.
        """
        lines = self["order_lines"].join(
            self.classified_products, "product_id", "left_semi"
        )
        return self["order_headers"].join(
            lines.groupBy("sales_order_id").agg(*aggregates), "sales_order_id"
        )

    def sales_people(self) -> DataFrame:
        """Return ``sales_person_id`` and ``territory_id`` for each salesperson."""
        return self["sales_people"].selectExpr(
            "business_entity_id AS sales_person_id", "territory_id"
        )

    def with_names(self, sales_people: DataFrame) -> DataFrame:
        """Add ``is_employee``, ``is_person``, ``first_name`` and ``last_name``. Names are null for non-employees."""
        join_key_expr = "business_entity_id AS sales_person_id"
        employees = self["employees"].selectExpr(join_key_expr, "true AS is_employee")
        persons = self["persons"].selectExpr(
            join_key_expr, "first_name", "last_name", "true AS is_person"
        )
        joined = sales_people.join(employees, "sales_person_id", "left").join(
            persons, "sales_person_id", "left"
        )
        return joined.withColumns(
            {
                column: expr(f"if(is_employee, {column}, NULL)")
                for column in ("first_name", "last_name")
            }
        )

    def with_places(self, sales_people: DataFrame) -> DataFrame:
        """Add each salesperson's territory and country, with ``has_territory`` and ``has_country`` match flags."""
        territories = self["sales_territories"].withColumn("has_territory", lit(True))
        countries = self["country_regions"].withColumn("has_country", lit(True))
        territory_lookup = territories.join(
            broadcast(countries), "country_region_code", "left"
        )
        return sales_people.join(broadcast(territory_lookup), "territory_id", "left")
