"""Materialise the sales report as a stored table and update it with incremental upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, isnull, when, xxhash64

from rollbook.operators.conform import stack_by_name
from rollbook.plans.sales.report import build_sales_report
from rollbook.plans.sales.tables import SalesTables
from rollbook.sources.stored_table import StoredTable
from rollbook.workspace import spill

INCREMENTAL_TABLES = ("order_lines", "order_headers")
WATERMARK_KEY = "read_so_far"
_ORDER_KEY = ["sales_order_id"]


def merge_report(tables: SalesTables, report: StoredTable) -> int:
    """Merge source changes into the stored report and return its new version number.

    The first run is a full load. Later runs rebuild only the orders whose lines or header have changed, detected by
    a per-order fingerprint that is committed atomically with the rows. Unlike a ``modified_at`` watermark, this also
    detects rows that are backdated, future-dated, moved or deleted.
    Changes to the other eight tables are not tracked and require a full rebuild into a new report.
    """
    current_hashes = _hash_orders(tables)
    if not report.exists():
        report.replace(build_sales_report(tables), **{WATERMARK_KEY: current_hashes})
    else:
        comparison = current_hashes.join(
            report.read(WATERMARK_KEY).toDF(*_ORDER_KEY, "before"), _ORDER_KEY, "full"
        )
        changed_orders = spill(
            comparison.where("NOT fingerprint <=> before").drop("before"),
            "changed-orders",
        )
        changed_tables = tables.replacing(
            order_lines=spill(
                tables["order_lines"].join(changed_orders, _ORDER_KEY, "left_semi"),
                "changed-lines",
            ),
            order_headers=tables["order_headers"].join(
                changed_orders, _ORDER_KEY, "left_semi"
            ),
        )
        report.upsert(
            build_sales_report(changed_tables),
            _ORDER_KEY,
            cleared=changed_orders,
            **{WATERMARK_KEY: changed_orders.dropna()}
        )
    return report.version().number


def get_changes_since(report: StoredTable, version: int) -> DataFrame:
    """Add each report row's ``merge_action`` since ``version``: inserted, updated (new order total) or unchanged."""
    previous = report.read(number=version).selectExpr(
        "sales_order_detail_id",
        "sales_order_total AS earlier_total",
        "true AS was_reported",
    )
    action = (
        when(isnull("was_reported"), "inserted")
        .when(col("sales_order_total").eqNullSafe(col("earlier_total")), "unchanged")
        .otherwise("updated")
    )
    comparison = report.read().join(previous, "sales_order_detail_id", "left")
    return comparison.withColumn("merge_action", action).drop(
        "earlier_total", "was_reported"
    )


def _hash_orders(tables: SalesTables) -> DataFrame:
    """Compute one hash per order over its header and lines. Map-side aggregation avoids skew from very large orders."""

    def hash_rows(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return df.select(
            *_ORDER_KEY,
            xxhash64(*df.columns, *map(isnull, df.columns)).alias("row_hash")
        )

    row_hashes = stack_by_name(
        [hash_rows(tables[name]) for name in INCREMENTAL_TABLES]
    ).dropna()
    return row_hashes.groupBy(*_ORDER_KEY).agg(bit_xor("row_hash").alias("fingerprint"))
