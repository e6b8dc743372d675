"""Order totals from streams of order lines and order headers."""

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.conform import stack_by_name
from rollbook.operators.joins import salted_join
from rollbook.plans.sales.tables import SalesTables, order_status
from rollbook.sources.stored_table import StoredTable
from rollbook.streaming.sink import StreamOptions, upsert_aggregate_stream


def order_totals(
    tables: SalesTables,
    hot_product_ids: Sequence[int],
    totals_table: StoredTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain each order's reported total. In ``tables``, lines and headers are streams and the rest are static.

    A stream-stream join would have to keep every line in state indefinitely, since a header may arrive at any time.
    Aggregating the union of both streams keeps a single state row per order instead, and an order
    is emitted as soon as it has both a header and a line.

    Stateful streams run without adaptive query execution, so the product join salts ``hot_product_ids`` to handle skew.
    """
    lines_df = tables["order_lines"]
    products_df = tables.classified_products.select("product_id")
    lines_df = salted_join(
        lines_df,
        products_df,
        "product_id",
        "sales_order_detail_id",
        hot_product_ids,
        "left_semi",
    )
    events_df = stack_by_name(
        [
            lines_df.selectExpr("sales_order_id", "line_total", "false AS is_header"),
            tables["order_headers"].selectExpr(
                "sales_order_id", "order_date", "status_code", "true AS is_header"
            ),
        ]
    )
    orders_df = events_df.groupBy("sales_order_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("is_header", "order_date", "status_code")
        ),
        count_if(~col("is_header")).alias("line_count"),
        F.sum("line_total").alias("sales_order_total"),
    )
    matched_df = orders_df.where("is_header AND line_count > 0").select(
        "sales_order_id",
        "order_date",
        order_status(),
        "line_count",
        "sales_order_total",
    )
    return upsert_aggregate_stream(
        matched_df, totals_table, ["sales_order_id"], options
    )
