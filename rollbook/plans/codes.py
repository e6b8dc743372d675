"""Detection of unmapped codes. The apprenticeship reports pass them through; the sales report shows null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from rollbook.functions.labels import Labels
from rollbook.functions.text import to_text
from rollbook.operators.conform import stack_by_name
from rollbook.plans.apprentices.layout import RECORD_LABELS
from rollbook.plans.sales.tables import (
    ORDER_STATUS_LABELS,
    PRODUCT_LABELS,
    SalesTables,
    product_code,
)


def find_unmapped_codes(records: DataFrame, sales: SalesTables) -> DataFrame:
    """Count rows per ``code_column`` and non-null code that has no label. Each table is scanned once."""
    unmapped_dfs = [
        _unpivot_unmapped_codes(
            records,
            {name: (col(name), labels) for name, labels in RECORD_LABELS.items()},
        ),
        _unpivot_unmapped_codes(
            sales["order_headers"],
            {"status_code": (col("status_code"), ORDER_STATUS_LABELS)},
        ),
        _unpivot_unmapped_codes(
            sales["products"],
            {
                f"{kind}_code": (product_code(kind), labels)
                for kind, labels in PRODUCT_LABELS.items()
            },
        ),
    ]
    return (
        stack_by_name(unmapped_dfs)
        .groupBy("code_column", "code")
        .agg(count("*").alias("row_count"))
    )


def _unpivot_unmapped_codes(
    df: DataFrame, mappings: dict[str, tuple[Column, Labels]]
) -> DataFrame:
    unmapped = (
        when(~code.isin(*labels), to_text(code)).alias(name)
        for name, (code, labels) in mappings.items()
    )
    return df.select(*unmapped).unpivot([], None, "code_column", "code").dropna()
