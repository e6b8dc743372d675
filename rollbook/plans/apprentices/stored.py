"""Persistent tables that are updated incrementally as deliveries arrive.

Each write is atomic and idempotent, so an interrupted run can safely be restarted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rollbook.operators.history import greatest_per_key
from rollbook.operators.joins import lookup_join
from rollbook.plans.apprentices.layout import DELIVERY_COLUMNS, RECORD_COLUMNS
from rollbook.plans.apprentices.records import report_year, cast_records
from rollbook.sources.stored_table import StoredTable
from rollbook.workspace import spill

# An apprentice's current record is the one that sorts highest by these columns, in this order.
CURRENT_RECORD_PRECEDENCE = (
    "fiscal_year",
    "delivered_at",
    "exit_date",
    "start_date",
    "apprentice_status_code",
    "program_number",
    "occupation",
    "state",
)


def get_latest_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return the rows from each file's latest delivery."""
    return _filter_by_deliveries(raw_df, _latest_delivery_times(raw_df))


def load_by_year(raw_df: DataFrame, table: StoredTable) -> None:
    """Overwrite the table with the typed rows, partitioned by ``year``."""
    table.replace(
        _cast_deliveries(raw_df).withColumn("year", report_year()),
        partition_by=["year"],
    )


def reload_year(raw_df: DataFrame, table: StoredTable, year: int | None) -> None:
    """Overwrite one year's partition (the null partition for ``None``) from the input. Other partitions are untouched."""
    predicate = "year IS NULL" if year is None else f"year <=> {int(year)}"
    table.replace_where(
        predicate,
        _cast_deliveries(raw_df).withColumn("year", report_year()).where(predicate),
    )


def merge_deliveries(raw_df: DataFrame, table: StoredTable) -> None:
    """Replace each file's stored rows with its latest delivery. Deliveries no newer than the stored one are ignored."""
    latest = _latest_delivery_times(raw_df)
    if table.exists():
        existing = _latest_delivery_times(table.read()).toDF("source_file", "stored_at")
        latest = latest.join(existing, "source_file", "left").where(
            "stored_at IS NULL OR delivered_at > stored_at"
        )
    table.upsert(
        _cast_deliveries(_filter_by_deliveries(raw_df, latest)),
        ["source_file"],
        list_keys=True,
    )


def upsert_current(raw_df: DataFrame, table: StoredTable) -> None:
    """Upsert each apprentice's current record. Updates require higher precedence, so stale late arrivals are ignored."""
    keys = ["apprentice_number"]
    records = cast_records(raw_df, *keys, *CURRENT_RECORD_PRECEDENCE).dropna(
        subset=keys
    )
    updates = greatest_per_key(records, keys, CURRENT_RECORD_PRECEDENCE)
    if table.exists():
        precedence = struct(*CURRENT_RECORD_PRECEDENCE)
        existing = table.read().select(*keys, precedence.alias("stored"))
        joined = updates.join(existing, keys, "left")
        updates = joined.where(
            col("stored").isNull() | (precedence > col("stored"))
        ).drop("stored")
    table.upsert(updates, keys)


def _filter_by_deliveries(raw_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Semi-join on the deliveries, spilling them first so Spark does not overestimate their size and shuffle every row."""
    delivery_keys = spill(deliveries.select(*DELIVERY_COLUMNS), "chosen-deliveries")
    return lookup_join(raw_df, delivery_keys, DELIVERY_COLUMNS, "left_semi")


def _cast_deliveries(raw_df: DataFrame) -> DataFrame:
    return cast_records(raw_df, *RECORD_COLUMNS, *DELIVERY_COLUMNS)


def _latest_delivery_times(df: DataFrame) -> DataFrame:
    return df.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
