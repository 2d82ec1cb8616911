"""Keeping the customer dimension and the order fact current by merging
later export batches instead of rebuilding them.

The stored tables keep the columns the survivor rule orders by (for
customers the raw segment and ``exported_at``, for orders the full timestamp,
the raw coupon and ``loaded_at``); the published views derive the dimension
and fact columns from them. Whatever the cutoff and however the later rows
are split into batches, the final table equals the one built from all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.calendar import micros_since_epoch, timestamp_from_micros
from storelens.operators.merge import KeyedTable
from storelens.plans.model import (
    DIM_CUSTOMERS_COLUMNS,
    FACT_ORDERS_COLUMNS,
    UNKNOWN_SEGMENT,
    dedupe_customers,
    dedupe_orders,
    finish_orders,
    standardise_customers,
)

def customers_view(stored: DataFrame) -> DataFrame:
    """Dimension columns of a stored customer table."""
    return stored.withColumn(
        "customer_segment", F.coalesce(F.col("customer_segment"), F.lit(UNKNOWN_SEGMENT))
    ).select(*DIM_CUSTOMERS_COLUMNS)


def orders_view(stored: DataFrame) -> DataFrame:
    """Fact columns of a stored order table."""
    return finish_orders(stored).select(*FACT_ORDERS_COLUMNS)


def split_by_time(rows: DataFrame, column: str, cutoff, batches: int) -> tuple[DataFrame, list[DataFrame]]:
    """Rows up to ``cutoff`` and the later rows cut into ``batches`` time
    ranges (rows with a NULL time join the last batch). Range edges come from
    approximate quantiles of the later times; every row lands in exactly one
    batch whatever the edges are."""
    t = F.col(column)
    initial = rows.where(t <= F.lit(cutoff))
    later = rows.where(~(t <= F.lit(cutoff)) | t.isNull())
    if batches == 1:
        return initial, [later]
    edges = later.select(micros_since_epoch(t).alias("_t")).approxQuantile(
        "_t", [i / batches for i in range(1, batches)], 0.001
    )
    parts = []
    lower = None
    for edge in [*edges, None]:
        micros = micros_since_epoch(t)
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (micros > F.lit(int(lower)))
        if edge is not None:
            cond = cond & (micros <= F.lit(int(edge)))
        else:
            cond = cond | t.isNull()
        parts.append(later.where(cond))
        lower = edge if edge is not None else lower
    return initial, parts


def upsert_customers(
    spark: SparkSession,
    raw_customers: DataFrame,
    table_dir: str,
    cutoff,
    batches: int = 3,
) -> DataFrame:
    """Build the stored customer table from rows exported up to ``cutoff``,
    merge the later rows batch by batch (the last batch twice, as a replay
    would), and return the customer dimension read back from storage."""
    rows = standardise_customers(raw_customers)
    initial, later = split_by_time(rows, "exported_at", cutoff, batches)
    table = KeyedTable(spark, table_dir, rows.schema, "customer_id")
    for batch in [initial, *later, later[-1]]:
        table.merge(batch, dedupe_customers)
    return customers_view(table.read())


def upsert_orders(
    spark: SparkSession,
    raw_orders: DataFrame,
    table_dir: str,
    cutoff,
    batches: int = 3,
) -> DataFrame:
    """Build the stored order table from rows loaded up to ``cutoff``, merge
    the later rows batch by batch (the last batch twice), and return the order
    fact read back from storage."""
    initial, later = split_by_time(raw_orders, "loaded_at", cutoff, batches)
    table = KeyedTable(spark, table_dir, raw_orders.schema, "order_id")
    for batch in [initial, *later, later[-1]]:
        table.merge(batch, dedupe_orders)
    return orders_view(table.read())


def median_time(rows: DataFrame, column: str):
    """A cutoff in the middle of the export: the approximate median of
    ``column`` (as a timestamp literal)."""
    (m,) = rows.select(micros_since_epoch(column).alias("_t")).approxQuantile("_t", [0.5], 0.001)
    return timestamp_from_micros(int(m))
