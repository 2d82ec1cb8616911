"""Streaming jobs over the order export.

Orders arrive as files in a landing folder (any number of rows per file, in
load order). Progress is checkpointed by Structured Streaming, so a job that
is stopped and started again with the same checkpoint folder resumes after
the last committed micro-batch; the sinks are written so that a replayed
micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.calendar import month_label
from storelens.functions.status import CANCELLED
from storelens.operators.merge import KeyedTable
from storelens.plans.incremental import orders_view
from storelens.plans.model import dedupe_orders
from storelens.sources.schemas import RAW_ORDERS


def order_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def ingest_orders(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the order stream until the landing folder is drained, upserting
    each micro-batch into the order table at ``table_dir`` by order_id under
    the order-fact rule (latest order timestamp, fixed tie order). Late rows
    are never dropped: there is no watermark, the merge decides by the rule.
    Returns the order fact read back from the table.

    A micro-batch takes all files that have landed, unless ``files_per_batch``
    limits it. Order ids of any batch fall in most buckets of the table, so a
    merge for each file would rewrite the table as often as there are files."""

    table = KeyedTable(spark, table_dir, RAW_ORDERS, "order_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, dedupe_orders)

    query = (
        order_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return orders_view(table.read())


def maintain_monthly_revenue(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Take in the order stream until drained, then publish live revenue and
    order count per month of the merged orders. An order counts once, by its
    surviving row, and a cancelled order leaves its month. ``table_dir`` holds
    the merged orders and the monthly table, whose last snapshot stays readable
    until the new one is complete."""
    orders = ingest_orders(spark, landing_dir, f"{table_dir}/orders", checkpoint_dir, files_per_batch)
    monthly = monthly_revenue_batch(orders)
    months = KeyedTable(spark, f"{table_dir}/months", monthly.schema, "order_month", buckets=1)
    months.replace(monthly)
    return months.read()


def monthly_revenue_batch(fact_orders: DataFrame) -> DataFrame:
    """The same monthly figures computed in batch over the order fact."""
    live = fact_orders.where((F.col("order_status") != F.lit(CANCELLED)))
    return live.groupBy(month_label("order_date").alias("order_month")).agg(
        F.sum("order_total").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("order_count")
    )
