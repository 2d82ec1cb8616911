"""Validating order lines as they stream in.

Two streaming queries read the same landing folder: one keeps the lines that
pass the rule, one the lines that fail it (non-positive quantity or unit
price; a NULL test passes). Each writes to a Parquet file sink, whose commit
log makes the output exactly-once: a restart from the checkpoint neither loses
nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.model import invalid_order_item
from storelens.sources.schemas import RAW_ORDER_ITEMS


def item_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_ORDER_ITEMS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def validate_items(
    spark: SparkSession,
    landing_dir: str,
    valid_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Route every streamed line to exactly one sink and run until the landing
    folder is drained. Returns the valid sink as a batch table."""
    lines = item_stream(spark, landing_dir, files_per_batch)
    bad = invalid_order_item()
    queries = [
        lines.where(~bad).writeStream.format("parquet").option("path", valid_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/valid").trigger(availableNow=True).start(),
        lines.where(bad).writeStream.format("parquet").option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(RAW_ORDER_ITEMS).parquet(valid_dir)
