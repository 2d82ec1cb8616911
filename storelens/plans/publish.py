"""Loading the exports and publishing the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.exports import Exports
from storelens.sources.schemas import EXPORTS
from storelens.sources.sinks import write_table
from storelens.plans.model import MODEL_TABLES, StarModel, StoredModel, invalid_product

#: Order in which the star schema's tables are written.
STAR_TABLES = [
    "fact_orders",
    "fact_order_items",
    "fact_marketing_campaigns",
    "fact_website_traffic",
    "fact_support_tickets",
    "dim_customers",
    "dim_products",
    "dim_channel",
    "dim_date",
    "quarantine_order_items",
    "quarantine_products",
    "orphan_order_items",
    "orphan_tickets",
]


def load_raw_exports(spark: SparkSession, exports: Exports, staging_dir: str | None = None) -> DataFrame:
    """Read every export with its declared schema (failing on a missing or
    mistyped column) and report its rows and columns. With ``staging_dir``
    the typed tables are also staged there and the counts are read back."""
    rows = []
    for name in EXPORTS:
        df = exports.table(name)
        if staging_dir is not None:
            count = write_table(df, staging_dir, name)
        else:
            count = df.count()
        rows.append((name, count, len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def build_star_schema(m: StarModel, output_dir: str) -> DataFrame:
    """Clean the exports in order, write the five facts, four dimensions and
    the quarantine and orphan tables under ``output_dir`` (replacing earlier
    versions), and report each table's row count as read back from storage.

    The order fact is written first and later tables that depend on it (the
    orphan copies) read the stored version, so deduplication runs once.
    """
    spark = m.spark
    tables = m.tables()
    counts = []
    stored: dict[str, DataFrame] = {}
    for name in STAR_TABLES:
        df = tables[name]
        if name == "orphan_order_items":
            df = stored["fact_order_items"].join(stored["fact_orders"].select("order_id"), "order_id", "left_anti")
        elif name == "orphan_tickets":
            df = (
                stored["fact_support_tickets"]
                .where(F.col("order_id").isNotNull())
                .join(stored["fact_orders"].select("order_id"), "order_id", "left_anti")
                .select(*tables["orphan_tickets"].columns)
            )
        elif name == "quarantine_products":
            df = stored["dim_products"].where(invalid_product())
        counts.append((name, write_table(df, output_dir, name)))
        stored[name] = spark.read.parquet(f"{output_dir.rstrip('/')}/{name}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def store_tables(m: StarModel, output_dir: str, names: Sequence[str]) -> StarModel:
    """Write the tables ``names`` of ``m`` under ``output_dir`` and return a
    model that reads these from there and all others as before."""
    out = StarModel(m.exports)
    for name in names:
        path = f"{output_dir.rstrip('/')}/{name}"
        getattr(m, name).write.parquet(path)
        setattr(out, name, m.spark.read.parquet(path))
    return out


def store_model(m: StarModel, output_dir: str) -> StoredModel:
    """Write the facts and dimensions of ``m`` under ``output_dir`` and
    return the model read back from them. Jobs that read a fact several
    times (one aggregation per fact and grouping) then scan the stored,
    deduplicated table instead of repeating the cleaning in every branch."""
    tables = m.tables()
    for name in MODEL_TABLES:
        tables[name].write.mode("overwrite").format("parquet").save(f"{output_dir.rstrip('/')}/{name}")
    return StoredModel(m.spark, output_dir)
