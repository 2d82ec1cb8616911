"""The published star schema kept current from later order and customer exports.

A refresh merges the new rows into the stored orders and customers by key and
carries the change on to the tables derived from them: lines and tickets leave
the orphan tables once their order arrives, and the calendar grows with the
dates. Lines, products, campaigns, traffic and tickets come from exports of
their own; they and the rows quarantined from them stay as published.

However the later rows are split into batches, the tables end up equal to a
star schema built from all rows at once, and a batch applied again changes
nothing. Cost follows the batch: only the hash buckets that its keys fall in are
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.operators.merge import KeyedTable, Snapshot, computed_once
from storelens.plans.incremental import customers_view, orders_view, split_by_time
from storelens.plans.model import (
    ORDER_ITEM_COLUMNS,
    TICKET_COLUMNS,
    StarModel,
    StoredModel,
    dedupe_customers,
    dedupe_orders,
    standardise_customers,
)
from storelens.plans.publish import STAR_TABLES
from storelens.sources.exports import Exports
from storelens.sources.schemas import EXPORTS, RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_TICKETS
from storelens.sources.sinks import write_table

DATES = "date date, year int, month_number int, month_name string"


class PublishedStar:
    """The star schema in a folder. Orders and customers are stored with the
    columns that decide which row of a key survives; ``tables`` gives the
    published columns, and ``model`` what reports and measures run on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.orders = self._keyed("fact_orders", RAW_ORDERS, "order_id")
        self.customers = self._keyed("dim_customers", RAW_CUSTOMERS, "customer_id")
        self.orphan_items = self._keyed("orphan_order_items", _only(RAW_ORDER_ITEMS, ORDER_ITEM_COLUMNS), "order_id")
        self.orphan_tickets = self._keyed("orphan_tickets", _only(RAW_TICKETS, TICKET_COLUMNS), "order_id")
        self.dates = self._keyed("dim_date", StructType.fromDDL(DATES), "date", buckets=1)
        self.changing = {
            "fact_orders": (self.orders, orders_view),
            "dim_customers": (self.customers, customers_view),
            "orphan_order_items": (self.orphan_items, lambda rows: rows),
            "orphan_tickets": (self.orphan_tickets, lambda rows: rows),
            "dim_date": (self.dates, lambda rows: rows),
        }
        self.row_counts: dict[str, int] = {}  # of the other tables, counted when they were published

    def _keyed(self, name: str, schema: StructType, key: str, buckets: int | None = None) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, buckets)

    def publish(self, exports: Exports) -> None:
        """Build every table from ``exports``."""
        source, written = StarModel(exports), StoredModel(self.spark, self.folder)
        for name in STAR_TABLES:
            if name not in self.changing:
                # Invalid products are copied from the product table, which is stored by then.
                rows = getattr(written if name == "quarantine_products" else source, name)
                self.row_counts[name] = write_table(rows, self.folder, name)
        self.orders.replace(dedupe_orders(exports.orders))
        self.customers.replace(dedupe_customers(standardise_customers(exports.customers)))
        stored = self.model()
        self.orphan_items.replace(stored.orphan_order_items)
        self.orphan_tickets.replace(stored.orphan_tickets)
        self.dates.replace(stored.dim_date)

    def refresh(self, orders: DataFrame | None = None, customers: DataFrame | None = None) -> None:
        """Apply later rows of the order and customer exports. A refresh that was
        stopped is completed by applying its batch again."""
        if customers is not None:
            self.customers.merge(standardise_customers(customers), dedupe_customers)
        if orders is not None:
            with computed_once(orders):
                self.orders.merge(orders, dedupe_orders)
                self.orphan_items.remove(orders)
                self.orphan_tickets.remove(orders)
            self.dates.replace(self.model().dim_date)

    def model(self) -> StoredModel:
        """The current tables as a star model."""
        stored = StoredModel(self.spark, self.folder)
        stored.fact_orders, stored.dim_customers = self.table("fact_orders"), self.table("dim_customers")
        return stored

    def state(self) -> dict[str, Snapshot]:
        """Snapshots of the tables that refreshes change, to compare with later."""
        return {name: stored.snapshot() for name, (stored, _) in self.changing.items()}

    def table(self, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        """A published table, now or as of ``snapshot``."""
        if name not in self.changing:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        stored, view = self.changing[name]
        return view(stored.read(snapshot))

    def changes(self, before: dict[str, Snapshot]) -> DataFrame:
        """Per table, its rows in the state ``before`` and now, and how many whole
        rows were added and removed. Only buckets that were rewritten are compared,
        and the rows now follow from those before and the difference."""
        rows, now = [], self.state()
        for name in STAR_TABLES:
            old, new = before.get(name), now.get(name)
            added = removed = 0
            if old != new:
                left = self.table(name, {b: v for b, v in old.items() if new.get(b) != v})
                right = self.table(name, {b: v for b, v in new.items() if old.get(b) != v})
                added, removed = _difference(left, right)
            count = self.row_counts[name] if name in self.row_counts else self.table(name, old).count()
            rows.append((name, count, count + added - removed, added, removed))
        return self.spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"
        )


def _only(schema: StructType, columns: list[str]) -> StructType:
    return StructType([schema[c] for c in columns])


def _difference(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows ``new`` has beyond ``old`` and the reverse, as multisets."""
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    surplus = both.groupBy(*old.columns).agg(F.sum("_n").alias("_n"))
    total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0))
    return tuple(surplus.agg(total(F.col("_n")), total(-F.col("_n"))).first())


def refresh_star_schema(spark: SparkSession, exports: Exports, folder: str, cutoff: str, batches: int = 1) -> DataFrame:
    """Publish the star schema from the rows exported up to ``cutoff``, apply the
    later orders and customers in ``batches`` and report what changed."""
    time = F.lit(cutoff).cast("timestamp_ntz")
    orders, later_orders = split_by_time(exports.orders, "loaded_at", time, batches)
    customers, later_customers = split_by_time(exports.customers, "exported_at", time, batches)
    first = {name: exports.table(name) for name in EXPORTS} | {"raw_orders": orders, "raw_customers": customers}
    star = PublishedStar(spark, folder)
    star.publish(Exports.from_frames(spark, first))
    before = star.state()
    for batch in zip(later_orders, later_customers, strict=True):
        star.refresh(*batch)
    return star.changes(before)
