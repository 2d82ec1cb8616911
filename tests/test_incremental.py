"""Merging batches of orders into a stored table."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from builders import order
from storelens.operators.merge import SNAPSHOT, KeyedTable
from storelens.plans.model import dedupe_orders
from storelens.sources.schemas import RAW_ORDERS
from storelens.streaming.orders import ingest_orders, maintain_monthly_revenue

FIRST = [
    order(1, "C1", "2024-01-01 10:00:00", total=10),
    order(2, "C2", "2024-01-02 10:00:00", total=20),
]
SECOND = [
    order(1, "C1", "2024-01-03 10:00:00", status="Cancelled", total=11),
    order(2, "C2", "2024-01-01 09:00:00", total=99),
    order(3, "C3", "2024-01-04 10:00:00", total=30),
]


@pytest.fixture
def orders(spark, tmp_path):
    """An empty stored table with functions that merge rows into it and read it."""
    table = KeyedTable(spark, str(tmp_path / "orders"), RAW_ORDERS, "order_id", buckets=8)

    def frame(rows):
        return spark.createDataFrame(rows, RAW_ORDERS)

    return SimpleNamespace(
        table=table,
        frame=frame,
        merge=lambda rows: table.merge(frame(rows), dedupe_orders),
        stored=lambda: sorted((r["order_id"], r["order_status"], int(r["order_total"])) for r in table.read().collect()),
        files=lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")},
    )


AFTER_BOTH = [(1, "Cancelled", 11), (2, "Delivered", 20), (3, "Delivered", 30)]


def test_one_stored_row_per_order_whatever_batch_brought_it(orders):
    assert orders.stored() == []
    for batch in (FIRST, SECOND, SECOND, FIRST):
        orders.merge(batch)
    assert orders.stored() == AFTER_BOTH


def test_repeated_batch_leaves_the_table_as_it_was(orders):
    orders.merge(FIRST)
    orders.merge(SECOND)
    snapshot = orders.table.snapshot()
    orders.merge(SECOND)
    orders.merge([])
    assert orders.table.snapshot() == snapshot


def test_merge_reads_its_batch_and_the_stored_rows_once(spark, orders):
    computed = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    for done, batch in enumerate((FIRST, SECOND, FIRST), 1):
        asked, read = [], KeyedTable.read
        orders.table.read = lambda snapshot, asked=asked: asked.extend(snapshot.items()) or read(orders.table, snapshot)
        orders.table.merge(orders.frame(batch).mapInArrow(counted, RAW_ORDERS), dedupe_orders)
        del orders.table.read
        assert computed.value == sum(map(len, (FIRST, SECOND, FIRST)[:done]))
    assert asked and len(asked) == len(set(asked))
    assert orders.stored() == AFTER_BOTH


def test_snapshot_without_digests_stays_usable(orders):
    orders.merge([])
    assert orders.table.snapshot() == {}
    orders.merge(FIRST)
    orders.merge(SECOND)
    current = orders.table.snapshot()
    plain = orders.table.spark.createDataFrame([(*folder, 8) for folder in current.items()], SNAPSHOT)
    plain.coalesce(1).write.parquet(f"{orders.table.path}/snapshot=9")
    orders.merge(SECOND)
    assert orders.table.snapshot() == current and orders.stored() == AFTER_BOTH


def test_stop_inside_a_merge_loses_no_order(orders):
    orders.merge(FIRST)
    before = orders.stored()
    fails = orders.frame(SECOND).repartition(3, "order_id").withColumn(
        "customer_id", F.when(F.col("order_id") == 3, F.raise_error(F.lit("stopped")).cast("string"))
        .otherwise(F.col("customer_id"))
    )
    with pytest.raises(Exception, match="stopped"):
        orders.table.merge(fails, dedupe_orders)
    assert orders.stored() == before
    # Buckets written by a merge that stopped before its snapshot was finished count for nothing.
    orders.frame(SECOND).write.parquet(f"{orders.table.path}/rows=7/bucket=1")
    orders.table.spark.createDataFrame([(1, 7, 8)], SNAPSHOT).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{orders.table.path}/snapshot=7")
    assert orders.stored() == before
    orders.merge(SECOND)
    assert orders.stored() == AFTER_BOTH


def test_merge_rewrites_only_the_buckets_of_its_batch(orders):
    orders.merge([order(i, "C1", "2024-01-01 10:00:00", total=i) for i in range(50)])
    before, files = orders.table.snapshot(), orders.files()
    orders.merge([order(7, "C1", "2024-01-02 10:00:00", total=70)])
    after = orders.table.snapshot()
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    assert files.items() <= orders.files().items()
    assert [t for i, _, t in orders.stored() if i == 7] == [70] and len(orders.stored()) == 50
    # An earlier snapshot stays readable.
    assert orders.table.read(before).where("order_id = 7").first()["order_total"] == 7


def test_removed_and_replaced_rows(orders):
    orders.merge([*FIRST, *SECOND])
    orders.table.remove(orders.frame(SECOND[1:]))
    assert orders.stored() == AFTER_BOTH[:1]
    orders.table.remove(orders.frame(SECOND))
    assert orders.stored() == []
    orders.table.replace(orders.frame(FIRST))
    assert orders.stored() == [(1, "Delivered", 10), (2, "Delivered", 20)]


def test_stream_merges_once_however_many_files_have_landed(spark, orders, tmp_path):
    landing = str(tmp_path / "landing")
    for batch in (FIRST, SECOND, FIRST):
        orders.frame(batch).coalesce(1).write.mode("append").parquet(landing)
    ways = {"whole": None, "by-file": 1}
    found = {
        name: sorted(map(tuple, ingest_orders(spark, landing, str(tmp_path / name), str(tmp_path / f"{name}-progress"), files).collect()))
        for name, files in ways.items()
    }
    assert found["whole"] == found["by-file"] and len(found["whole"]) == 3
    assert [len(list(tmp_path.glob(f"{name}/rows=*"))) for name in ways] == [1, 3]


def test_merge_stores_a_value_that_moved_to_another_column(orders):
    first = dict(zip(RAW_ORDERS.names, order(1, "C1", "2024-01-01 10:00:00", total=10), strict=True))
    for coupon, payment in (("A", None), (None, "A")):
        orders.table.replace(orders.frame([tuple((first | {"coupon_code": coupon, "payment_method": payment}).values())]))
        assert orders.table.read().select("coupon_code", "payment_method").first() == (coupon, payment)


def test_monthly_revenue_takes_in_all_landed_files_at_once(spark, orders, tmp_path):
    landing, out = str(tmp_path / "landing"), tmp_path / "revenue"
    for batch in (FIRST, SECOND):
        orders.frame(batch).coalesce(1).write.mode("append").parquet(landing)
    monthly = maintain_monthly_revenue(spark, landing, str(out), str(tmp_path / "progress"))
    assert [tuple(row) for row in monthly.collect()] == [("2024-01", 50, 2)]
    assert len(list(out.glob("orders/rows=*"))) == 1
