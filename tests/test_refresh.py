"""Refreshing the published star schema equals building it anew from all rows."""

import pytest

from builders import customer, item, order, product, ticket
from compare import compare_rows
from storelens.plans.model import StarModel, model_from_exports
from storelens.plans.refresh import PublishedStar, refresh_star_schema
from storelens.plans.reports import revenue_by_year
from storelens.sources.exports import Exports
from storelens.sources.schemas import EXPORTS


def rows(df):
    return [tuple(r) for r in df.collect()]


def assert_equal_to_rebuild(star, exports):
    for name, table in StarModel(exports).tables().items():
        assert not compare_rows(rows(star.table(name).select(*table.columns)), rows(table)), name


@pytest.mark.parametrize(("cutoff", "batches"), [("2024-06-30 00:00:00", 2), ("1999-01-01 00:00:00", 1)])
def test_any_cutoff_and_split_equal_a_rebuild(spark, data_dir, tmp_path, cutoff, batches):
    exports = Exports(spark, f"{data_dir}/odd")
    changes = refresh_star_schema(spark, exports, str(tmp_path), cutoff, batches).collect()
    star = PublishedStar(spark, str(tmp_path))
    assert_equal_to_rebuild(star, exports)
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in changes)
    by_name = {r.table_name: r for r in changes}
    assert by_name["fact_orders"].rows_added > 0 and by_name["orphan_order_items"].rows_removed > 0
    assert by_name["dim_products"].rows_added == by_name["quarantine_order_items"].rows_removed == 0
    # Reports run on the published tables.
    want = revenue_by_year(model_from_exports(spark, f"{data_dir}/odd"))
    assert not compare_rows(rows(revenue_by_year(star.model())), rows(want))


def test_lines_and_tickets_leave_the_orphans_and_repeats_change_nothing(spark, tmp_path):
    tables = {
        "raw_customers": [customer("A")],
        "raw_products": [product(1)],
        "raw_orders": [order(1, "A", "2024-01-05 10:00:00")],
        "raw_order_items": [item(1, 1), item(2, 1), item(2, 1), item(3, 1), item(None, 1), item(2, 1, qty=0)],
        "raw_tickets": [ticket(1, 2), ticket(2, 3), ticket(3, None)],
    }
    frames = {name: spark.createDataFrame(data, EXPORTS[name]) for name, data in tables.items()}
    star = PublishedStar(spark, str(tmp_path))
    star.publish(Exports.from_frames(spark, frames))
    before = star.state()
    later = [order(2, "B", "2025-03-01 10:00:00"), order(1, "A", "2024-01-05 11:00:00", status="Returned")]
    computed = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    new = {"raw_orders": spark.createDataFrame(later, EXPORTS["raw_orders"]).mapInArrow(counted, EXPORTS["raw_orders"]),
           "raw_customers": spark.createDataFrame([customer("B"), customer("A", segment="VIP", signup="2023-01-01")], EXPORTS["raw_customers"])}
    star.refresh(new["raw_orders"], new["raw_customers"])
    assert computed.value == len(later)  # once for the orders and both orphan tables
    changes = {r.table_name: tuple(r)[1:] for r in star.changes(before).collect()}
    assert not compare_rows(rows(PublishedStar(spark, str(tmp_path)).changes(before)), rows(star.changes(before)))
    assert all(r.rows_after == star.table(r.table_name).count() for r in star.changes(before).collect())
    assert changes["fact_orders"] == (1, 2, 2, 1) and changes["dim_customers"] == (1, 2, 2, 1)
    assert changes["orphan_order_items"] == (4, 2, 0, 2) and changes["orphan_tickets"] == (2, 1, 0, 1)
    assert changes["dim_date"] == (366, 731, 365, 0) and changes["quarantine_order_items"] == (1, 1, 0, 0)
    assert_equal_to_rebuild(star, Exports.from_frames(spark, {n: f.unionByName(new[n]) if n in new else f for n, f in frames.items()}))
    after = star.state()
    star.refresh(new["raw_orders"], new["raw_customers"])
    assert star.state() == after
