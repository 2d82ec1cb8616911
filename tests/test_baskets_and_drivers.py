"""Pairs inside baskets, and revenue differences split into parts."""

from collections import Counter
from itertools import combinations

from pytest import approx

from builders import item, model, order, product
from storelens.plans.baskets import product_pairs, products_bought_together
from storelens.plans.drivers import revenue_bridge_by_year, revenue_growth_drivers
from storelens.plans.model import model_from_exports


def test_large_baskets_lose_and_repeat_no_pair(spark):
    orders = {1: range(40), 2: range(5, 12), 3: [7], 4: [3, 9]}
    items = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id long, product_id long")
    expected = Counter((o, a, b) for o, products in orders.items() for a, b in combinations(products, 2))
    for block in (1, 3, 1000):
        assert Counter(tuple(row) for row in product_pairs(items, block).collect()) == expected


def test_baskets_ignore_repeats_returns_and_unknown_products(spark):
    m = model(
        spark,
        raw_products=[product(1), product(2, category="Books"), product(3)],
        raw_orders=[order(1, "A", "2024-01-01"), order(2, "A", "2024-01-02"), order(3, "B", "2024-01-03", status="Returned"),
                    order(4, "B", "2024-01-04", status=None), order(5, "B", "2024-01-05")],
        raw_order_items=[item(1, 1), item(1, 1, qty=4), item(1, 2), item(2, 1), item(3, 1), item(3, 3), item(4, 2), item(4, 3), item(5, 99), item(9, 1), item(9, 2)],
    )
    assert [tuple(row) for row in products_bought_together(m).collect()] == [(1, 2, "Toys", "Books", 1, 2, 1, 1.0)]


def test_bridge_counts_each_order_once(spark):
    m = model(
        spark,
        raw_orders=[order(1, "A", "2023-05-01", total=30), order(2, "A", "2024-05-01", total=7, status=None), order(3, "A", "2024-06-01", total=5, status="Returned"),
                    order(4, "A", "2024-07-01", total=100, status="Cancelled"), order(5, "A", "2022-07-01", total=9, status="Cancelled")],
        raw_order_items=[item(1, 1, price=10), item(1, 2, price=12), item(3, 1), item(4, 1), item(77, 1, price=4)],
    )
    rows = {row.order_year: tuple(map(float, row[1:])) for row in revenue_bridge_by_year(m).collect()}
    assert rows == {2022: (0,) * 6, 2023: (30, 0, 0, 8, 0, 22), 2024: (12, 5, 7, 0, 0, 0), None: (0, 0, 0, 0, 4, 4)}


def test_bridge_and_drivers_add_up(spark, data_dir):
    m = model_from_exports(spark, f"{data_dir}/sf0.001")
    for row in revenue_bridge_by_year(m).collect():
        assert row.total_revenue - row.returned - row.without_lines - row.header_gap + row.orphan_lines == row.merch_revenue
    rows = revenue_growth_drivers(m).collect()
    assert rows
    for row in rows:
        parts = row.volume_effect + row.price_effect + row.mix_effect + float(row.new_products) + float(row.dropped_products)
        assert parts == approx(float(row.revenue - row.revenue_py), abs=0.01)


def test_growth_drivers_by_hand(spark):
    m = model(
        spark,
        raw_products=[product(1), product(2), product(3), product(4), product(5)],
        raw_orders=[order(1, "A", "2022-05-01"), order(2, "A", "2023-05-01"), order(3, "A", "2023-06-01", status="Returned")],
        raw_order_items=[
            item(1, 1, qty=10, price=2), item(2, 1, qty=10, price=3),
            item(1, 2, qty=10, price=8), item(2, 2, qty=20, price=8),
            item(1, 3, price=7), item(2, 4, price=9), item(3, 4, price=50),
            item(1, 5, qty=None, price=1, total=5), item(2, 5, qty=2, price=4),
        ],
    )
    (row,) = revenue_growth_drivers(m).collect()
    # Units grew by half on 100 of revenue; the growth was all in the dearer product.
    assert (row.category, row.year, row.volume_effect, row.price_effect, row.mix_effect) == ("Toys", 2023, 50.0, 10.0 + 3.0, 30.0)
    assert (row.revenue, row.revenue_py, row.new_products, row.dropped_products) == (207, 112, 9, -7)
