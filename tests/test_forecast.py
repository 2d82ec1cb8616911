"""Demand forecast against a brute-force least-squares fit on built rows."""

import datetime as dt

import numpy as np

from builders import item, model, order, product
from storelens.plans import forecast


def test_linear_trend_matches_numpy_fit(spark):
    products = [product(1, category="Toys"), product(2, category="Garden"), product(3, category="Toys")]
    orders, items, oid = [], [], 0
    toys, garden = {}, {}
    for k in range(14):
        month = dt.date(2023 + (k // 12), k % 12 + 1, 10)
        # Toys grow by two units a month over product 1 and 3; Garden sells
        # only in early months (later months are zeros); one cancelled order
        # and one NULL-status order per month.
        oid += 1
        orders.append(order(oid, "C1", f"{month} 10:00:00"))
        items += [item(oid, 1, qty=k + 1), item(oid, 3, qty=k + 1)]
        toys[k] = 2 * (k + 1)
        oid += 1
        orders.append(order(oid, "C1", f"{month} 11:00:00", status="Cancelled"))
        items.append(item(oid, 1, qty=50))
        if k < 4:
            oid += 1
            orders.append(order(oid, "C1", f"{month} 12:00:00", status=None))
            items.append(item(oid, 2, qty=3 + k))
            garden[k] = 3 + k
    m = model(spark, raw_products=products, raw_orders=orders, raw_order_items=items)
    out = {(r["category"], r["month_start"]): r["forecast_units"]
           for r in forecast.demand_forecast(m, horizon=2, history=6).collect()}

    def expect(series):
        ks = list(range(8, 14))
        ys = [series.get(k, 0) for k in ks]
        b, a = np.polyfit(ks, ys, 1)
        return [max(0.0, a + b * k) for k in (14, 15)]

    months = [dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    for name, series in (("Toys", toys), ("Garden", garden)):
        for month, want in zip(months, expect(series)):
            assert abs(out[(name, month)] - want) < 1e-6, (name, month, out[(name, month)], want)
    assert len(out) == 4
