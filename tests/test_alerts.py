"""Anomaly alerts against a brute-force recomputation on built rows."""

import datetime as dt
import statistics

from builders import model, order, ticket
from storelens.plans import alerts


def brute(values, lookback, threshold):
    """(value, mean, std, z, alert) per position of a dense series."""
    out = []
    for i, v in enumerate(values):
        hist = values[max(0, i - lookback):i]
        if len(hist) < lookback:
            out.append((v, None, None, None, False))
            continue
        mean, std = statistics.fmean(hist), statistics.stdev(hist)
        z = (v - mean) / std if std > 0 else None
        out.append((v, mean, std, z, z is not None and abs(z) >= threshold))
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_daily_alerts_match_brute_force(spark):
    start = dt.date(2024, 1, 1)
    orders, revenue = [], []
    oid = 0
    for day in range(45):
        when = start + dt.timedelta(days=day)
        # Day 20 has no orders (a zero), day 40 spikes; day 30 has a NULL
        # status (counts as live) and a cancelled order.
        if day == 20:
            revenue.append(0.0)
            continue
        total = 500 if day == 40 else 10 + day % 3
        oid += 1
        orders.append(order(oid, "C1", f"{when} 10:00:00", total=total, status=None if day == 30 else "Delivered"))
        if day == 30:
            oid += 1
            orders.append(order(oid, "C1", f"{when} 11:00:00", total=99, status="Cancelled"))
        revenue.append(float(total))
    m = model(spark, raw_orders=orders, raw_tickets=[ticket(1, 1, opened="2024-01-05")])
    out = alerts.revenue_anomaly_alerts(m, day_lookback=7, threshold=3.0)
    got = sorted(
        (r["period_start"], r["value"], r["baseline_mean"], r["baseline_std"], r["z_score"], r["is_alert"])
        for r in out.where("metric = 'live_revenue' and grain = 'day'").collect()
    )
    want = brute(revenue, 7, 3.0)
    assert len(got) == len(want)
    for (day, *g), w in zip(got, want):
        assert all(close(a, b) for a, b in zip(g[:4], w[:4])), (day, g, w)
        assert g[4] == w[4], (day, g, w)
    flagged = {r[0] for r in got if r[5]}
    assert dt.date(2024, 2, 10) in flagged and dt.date(2024, 1, 21) in flagged
    # One ticket and one cancelled order: single-day series, no history.
    assert out.where("metric = 'opened_tickets' and grain = 'day'").count() == 1
    assert out.where("metric = 'cancelled_orders' and is_alert").count() == 0


def test_months_covered_in_part_are_left_out(spark):
    days = [dt.date(2023, 12, 20) + dt.timedelta(days=k) for k in range(80)]
    orders = [order(k, "C1", f"{day} 10:00:00", total=10) for k, day in enumerate(days)]
    out = alerts.revenue_anomaly_alerts(model(spark, raw_orders=orders)).where("metric = 'live_revenue' and grain = 'month'")
    assert {(r["period_start"], r["value"]) for r in out.collect()} == {(dt.date(2024, 1, 1), 310), (dt.date(2024, 2, 1), 290)}
