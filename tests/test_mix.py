"""Marketing mix fit against a brute-force numpy regression on built rows."""

import datetime as dt

import numpy as np

from builders import campaign, customer, model, order, traffic
from storelens.plans import mix


def test_fit_matches_numpy_per_channel(spark):
    # Made-up panel: channel 1 (Organic Search) earns 100 + 3 x spend each
    # month; channel 2 (Paid Search) has noisy revenue and one month with no
    # spend; a cancelled order and a customer missing a channel add noise
    # the model must ignore.
    rng = np.random.default_rng(7)
    customers = [customer("A", channel=1), customer("B", channel=2), customer("Z", channel=None)]
    campaigns, orders, cid, oid = [], [], 0, 0
    spend1, rev1, spend2, rev2 = [], [], [], []
    for k in range(12):
        day = dt.date(2024, k + 1, 3)
        s1 = float(10 * (k + 1))
        s2 = 0.0 if k == 5 else float(rng.integers(5, 50))
        r1 = 100 + 3 * s1
        r2 = float(round(40 + 1.5 * s2 + rng.normal(0, 5), 2))
        cid += 1
        campaigns.append(campaign(cid, 1, s1, start=str(day)))
        if s2:
            cid += 1
            campaigns.append(campaign(cid, 2, s2, start=str(day)))
        for who, rev in (("A", r1), ("B", r2)):
            oid += 1
            orders.append(order(oid, who, f"{day} 10:00:00", total=rev))
        oid += 1
        orders.append(order(oid, "A", f"{day} 11:00:00", total=999, status="Cancelled"))
        oid += 1
        orders.append(order(oid, "Z", f"{day} 12:00:00", total=555))
        spend1.append(s1), rev1.append(r1), spend2.append(s2), rev2.append(r2)
    m = model(spark, raw_customers=customers, raw_orders=orders, raw_campaigns=campaigns)
    out = {r["channel"]: r for r in mix.marketing_mix_model(m).collect()}
    assert set(out) == {"Organic Search", "Paid Search"}
    for name, xs, ys in (("Organic Search", spend1, rev1), ("Paid Search", spend2, rev2)):
        b, a = np.polyfit(xs, ys, 1)
        row = out[name]
        assert abs(row["marginal_return"] - b) < 1e-6 and abs(row["baseline_monthly_revenue"] - a) < 1e-6
        assert row["months"] == 12 and abs(row["total_spend"] - sum(xs)) < 1e-6
        assert abs(row["r_squared"] - np.corrcoef(xs, ys)[0, 1] ** 2) < 1e-9
    assert abs(out["Organic Search"]["marginal_return"] - 3.0) < 1e-9
    assert abs(sum(r["attributed_share"] for r in out.values()) - 1.0) < 1e-9


def test_sessions_are_kept_apart_and_losses_share_nothing(spark):
    # Made-up panel: channel 1 earns 50 + 2 x spend + 3 x sessions, channel 2 loses 1 for each unit of spend.
    campaigns, orders, visits = [], [], []
    for k, (spend, sessions) in enumerate([(10, 5), (20, 9), (30, 1), (40, 8), (50, 2), (60, 7)]):
        day = f"2024-0{k + 1}-03"
        campaigns += [campaign(2 * k, 1, spend, start=day), campaign(2 * k + 1, 2, spend, start=day)]
        orders.append(order(2 * k, "A", f"{day} 10:00:00", total=50 + 2 * spend + 3 * sessions))
        orders.append(order(2 * k + 1, "B", f"{day} 10:00:00", total=100 - spend))
        visits.append(traffic(k, day, 1, sessions=sessions))
    visits.append(traffic(99, "2024-01-01", 7))
    m = model(spark, raw_customers=[customer("A", channel=1), customer("B", channel=2)], raw_orders=orders,
              raw_campaigns=campaigns, raw_web_traffic=visits)
    out = {r["channel"]: r for r in mix.marketing_mix_model(m).collect()}
    good, bad = out.pop("Organic Search"), out.pop("Paid Search")
    assert not out
    assert abs(good["marginal_return"] - 2) < 1e-9 and abs(good["session_value"] - 3) < 1e-9
    assert abs(good["baseline_monthly_revenue"] - 50) < 1e-6 and abs(good["r_squared"] - 1) < 1e-9
    assert abs(bad["marginal_return"] + 1) < 1e-9
    assert (good["attributed_share"], bad["attributed_share"]) == (1, 0)


def test_no_spend_and_no_revenue_give_no_channels(spark):
    assert mix.marketing_mix_model(model(spark, raw_web_traffic=[traffic(1, "2024-01-01", 1)])).count() == 0
