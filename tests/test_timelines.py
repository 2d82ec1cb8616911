"""Laws of the jobs that follow tickets, channels and customers through time."""

import datetime as dt

from pyspark.sql import functions as F

from builders import campaign, customer, d, model, order, ticket
from compare import compare_rows
from storelens.plans import timelines
from storelens.plans.measures import marketing_measures_by_channel
from storelens.plans.model import model_from_exports


def test_snapshots_do_not_see_later_rows(spark):
    tables = {
        "raw_customers": [customer("A"), customer("B"), customer("UNKNOWN")],
        "raw_orders": [order(1, "A", "2024-01-10 09:00:00", total=5), order(2, "A", "2024-03-02 09:00:00", total=7),
                       order(3, "B", "2024-02-01 09:00:00"), order(4, "UNKNOWN", "2024-02-01 09:00:00"), order(5, "A", "2024-07-30 09:00:00")],
        "raw_tickets": [ticket(1, 1, cid="A", opened="2024-01-31", resolved="2024-03-01", score=2)],
    }
    rows = {(r.customer_id, r.month_end): tuple(r)[2:] for r in timelines.customer_monthly_snapshot(model(spark, **tables)).collect()}
    assert rows["A", d("2024-01-31")] == (21, 1, 5, 1, None, False) and rows["A", d("2024-03-31")] == (29, 2, 12, 1, 2.0, True)
    assert rows["A", d("2024-06-30")][-1] is None and ("UNKNOWN", d("2024-02-29")) not in rows and len(rows) == 7 + 6
    tables["raw_orders"][1] = order(2, "A", "2024-03-02 09:00:00", status="Cancelled")
    tables["raw_tickets"].append(ticket(2, 1, cid="A", opened="2024-02-01", score=5))
    changed = {(r.customer_id, r.month_end): tuple(r)[2:] for r in timelines.customer_monthly_snapshot(model(spark, **tables)).collect()}
    assert changed["A", d("2024-01-31")] == (21, 1, 5, 1, None, True)


def test_daily_values_add_up_to_the_channel_totals(spark, data_dir):
    m = model_from_exports(spark, f"{data_dir}/sf0.001")
    daily = timelines.channel_daily_panel(m).groupBy("channel").agg(
        *[F.round(F.sum(n), 2).cast("double") for n in ("spend", "sessions", "live_orders", "live_revenue")]
    )
    names = ("total_spend", "total_sessions", "live_orders", "live_revenue")
    totals = marketing_measures_by_channel(m).select("channel", *[F.coalesce(n, F.lit(0)).cast("double") for n in names])
    assert not compare_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in totals.where("channel is not null").collect()])


def test_odd_campaign_dates(spark):
    m = model(spark, raw_campaigns=[campaign(1, 1, 10, start="2024-01-01", end="2024-01-03"), campaign(2, 1, 9, start="2024-02-01", end="2024-01-01")])
    spent = {r.date: r.spend for r in timelines.channel_daily_panel(m).where("channel_key = 1 and spend <> 0").collect()}
    assert {day: round(v, 9) for day, v in spent.items()} == {**{dt.date(2024, 1, i): round(10 / 3, 9) for i in (1, 2, 3)}, d("2024-02-01"): 9.0}


def test_backlog_balances(spark, data_dir):
    rows = timelines.ticket_backlog_by_month(model_from_exports(spark, f"{data_dir}/sf0.001")).orderBy("issue_type", "month_start").collect()
    for last, row in zip(rows, rows[1:]):
        if last.issue_type == row.issue_type:
            assert row.open_at_end == last.open_at_end + row.opened - row.resolved
