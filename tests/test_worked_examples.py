"""Jobs against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as b
from storelens import jobs
from storelens.plans import alerts, churn, grain, measures, reports
from storelens.sources.exports import Exports


def test_monthly_trend_skips_gaps_and_cancelled_orders(spark):
    m = b.model(
        spark,
        raw_customers=[b.customer("C1"), b.customer("C2", segment=None)],
        raw_orders=[
            b.order(1, "C1", "2024-01-05 10:00:00", total=100),
            b.order(2, "C1", "2024-03-05 10:00:00", total=150),
            b.order(3, "C1", "2024-03-06 10:00:00", total=999, status="Cancelled"),
            b.order(4, "C2", "2024-03-07 10:00:00", total=7),
            b.order(5, "C9", "2024-03-07 10:00:00", total=7),
        ],
    )
    rows = {(r.customer_segment, int(r.order_month[-2:])): r for r in reports.revenue_trend_mom(m).collect()}
    assert set(rows) == {("Regular", 1), ("Regular", 3), ("Unknown", 3)}
    march = rows["Regular", 3]
    assert (march.revenue, march.order_count, march.prev_month_revenue) == (150, 1, 100)
    assert march.mom_growth_pct == 50 and rows["Regular", 1].mom_growth_pct is None


def test_first_decile_of_eleven_customers_has_two(spark):
    ids = [f"C{i:02}" for i in range(11)]
    m = b.model(
        spark,
        raw_customers=[b.customer(c) for c in ids],
        raw_orders=[b.order(i, c, "2024-01-05 10:00:00", total=100 if i < 3 else 10 + i) for i, c in enumerate(ids)]
        + [b.order(50, "C05", "2024-01-06 10:00:00", total=1)],
    )
    rows = sorted(reports.top_decile_customers(m).collect(), key=lambda r: r.customer_id)
    assert [(r.customer_id, r.revenue_rank, r.frequency_rank) for r in rows] == [("C00", 1, 2), ("C01", 1, 2)]
    assert rows[0].avg_order_value == 100


def test_csv_columns_in_another_order_are_refused(spark, tmp_path):
    row = spark.createDataFrame([b.customer("C1")], b.EXPORTS["raw_customers"])
    names = row.columns
    swapped = [names[0], names[2], names[1], *names[3:]]
    row.select(names).write.option("header", True).csv(f"{tmp_path}/right/raw_customers.csv")
    row.select(swapped).write.option("header", True).csv(f"{tmp_path}/wrong/raw_customers.csv")
    assert Exports(spark, f"{tmp_path}/right", fmt="csv").table("raw_customers").first().first_name == "Ann"
    with pytest.raises(Exception, match="CSV header"):
        Exports(spark, f"{tmp_path}/wrong", fmt="csv").table("raw_customers").collect()


def test_measures_pair_only_values_that_occur_together(spark):
    m = b.model(
        spark,
        raw_customers=[b.customer("C1", signup="2023-05-01")],
        raw_orders=[b.order(1, "C1", "2023-01-01 10:00:00"), b.order(2, "C1", "2024-12-31 10:00:00")],
        raw_order_items=[b.item(1, 1), b.item(2, 2)],
        raw_products=[b.product(1), b.product(2, category="Garden", sub="Pots")],
        raw_campaigns=[b.campaign(1, 2, 100)],
        raw_web_traffic=[b.traffic(1, "2024-01-01", 2)],
        raw_tickets=[b.ticket(1, 1)],
    )
    months = grain.measures(m, ["customers_acquired"], ["year", "month_start"]).collect()
    assert len(months) == 24 and all(r.month_start.year == r.year for r in months)
    spend = grain.measures(m, ["total_spend"], ["category", "sub_category"]).collect()
    assert {(r.category, r.sub_category) for r in spend} == {("Toys", "Blocks"), ("Garden", "Pots")}


def test_jump_after_a_flat_history_is_an_alert(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(i), 10.0) for i in range(28)] + [(dt.date(2024, 1, 29), 100_010.0)]
    series = spark.createDataFrame([("revenue", d, v) for d, v in days], "metric string, period date, value double")
    found = alerts._score(series, "day", 28, 3.0).where("is_alert").collect()
    assert [(r.period_start, r.direction) for r in found] == [(dt.date(2024, 1, 29), "high")]


def test_churn_learns_from_people_known_at_the_cutoff(spark):
    m = b.model(
        spark,
        raw_customers=[b.customer("C1"), b.customer("C2", signup="2024-06-01"), b.customer("UNKNOWN", channel=0)],
        raw_orders=[b.order(1, "C1", "2024-01-05 10:00:00")],
        raw_tickets=[b.ticket(1, 1)],
    )
    rows = churn.training_set(m, dt.date(2024, 3, 1), 90).collect()
    assert [(r.customer_id, r.churned) for r in rows] == [("C1", 1.0)]


def test_star_schema_replaces_the_last_one(spark, data_dir, tmp_path):
    spark.conf.set("storelens.output.dir", str(tmp_path))
    try:
        first = sorted(map(tuple, jobs.build_star_schema(spark, f"{data_dir}/sf0.001").collect()))
        again = sorted(map(tuple, jobs.build_star_schema(spark, f"{data_dir}/sf0.001").collect()))
    finally:
        spark.conf.unset("storelens.output.dir")
    assert first == again and [p.name for p in tmp_path.iterdir()] == ["star"]


def test_approximate_customer_counts_are_near_the_exact_ones(spark, data_dir):
    m = jobs.model(spark, f"{data_dir}/sf0.01")
    month, count = (found := measures.approx_active_customers_by_month(m)).columns[:2]
    live = m.fact_orders.where("order_status <> 'Cancelled'")
    exact = live.groupBy(F.date_format("order_date", "yyyy-MM").alias("m")).agg(F.countDistinct("customer_id").alias("n"))
    want = {r.m: r.n for r in exact.collect()}
    for row in found.collect():
        assert abs(row[count] - want[row[month]]) <= max(2, 0.05 * want[row[month]])


def test_money_stays_decimal(spark):
    m = b.model(spark, raw_orders=[b.order(1, "C1", "2024-01-05 10:00:00", total="0.10")] , raw_customers=[b.customer("C1")])
    assert reports.revenue_by_year(m).first().total_revenue == Decimal("0.10")
