"""Reports published together, edition by edition."""

from builders import campaign, customer, item, model, order, product, traffic
from compare import compare_rows
from storelens.plans import reports
from storelens.plans.forecast import demand_backtest
from storelens.plans.publish import store_model
from storelens.plans.stakeholders import STAKEHOLDER_REPORTS, EditionModel, publish_stakeholder_reports, published_report

TABLES = {
    "raw_customers": [customer("A"), customer("B", channel=2)], "raw_products": [product(1), product(2, category="Books")],
    "raw_order_items": [item(1, 1), item(2, 2, qty=3)], "raw_campaigns": [], "raw_web_traffic": [], "raw_tickets": [],
}


def test_a_new_edition_replaces_all_reports(spark, tmp_path):
    orders = [order(1, "A", "2023-05-01"), order(2, "B", "2023-06-01", total=30)]
    for held in (orders[:1], orders):
        m = model(spark, **TABLES, raw_orders=held)
        counts = {row.report_name: row.row_count for row in publish_stakeholder_reports(m, str(tmp_path)).collect()}
        assert list(counts) == [report.__name__ for wanted in STAKEHOLDER_REPORTS.values() for report in wanted]
        assert counts["tickets_by_issue_type"] == 0 and counts["revenue_trend_mom"] == len(held)
        for report in (reports.revenue_trend_mom, reports.category_profitability, reports.tickets_by_issue_type):
            stored = published_report(spark, str(tmp_path), report.__name__)
            assert stored.columns == report(m).columns
            assert not compare_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in report(m).collect()])


def test_an_edition_computes_what_reports_share_once(spark, tmp_path):
    # Null customers, statuses, costs and channels, a customer and a product without a row of their own, and repeated rows.
    m = model(
        spark,
        raw_customers=[customer("A"), customer("A"), customer("B", channel=None), customer(None, channel=2)],
        raw_products=[product(1), product(2, cost=None), product(3, category="Books")],
        raw_orders=[
            order(1, "A", "2023-05-01"), order(1, "A", "2023-05-01"), order(2, "B", "2023-06-01", total=30), order(3, None, "2023-06-02"),
            order(4, "Z", "2023-06-03", status=None), order(5, "Z", "2023-07-03"), order(6, "A", "2023-07-03", status="Returned"),
        ],
        raw_order_items=[item(1, 1), item(1, 1), item(2, 2, qty=3), item(5, 3, qty=None), item(5, 9), item(6, 1), item(8, 1)],
        raw_campaigns=[campaign(1, 1, 50)], raw_web_traffic=[traffic(1, "2023-05-01", 1), traffic(2, "2023-05-01", 2)], raw_tickets=[],
    )
    star = EditionModel(spark, store_model(m, str(tmp_path / "star")).star_dir, str(tmp_path / "shared"))
    for wanted in STAKEHOLDER_REPORTS.values():
        for report in wanted:
            got, want = report(star), report(m)
            assert got.dtypes == want.dtypes
            assert not compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]), report.__name__
    # Lines are joined to orders once for all three merchandise reports, and orders summed per customer once for five.
    for report in (reports.category_profitability, reports.product_rank_gap, reports.discount_erosion):
        assert not any("fact_order" in file for file in report(star).inputFiles())
    for report in (reports.channel_value, reports.traffic_by_channel_device, reports.channel_cac_roas):
        assert not any("fact_orders" in file for file in report(star).inputFiles())


def test_forecast_does_not_see_the_test_months(spark):
    orders = [order(i, "A", f"2024-{i:02}-05") for i in range(1, 13)]
    lines = [item(i, 1, qty=i) for i in range(1, 10)]
    seen = []
    for later in (1, 50):
        m = model(spark, **{**TABLES, "raw_order_items": lines + [item(11, 1, qty=later), item(12, 2, qty=None)]}, raw_orders=orders)
        rows = demand_backtest(m).orderBy("product_id", "month_start").collect()
        assert [row.units for row in rows] == [0, later, 0, 0, 0, 0]
        seen.append([row.forecast_units for row in rows])
    assert seen[0] == seen[1]
    assert demand_backtest(model(spark, **TABLES, raw_orders=[])).count() == 0
