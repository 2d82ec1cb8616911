"""Versions of a customer over the exports."""

from builders import customer, model, order, ts
from storelens.plans.history import customer_history


def test_versions_end_where_the_next_begins(spark):
    shown = [("New", "2024-01-10 08:00:00"), ("New", "2024-02-10 08:00:00"), ("VIP", "2024-03-10 08:00:00"), ("New", "2024-04-10 08:00:00")]
    m = model(
        spark,
        raw_customers=[*[customer("A", segment, exported=at) for segment, at in shown], customer("A", "Old", signup="2021-01-01", exported=shown[2][1]),
                       customer("B", None, exported="2024-01-01 00:00:00"), customer("B", "Unknown", exported="2024-01-02 00:00:00"), customer(None)],
        raw_orders=[order(1, "A", "2023-01-01", total=1), order(2, "A", "2024-03-09 23:00:00", total=2), order(3, "A", "2024-03-10 01:00:00", total=4),
                    order(4, "A", "2024-05-01", total=8, status=None), order(5, "A", "2024-05-01", status="Cancelled"), order(6, "Z", "2024-05-01")],
    )
    rows = customer_history(m).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.valid_from, r.valid_to, r.customer_segment, r.live_orders, int(r.live_revenue)) for r in rows] == [
        ("A", ts(shown[0][1]), ts(shown[2][1]), "New", 2, 3), ("A", ts(shown[2][1]), ts(shown[3][1]), "VIP", 1, 4), ("A", ts(shown[3][1]), None, "New", 1, 8),
        ("B", ts("2024-01-01 00:00:00"), None, "Unknown", 0, 0),
    ]
