"""Delivery-time buckets.

One list of edges drives both the label and its sort number, so the two can
never disagree. A NULL ``delivery_days`` has no natural bucket: the dashboard
model puts it in the first bucket, the delivered-orders report in the last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Upper edge (inclusive, in days) and label of each bucket, in sort order;
#: the last bucket has no upper edge.
DELIVERY_BUCKETS: list[tuple[int | None, str]] = [
    (2, "0-2 days"),
    (4, "3-4 days"),
    (7, "5-7 days"),
    (10, "8-10 days"),
    (None, "11+ days"),
]

NULL_FIRST = "first"
NULL_LAST = "last"


def _bucket_expr(days: Column, values: list, null_bucket: str) -> Column:
    null_value = values[0] if null_bucket == NULL_FIRST else values[-1]
    expr = F.when(days.isNull(), F.lit(null_value))
    for (edge, _), value in zip(DELIVERY_BUCKETS, values):
        expr = expr.when(days <= F.lit(edge), F.lit(value)) if edge is not None else expr.otherwise(F.lit(value))
    return expr


def delivery_bucket(col: Column | str = "delivery_days", null_bucket: str = NULL_FIRST) -> Column:
    days = F.col(col) if isinstance(col, str) else col
    return _bucket_expr(days, [label for _, label in DELIVERY_BUCKETS], null_bucket)


def delivery_bucket_sort(col: Column | str = "delivery_days", null_bucket: str = NULL_FIRST) -> Column:
    days = F.col(col) if isinstance(col, str) else col
    return _bucket_expr(days, list(range(1, len(DELIVERY_BUCKETS) + 1)), null_bucket).cast("int")
