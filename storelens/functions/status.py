"""Order status predicates.

Two families exist because the reports and the measures treat a NULL status
differently. Report predicates are plain SQL comparisons, so a NULL status
fails them. Measure predicates exclude only the named statuses, so a NULL
status passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "Cancelled"
RETURNED = "Returned"
DELIVERED = "Delivered"


def _status(col: str) -> Column:
    return F.col(col)


def report_live(col: str = "order_status") -> Column:
    """Report revenue: status not Cancelled; NULL status excluded."""
    return F.coalesce(_status(col) != F.lit(CANCELLED), F.lit(False))


def report_kept(col: str = "order_status") -> Column:
    """Report merchandising: neither Cancelled nor Returned; NULL excluded."""
    return F.coalesce(~_status(col).isin(CANCELLED, RETURNED), F.lit(False))


def measure_live(col: str = "order_status") -> Column:
    """Measure revenue: everything except Cancelled; NULL status passes."""
    return F.coalesce(_status(col) != F.lit(CANCELLED), F.lit(True))


def measure_kept(col: str = "order_status") -> Column:
    """Measure merchandising: everything except Cancelled and Returned;
    NULL status passes."""
    return F.coalesce(~_status(col).isin(CANCELLED, RETURNED), F.lit(True))
