"""Calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_label(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_c(col), "yyyy-MM")


def month_start(col: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_c(col), "month")


def year_of(col: Column | str) -> Column:
    return F.year(_c(col))


def month_name(col: Column | str) -> Column:
    """English month name with a capital first letter (``January``)."""
    return F.date_format(_c(col), "MMMM")


_EPOCH = "1970-01-01 00:00:00"


def micros_since_epoch(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a timestamp without time zone; no
    session time zone is involved."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _c(col))


def timestamp_from_micros(micros: int) -> Column:
    """The timestamp without time zone ``micros`` after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", F.lit(int(micros)), F.lit(_EPOCH).cast("timestamp_ntz"))
