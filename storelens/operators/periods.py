"""Prior-period comparison and calendar spines.

A prior-year value is the same measure over the same calendar period one year
earlier. Periods are matched by calendar key, never by position, so a period
without data does not shift later ones: each aggregate is joined to a copy of
itself whose period key is moved one year forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH = "month"
YEAR = "year"


def shift_forward(period: Column, grain: str, years: int = 1) -> Column:
    """The period ``years`` years after ``period`` (a month-start date or an
    integer year)."""
    if grain == MONTH:
        return F.add_months(period, 12 * years)
    if grain == YEAR:
        return (period + F.lit(years)).cast("int")
    raise ValueError(f"unknown grain {grain!r}")


def with_prior_year(
    current: DataFrame,
    period: str,
    grain: str,
    values: Sequence[str],
    keys: Sequence[str] = (),
    suffix: str = "_py",
) -> DataFrame:
    """Attach ``<value><suffix>`` columns holding each value one year earlier.

    ``current`` has one row per (``keys``, ``period``). The result has a row
    for every (keys, period) where either year has a row; keys match NULL to
    NULL. Both sides are aggregates, so the join is between small tables.
    """
    prior = current.select(
        *[F.col(k).alias(f"_pk_{k}") for k in keys],
        shift_forward(F.col(period), grain).alias("_pk_period"),
        *[F.col(v).alias(f"{v}{suffix}") for v in values],
    )
    cond = [current[period] == prior["_pk_period"]] + [current[k].eqNullSafe(prior[f"_pk_{k}"]) for k in keys]
    joined = current.join(prior, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(current[k], prior[f"_pk_{k}"]).alias(k) for k in keys],
        F.coalesce(current[period], prior["_pk_period"]).alias(period),
        *[current[c] for c in current.columns if c not in (*keys, period)],
        *[prior[f"{v}{suffix}"] for v in values],
    )
    return out


def month_spine(dim_date: DataFrame) -> DataFrame:
    """One row per calendar month of the date dimension: ``month_start``."""
    return dim_date.select(F.trunc("date", "month").alias("month_start")).distinct()


def year_spine(dim_date: DataFrame) -> DataFrame:
    """One row per calendar year of the date dimension: ``year``."""
    return dim_date.select(F.col("year")).distinct()
