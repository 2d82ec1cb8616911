"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    NULL keys form one group, as in SQL ``PARTITION BY``. ``order`` should be
    a total order over the row's columns so that the survivor is the same on
    every run and under any partitioning; exact repeated rows collapse to one.

    Catalyst plans this as a partial ``WindowGroupLimit`` before the shuffle
    and a final one after it, so a hot key sends at most one row per input
    partition across the network instead of its whole group.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def tie_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs first, in the given column order."""
    return [F.col(c).asc_nulls_first() for c in columns]
