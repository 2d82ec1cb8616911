"""Canonical spelling of case-variant text values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spelling_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact raw value of ``column`` (NULLs left out)."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def canonical_map(df: DataFrame, column: str) -> DataFrame:
    """Map each case-folded trimmed value to its canonical spelling.

    Values equal after trimming outer spaces and ignoring case form one group.
    The canonical spelling is the trimmed spelling held by most rows (repeats
    counted), ties going to the smallest in binary order. Returns
    ``(fold, canonical)`` with one row per group.

    The raw values are first reduced to one row per trimmed spelling, so the
    window only sees the (small) set of distinct spellings, never the rows.
    """
    trimmed = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.trim(F.col(column)).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(F.lower("spelling")).orderBy(F.col("n").desc(), F.col("spelling").asc())
    return (
        trimmed.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(F.lower("spelling").alias("fold"), F.col("spelling").alias("canonical"))
    )


def apply_canonical(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` by its canonical spelling (trimmed when unmapped)."""
    fold = f"_fold_{column}"
    m = mapping.select(F.col("fold").alias(fold), F.col("canonical").alias(f"_canon_{column}"))
    out = df.withColumn(fold, F.lower(F.trim(F.col(column)))).join(m, fold, "left")
    return out.withColumn(column, F.coalesce(F.col(f"_canon_{column}"), F.trim(F.col(column)))).drop(
        fold, f"_canon_{column}"
    )
