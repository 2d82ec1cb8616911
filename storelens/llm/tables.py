"""Small helpers for the tables that the operators keep between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.sources.sinks import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder,
    so that later steps neither repeat its work nor depend on its executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_row(df: DataFrame, *but: str) -> Column:
    """All columns of ``df``, except those named in ``but``, as the struct
    ``_row``. Carried that way, they never clash with a step's own columns."""
    return F.struct(*[df[c] for c in df.columns if c not in but]).alias("_row")


def row_key(*columns: Column) -> Column:
    """A 128-bit key of a row's values; never null, equal for equal values.

    Nulls are told apart from every value by their place in the array of null
    marks.
    """
    marks = F.concat_ws("", *[F.isnull(c).cast("int").cast("string") for c in columns])
    return F.struct(
        F.xxhash64(marks, *columns).alias("a"), F.xxhash64(F.lit("b"), marks, *reversed(columns)).alias("b")
    )
