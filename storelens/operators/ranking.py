"""Global ranks, positions and running totals without a single-partition window.

A window with ``ORDER BY`` and no ``PARTITION BY`` runs on one task. These
operators give the same answers with the work spread over many tasks:

1. range-partition the rows on the ordering (Spark samples the key and picks
   balanced boundaries), so every partition holds a contiguous slice of the
   global order;
2. compute the running value inside each slice with a window partitioned by
   the slice id;
3. total each slice into a table with one row per slice, take prefix sums on
   that table, and broadcast the offsets back. Its size is bounded by the
   number of slices, which the caller chooses.

The same works inside many groups at once: slices follow the groups, so only
the first group of a slice can have begun earlier and needs an offset.

Ties are handled by first reducing the rows to one row per distinct value
(hot values collapse in the map-side partial aggregation), ranking the
distinct values, and joining the rank back. Values that hold a large share of
the rows are joined through a broadcast of at most ``HOT_VALUES`` rows, so no
task receives a hot value's whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.sinks import ensure_checkpoint_dir

#: A value is hot when it holds more than 1/HOT_VALUES of all rows; at most
#: HOT_VALUES values can be hot, which bounds the broadcast side.
HOT_VALUES = 1000


def default_slices(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    slices: int | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``_before`` (sum of ``weight`` over rows strictly earlier in
    ``order``) and ``_total`` (sum over all rows).

    ``order`` must be a total order (no two rows equal on it). With the
    default weight of 1, ``_before`` is the 0-based row position. With
    ``groups``, ``_before`` starts anew in each group of equal values there
    (NULLs are one value); a group may span any number of slices.
    """
    n = slices or default_slices(df.sparkSession)
    wcol = weight if weight is not None else F.lit(1).cast("long")
    sliced = (
        df.withColumn("_w", wcol)
        .withColumn("_group", F.struct(*groups) if groups else F.lit(0))
        .repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in groups], *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    whole = Window.partitionBy("_slice", "_group")
    within = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0))).withColumn(
        "_part", F.sum("_w").over(whole)
    )
    # The slice boundaries come from sampling, which may differ between two
    # evaluations; materialise the slices once so the offsets and the local
    # sums describe the same partitioning.
    ensure_checkpoint_dir(local.sparkSession)
    local = local.checkpoint()
    ends = local.groupBy("_slice").agg(
        F.min("_group").alias("_first"),
        F.max("_group").alias("_last"),
        F.max_by("_part", "_group").alias("_last_part"),
        F.sum("_w").alias("_slice_total"),
    )
    # Only the first group of a slice can have begun in an earlier one, where
    # it was the last. These windows see one row per slice.
    in_group = Window.partitionBy("_last").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    by_slice = Window.orderBy("_slice")
    ends = ends.withColumn("_so_far", F.sum("_last_part").over(in_group))
    begun = F.lag("_last").over(by_slice) == F.col("_first")
    offsets = ends.select(
        "_slice",
        "_first",
        F.when(begun, F.lag("_so_far").over(by_slice)).otherwise(0).alias("_offset"),
        F.sum("_slice_total").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    out = local.join(F.broadcast(offsets), "_slice")
    offset = F.when(F.col("_group") == F.col("_first"), F.col("_offset")).otherwise(0)
    return out.withColumn("_before", offset + F.col("_local")).drop(
        "_w", "_group", "_slice", "_local", "_part", "_first", "_offset"
    )


def value_ranks(
    values: DataFrame, value: str, descending: bool = True, slices: int | None = None, groups: Sequence[str] = ()
) -> DataFrame:
    """Rank distinct values. ``values`` has one row per distinct ``value`` (and
    ``groups``) and a row count ``_n``; returns them with ``_rank``, 1 + rows of
    the group with a better value (ties share, next rank skips), and ``_hot``."""
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ranked = running_total(values, [key], weight=F.col("_n"), slices=slices, groups=groups)
    return ranked.select(
        *groups,
        value,
        "_n",
        (F.col("_before") + 1).cast("int").alias("_rank"),
        (F.col("_n") * F.lit(HOT_VALUES) > F.col("_total")).alias("_hot"),
    )


def rank_by(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = True,
    slices: int | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = SQL ``RANK()`` over the rows of ``df``, or of each group of
    equal ``groups``, ordered by ``value`` (NULLs last). Equal values share a
    rank and the next skips. No task holds a whole group.

    ``df`` is read three times (value counts, hot rows, other rows), so it is
    checkpointed first: its lineage is cut and it is computed once, and a lost
    executor re-reads the checkpoint instead of recomputing upstream stages.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    keys = [*groups, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranks = value_ranks(counts, value, descending, slices, groups).select(*keys, "_rank", "_hot")
    hot = ranks.where("_hot").select(*keys, F.col("_rank").alias(out))
    cold = ranks.where(~F.col("_hot")).select(*keys, F.col("_rank").alias(out))

    def ranked(rows: DataFrame, side: DataFrame, how: str) -> DataFrame:
        joined = rows.join(side, [rows[k].eqNullSafe(side[k]) for k in keys], how)
        return joined if how == "left_anti" else joined.select(*[rows[c] for c in rows.columns], side[out])

    # At most HOT_VALUES rows can be hot, so this side is safe to broadcast.
    on_hot = ranked(df, F.broadcast(hot), "inner")
    rest = ranked(df, F.broadcast(hot.select(*keys)), "left_anti")
    return on_hot.unionByName(ranked(rest, cold, "inner"))


def positions(df: DataFrame, order: Sequence[Column], out: str = "position", slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based row number under the total order ``order`` and
    ``_count`` = number of rows."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    ranked = running_total(df, order, slices=slices)
    return ranked.withColumn(out, (F.col("_before") + 1).cast("long")).withColumnRenamed("_total", "_count").drop("_before")
