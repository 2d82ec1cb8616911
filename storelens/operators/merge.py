"""Tables that later batches update by key.

Rows lie in hash buckets of the key. An update reads and writes only the
buckets that its batch falls in, so its cost follows the batch and not the
table. New buckets go beside the old ones; a snapshot then lists the current
folder of each bucket. Readers see the last snapshot that Spark has marked as
finished, so a stop at any point leaves the table as it was, and a snapshot
taken earlier stays readable. An update that changes nothing adds no snapshot:
buckets are compared by their digests, which snapshots keep for later updates.

Older buckets stay until their owner removes them. A table takes one writer at
a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.operators.ranking import default_slices

#: Folder number of each bucket's rows.
Snapshot = dict[int, int]
SNAPSHOT = "bucket int, version int, buckets int"
#: Count and hash sum of a bucket's rows; null until an update has compared them.
DIGEST = "row_count bigint, hash_sum decimal(38,0)"


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Compute ``batch`` once for all reads inside. Its rows wait on the
    executors' disks, so a batch need not fit in memory."""
    level = batch.storageLevel
    if level.useDisk or level.useMemory:  # whoever stored it also lets it go
        yield
        return
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        batch.unpersist()


class KeyedTable:
    """The table at ``path``, which need not exist yet. A bucket should fit in a
    task; a table starts with ``buckets``, or as many as the session has shuffle
    partitions, and keeps that number."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int | None = None):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.buckets = buckets or default_slices(spark)
        self._known: dict[tuple[int, int], tuple] = {}  # digests by bucket and version

    def snapshot(self) -> Snapshot:
        """The current folders; empty before the first update."""
        finished = self._numbers("snapshot=*/_SUCCESS")
        if not finished:
            return {}
        listed = self.spark.read.schema(f"{SNAPSHOT}, {DIGEST}").parquet(f"{self.path}/snapshot={max(finished)}").collect()
        self.buckets = listed[0]["buckets"] if listed else self.buckets
        self._known = {(row["bucket"], row["version"]): (row["row_count"], row["hash_sum"]) for row in listed if row["row_count"] is not None}
        return {row["bucket"]: row["version"] for row in listed}

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """All rows, now or as of ``snapshot``."""
        folders = (self.snapshot() if snapshot is None else snapshot).items()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/rows={version}/bucket={bucket}" for bucket, version in folders]
        )

    def merge(self, batch: DataFrame, survivor: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``batch`` and keep the rows that ``survivor`` picks for each key. If
        it picks the same rows from any order of batches, a batch merged again,
        or in part before a stop and then in full, changes nothing."""
        self.update(batch, lambda stored, new: survivor(stored.unionByName(new)))

    def remove(self, keys: DataFrame) -> None:
        """Drop all rows whose key is in the column of that name in ``keys``."""
        self.update(keys, lambda stored, gone: stored.join(gone.select(self.key), self.key, "left_anti"))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content."""
        current = self.snapshot()
        self._store(rows, current, range(self.buckets))

    def update(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the stored rows of the buckets that ``batch`` falls in by
        ``change(stored, batch)``, which must keep every row in its bucket."""
        current = self.snapshot()
        if not current:  # no stored rows to choose from
            self._store(change(self.read(current), batch), current, range(self.buckets))
            return
        with computed_once(batch):
            touched = [row[0] for row in batch.select(self._bucket()).distinct().collect()]
            if touched:
                stored = self.read({bucket: current[bucket] for bucket in touched if bucket in current})
                self._store(change(stored, batch), current, touched)

    def _store(self, rows: DataFrame, before: Snapshot, touched: Iterable[int]) -> None:
        version = max(self._numbers("rows=*"), default=0) + 1
        columns = [f.name for f in self.schema]
        rows.select(*columns, self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/rows={version}")
        written = {int(number): version for number in self._numbers(f"rows={version}/bucket=*")}
        both = [bucket for bucket in touched if bucket in before and bucket in written]
        old = self._digests({bucket: before[bucket] for bucket in both})
        new = self._digests({bucket: version for bucket in both})
        changed = [bucket for bucket in touched if (bucket in before) != (bucket in written) or old.get(bucket) != new.get(bucket)]
        if changed:
            kept = {bucket: number for bucket, number in before.items() if bucket not in changed}
            kept |= {bucket: version for bucket in changed if bucket in written}
            listed = [(*folder, self.buckets, *self._known.get(folder, (None, None))) for folder in kept.items()]
            snapshot = self.spark.createDataFrame(listed, f"{SNAPSHOT}, {DIGEST}")
            snapshot.coalesce(1).write.parquet(f"{self.path}/snapshot={version}")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _digests(self, snapshot: Snapshot) -> dict[int, tuple]:
        """Count and hash sum of each bucket's rows, whatever their order."""
        unknown = {bucket: version for bucket, version in snapshot.items() if (bucket, version) not in self._known}
        if unknown:
            # A hash passes over nulls, so it also takes in which columns are null.
            values = [part for f in self.schema for part in (F.col(f.name), F.col(f.name).isNull())]
            rows = F.xxhash64(*values).cast("decimal(38,0)")
            found = self.read(unknown).groupBy(self._bucket()).agg(F.count(F.lit(1)), F.sum(rows)).collect()
            self._known |= {(bucket, unknown[bucket]): (count, total) for bucket, count, total in found}
        return {bucket: self._known[bucket, version] for bucket, version in snapshot.items()}

    def _numbers(self, pattern: str) -> list[int]:
        """The numbers behind the last ``=`` of the folders that match ``pattern``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return [int(f.getPath().toString().removesuffix("/_SUCCESS").rpartition("=")[2]) for f in found]
