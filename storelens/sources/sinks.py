"""Writing published tables.

Tables are written as Parquet folders under an output directory, replacing a
previous version of the same table (a rerun on the same input writes the same
tables; nothing is appended). Each write is checked by reading the stored
table back and counting its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting naming the shared folder for published tables.
OUTPUT_DIR_CONF = "storelens.output.dir"


def table_path(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, output_dir: str, name: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as table ``name`` (overwriting it) and return the row
    count read back from storage."""
    path = table_path(output_dir, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path).count()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output.

    ``storelens.output.dir`` when set, else the session's checkpoint folder
    (``spark.checkpoint.dir``), which a cluster points at shared storage.
    In local mode without either, a temporary folder is used and recorded as
    the session's checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        local = tempfile.mkdtemp(prefix="storelens-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "set spark.checkpoint.dir (or storelens.output.dir) to a shared folder before publishing tables"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local temporary folder only
    in local mode when the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        local = tempfile.mkdtemp(prefix="storelens-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder")


def fresh_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/storelens/{purpose}-{uuid.uuid4().hex}"
