"""Loading the raw exports.

Each export is one Parquet table (a file or a folder of part files) named after
the export under an export directory. CSV exports are read the same way with
the declared schema and a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schemas import EXPORTS


class SchemaMismatch(ValueError):
    """An export lacks a declared column or stores it with another type."""


def _path(export_dir: str, name: str, fmt: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}.{fmt}"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail on a missing column or a type that differs from the declaration;
    return the declared columns in declared order."""
    declared = EXPORTS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_export(spark: SparkSession, export_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema.

    Parquet carries its own types, which are checked against the declaration
    (a mismatch fails the run instead of being cast silently). CSV has no
    types, so the declared schema is imposed at read time in FAILFAST mode.
    """
    if name not in EXPORTS:
        raise KeyError(f"unknown export {name!r}")
    if fmt == "parquet":
        return check_schema(spark.read.parquet(_path(export_dir, name, fmt)), name)
    if fmt == "csv":
        return (
            spark.read.schema(EXPORTS[name])
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(_path(export_dir, name, fmt))
        )
    raise ValueError(f"unsupported export format {fmt!r}")


class Exports:
    """Lazy access to the raw exports of one directory.

    Each attribute is a DataFrame over one export; nothing is read until a job
    runs an action, so Catalyst prunes columns and pushes filters to the scan.
    """

    def __init__(self, spark: SparkSession, export_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.export_dir = export_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Exports":
        """Exports held in DataFrames (for example, rows just received from
        another system). Exports not given are empty tables of their declared
        schema; given ones are checked against it."""
        out = cls(spark, export_dir="", fmt="frames")
        for name, schema in EXPORTS.items():
            df = frames.get(name)
            out._cache[name] = check_schema(df, name) if df is not None else spark.createDataFrame([], schema)
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_export(self.spark, self.export_dir, name, self.fmt)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("raw_order_items")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("raw_campaigns")

    @property
    def web_traffic(self) -> DataFrame:
        return self.table("raw_web_traffic")

    @property
    def tickets(self) -> DataFrame:
        return self.table("raw_tickets")

    @property
    def channel_lookup(self) -> DataFrame:
        return self.table("channel_lookup")

