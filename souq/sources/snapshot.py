"""Reading and writing table snapshots.

A snapshot is a directory holding one Parquet dataset per table, named
``<table>.parquet``.  Jobs never update a snapshot in place: each batch reads
one snapshot and writes the tables it changes to a new directory.  A written
snapshot is *published* by a ``_manifest`` dataset that is written last, so a
reader can tell a finished snapshot from one whose writer died midway.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.sources.schemas import OPTIONAL, SCHEMAS

MANIFEST = "_manifest"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_table(spark: SparkSession, root: str, name: str, optional: bool | None = None) -> DataFrame:
    """Read one table with its declared schema, without partition columns.

    Optional tables (messages, rewards) read as empty when missing; a missing
    required table raises.
    """
    schema = SCHEMAS[name]
    optional = name in OPTIONAL if optional is None else optional
    try:
        df = spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())
        if optional:
            _ = df.columns  # resolves the path now, so a missing table is caught here
        return df
    except AnalysisException as err:
        if optional and _missing(err):
            return spark.createDataFrame([], schema)
        raise


class Snapshot:
    """Lazy access to the tables of one snapshot directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table into a snapshot directory; never overwrites."""
    path = table_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(spark: SparkSession, root: str, tables: list[str]) -> None:
    """Mark a snapshot complete by writing its manifest last."""
    spark.createDataFrame([(t,) for t in tables], "table_name string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{root.rstrip('/')}/{MANIFEST}")


def is_published(spark: SparkSession, root: str) -> bool:
    try:
        _ = spark.read.schema("table_name string").json(f"{root.rstrip('/')}/{MANIFEST}").columns
        return True
    except AnalysisException as err:
        if _missing(err):
            return False
        raise


def write_outputs(spark: SparkSession, out: str | None, tables: dict[str, DataFrame],
                  partition_by: dict[str, list[str]] | None = None) -> None:
    """Write several result tables as one published snapshot (no-op without ``out``)."""
    if not out:
        return
    partition_by = partition_by or {}
    for name, df in tables.items():
        write_table(df, out, name, partition_by.get(name))
    publish(spark, out, list(tables))


def with_month(df: DataFrame, ts_col: str = "created_at", name: str = "month") -> DataFrame:
    return df.withColumn(name, F.date_format(F.col(ts_col), "yyyy-MM"))
