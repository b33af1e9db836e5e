"""Building blocks for the streaming jobs.

Every stream reads the change log with Structured Streaming, drops repeated
deliveries with the engine's own ``dropDuplicates(['seq'])`` state, and hands
each micro-batch to ``foreachBatch``.  Inside a batch, jobs keep their state
in plain Parquet folders with two rules that make a re-run batch harmless:

* ``EventStore`` keeps every applied call, one folder per batch id; a batch
  is written with overwrite into its own folder and de-duplicated against
  all *other* batches, so re-running batch ``k`` rewrites the same rows.
* ``VersionedTable`` writes a full new version of a result per batch id and
  records the id in a commit log only after the version is complete; readers
  take the newest committed version.

Because results are recomputed from all calls stored so far (for the keys a
batch touches), the order in which calls arrive and the batch boundaries do
not change the final result: calls take effect in ``seq`` order.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.session import checkpoint_dir
from souq.sources.schemas import SCHEMAS
from souq.sources.snapshot import table_path


def change_stream(spark: SparkSession, source: str, kinds: tuple[str, ...], max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a stream, only the given kinds, each seq once.

    ``source`` is a snapshot directory (its ``change_log.parquet`` file or
    folder is read) or any folder of change-log Parquet files.
    """
    reader = spark.readStream.schema(SCHEMAS["change_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source if source.endswith("/") else table_path(source, "change_log") + "*"
    stream = reader.parquet(path)
    return stream.where(F.col("kind").isin(*kinds)).dropDuplicates(["seq"])


def stream_home(spark: SparkSession, name: str, out: str | None) -> str:
    """Where a stream keeps its checkpoint and state: ``out``, or a new folder
    under the session's checkpoint directory."""
    if out:
        return out.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def run_available(stream: DataFrame, home: str, process) -> None:
    """Process everything the source holds now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{home}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        _ = spark.read.parquet(path).columns
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


class EventStore:
    """Applied calls, one folder per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, exclude_batch: int | None = None) -> DataFrame | None:
        if not _exists(self.spark, self.root):
            return None
        df = self.spark.read.parquet(self.root)
        if exclude_batch is not None:
            df = df.where(F.col("batch") != exclude_batch)
        return df.drop("batch")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's calls not stored by another batch; return them."""
        rows = batch.dropDuplicates(["seq"])
        earlier = self.read(exclude_batch=batch_id)
        if earlier is not None:
            rows = rows.join(earlier.select("seq"), "seq", "left_anti")
        path = f"{self.root}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


class VersionedTable:
    """A result table with one full version per batch and a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def latest_version(self, before: int | None = None) -> int | None:
        """Newest committed version (below ``before`` when given)."""
        if not _exists(self.spark, self._commits()):
            return None
        commits = self.spark.read.parquet(self._commits())
        if before is not None:
            commits = commits.where(F.col("version") < before)
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def previous(self, batch_id: int) -> DataFrame | None:
        """The version a batch builds on: the newest committed before it."""
        version = self.latest_version(before=batch_id)
        return None if version is None else self.spark.read.parquet(f"{self.root}/v={version}")

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.root}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(batch_id,)], "version bigint").write.mode("append").parquet(self._commits())
        return self.spark.read.parquet(path)
