"""A table that a stream keeps up to date, one row per key."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.sources.versions import newest, publish


def read_written(spark: SparkSession, path: str, schema: str, given: str | None = None) -> DataFrame:
    """The Parquet output at ``path``, or no rows of ``schema`` when nothing was written there.
    Every other failure to read is raised."""
    reader = spark.read.schema(given) if given else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of every key from the newest ``batch`` that has one."""
    values = [c for c in log.columns if c not in keys and c != "batch"]
    rows = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return rows.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def highest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of every key that is largest by the columns ``order``."""
    values = order + [c for c in rows.columns if c not in (*keys, *order, "batch")]
    return rows.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class UpsertTable:
    """Rows by key, of which every batch of a stream replaces some.

    A batch's rows go to a folder named by its id, so a batch replayed after a stop overwrites
    itself. ``compact`` merges them into a new version of the table with one row per key and puts it
    in force in one step, together with the id of the last batch it holds; batches up to that one are
    no longer read. Readers get the right rows at any moment, also between and after crashes.
    """

    def __init__(self, path: str, keys: list[str], schema: str):
        self.path, self.keys, self.schema = path, keys, schema
        self._written: set[int] = set()

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, "log", f"batch={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``rows``; usable as a ``foreachBatch`` function."""
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        self._written.add(batch_id)

    def _winners(self, rows: DataFrame) -> DataFrame:
        """The row that each key keeps, out of ``rows`` with their ``batch``."""
        return latest(rows, self.keys)

    def _log(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, batch long"
        return read_written(spark, os.path.join(self.path, "log"), schema, given=schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table now."""
        version, log = newest(spark, self.path), self._log(spark)
        if version is None:
            return self._winners(log)
        table = spark.read.parquet(os.path.join(self.path, version.folder, "rows"))
        return self._winners(table.withColumn("batch", F.lit(-1).cast("long")).unionByName(log.where(F.col("batch") > version.mark)))

    def compact(self, spark: SparkSession) -> DataFrame:
        """Merge all batches, once their stream has stopped, and return the table. The folders of the
        batches written through this object are removed; older ones may be, too."""
        version, last = newest(spark, self.path), self._log(spark).agg(F.max("batch")).first()[0]
        if version is None or (last is not None and last > version.mark):
            publish({"rows": self.read(spark)}, self.path, -1 if last is None else last)
            self._remove_written(spark)
        return spark.read.parquet(os.path.join(self.path, newest(spark, self.path).folder, "rows"))

    def _remove_written(self, spark: SparkSession) -> None:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for batch_id in self._written:
            folder = hadoop.Path(self._folder(batch_id))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.clear()


class RankedTable(UpsertTable):
    """Rows by key, where the row that is largest by the columns ``order`` stays, whichever batch brings it.
    The result depends neither on the batches' sizes nor on their order."""

    def __init__(self, path: str, keys: list[str], schema: str, order: list[str]):
        super().__init__(path, keys, schema)
        self.order = order

    def _winners(self, rows: DataFrame) -> DataFrame:
        return highest(rows, self.keys, self.order)

    def start_from(self, rows: DataFrame) -> None:
        """Begin with ``rows``, unless the table has begun already."""
        if newest(rows.sparkSession, self.path) is None:
            publish({"rows": highest(rows, self.keys, self.order)}, self.path, -1)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        super().write(highest(rows, self.keys, self.order), batch_id)
