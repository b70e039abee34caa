"""Cutting the lineage of iterative plans.

Each half-step of training depends on the previous one. Without a cut, both the logical
plan and the recomputation needed after a lost executor grow with every step. Every
``cut_every``-th result (and every result marked final) is a reliable checkpoint into the
folder the cluster names in ``spark.checkpoint.dir``; the results in between are persisted
and computed once by their first consumer. A lost executor therefore costs at most
``cut_every`` half-steps of recomputation, and the plan never grows beyond that many steps.
When no checkpoint folder is configured every result is persisted and materialised instead.
"""

from __future__ import annotations

import gc

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CUT_EVERY = 4


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


class Materializer:
    """Materialises intermediate results and releases the ones it persisted."""

    def __init__(self, spark: SparkSession, cut_every: int = DEFAULT_CUT_EVERY):
        self.spark = spark
        self.cut_every = max(1, int(cut_every))
        self.reliable = checkpoint_dir(spark) is not None
        if self.reliable and not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        self._persisted: list[DataFrame] = []
        self._since_cut: list[DataFrame] = []
        self._before_cut: list[DataFrame] = []
        self._calls = 0

    def __call__(self, df: DataFrame, final: bool = False) -> DataFrame:
        self._calls += 1
        for old in self._before_cut:
            old.unpersist()
        self._before_cut = []
        if not self.reliable:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            df.count()
            self._persisted.append(df)
            return df
        if final or self._calls % self.cut_every == 0:
            out = df.checkpoint(eager=True)
            # No later plan needs the results since the previous cut, but the caller may still
            # read them until the next step.
            self._before_cut, self._since_cut = self._since_cut, []
            return out
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._since_cut.append(df)
        return df

    def persist(self, df: DataFrame) -> DataFrame:
        """Cache a reused input (not a lineage cut) and remember to release it."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def sweep(self) -> None:
        """Let Spark delete the shuffle files of steps that nothing refers to any more. It does so once both
        Python and the driver's JVM have collected their plans, which may be long after the last step."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def release(self, keep: tuple[DataFrame, ...] = ()) -> None:
        keep_ids = {id(k) for k in keep}
        for df in self._persisted + self._since_cut + self._before_cut:
            if id(df) not in keep_ids:
                df.unpersist()
        self._persisted = [df for df in self._persisted if id(df) in keep_ids]
        self._since_cut = []
        self._before_cut = []
