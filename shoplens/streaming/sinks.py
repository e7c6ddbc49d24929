"""Idempotent micro-batch sinks: per-batch files and a keyed upsert store.

``foreachBatch`` may run a micro-batch again after a failure.  Every writer
here overwrites the folder of its own batch id, so a replayed batch leaves the
output exactly as before.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"
_BATCH_DIR = re.compile(BATCH_COL + r"=(\d+)/")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``<path>/batch_id=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches written by ``write_batch`` (with a ``batch_id`` column), or None if none yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", path).parquet(path)
    except AnalysisException:
        return None


def _having_keys(df: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows of ``df`` with (``left_semi``) or without (``left_anti``) their keys in ``others``; null equals null."""
    others = others.select(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys))).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return df.join(others, same, how)


class KeyedStore:
    """Latest row per key, kept as append-only batches and read latest-wins.

    ``upsert`` writes the batch's rows under its batch id; ``read`` keeps, per
    key, the row from the highest batch id.  Replaying a batch rewrites the
    same folder, so the store's content does not change.

    With ``snapshot_every=k``, the upsert of every k-th batch writes the whole
    merged content instead of the batch's rows alone, and reads start at the
    latest snapshot (older batch folders are pruned, not scanned), so the cost
    of a read stays bounded by k batches of changes plus one snapshot however
    long the job runs.  A job using snapshots upserts once per micro-batch.
    """

    def __init__(self, path: str, keys: list[str], snapshot_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Write a batch's rows; a snapshot leaves out rows without ``keep``, which are then gone from the store."""
        k = self.snapshot_every
        if k and batch_id > 0 and batch_id % k == 0:
            prior = self.read(df.sparkSession, before_batch=batch_id)
            if prior is not None:
                df = _having_keys(prior, df, self.keys, "left_anti").unionByName(df)
            if keep is not None:
                df = df.where(keep)
        write_batch(df, self.path, batch_id)

    def _start_batch(self, raw: DataFrame, before_batch: int | None) -> int:
        """The latest snapshot batch at or below the last batch read (0 without snapshots)."""
        k = self.snapshot_every
        if not k:
            return 0
        written = {int(m.group(1)) for f in raw.inputFiles() if (m := _BATCH_DIR.search(f))}
        if before_batch is not None:
            written = {b for b in written if b < before_batch}
        snapshots = [b for b in written if b % k == 0]
        return max(snapshots, default=0)

    def read(self, spark: SparkSession, only: DataFrame | None = None,
             before_batch: int | None = None) -> DataFrame | None:
        """Current rows; with ``only``, just the keys present in that frame.

        With ``before_batch``, the store as it stood before that batch: a
        replayed batch then sees exactly what its first attempt saw.
        """
        raw = read_batches(spark, self.path)
        if raw is None:
            return None
        start = self._start_batch(raw, before_batch)
        if start > 0:
            raw = raw.where(F.col(BATCH_COL) >= start)
        if before_batch is not None:
            raw = raw.where(F.col(BATCH_COL) < before_batch)
        if only is not None:
            raw = _having_keys(raw, only, self.keys, "left_semi")
        newest = Window.partitionBy(*self.keys).orderBy(F.col(BATCH_COL).desc())
        return (raw.withColumn("_rn", F.row_number().over(newest))
                .where("_rn = 1").drop("_rn", BATCH_COL))
