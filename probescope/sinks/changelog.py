"""Idempotent per-batch output of streaming jobs.

Each micro-batch is written to its own ``batch_id=<n>`` folder in overwrite
mode, so a batch replayed after a failure replaces its earlier attempt
instead of adding to it.  The current state of a keyed result is the latest
row of each key across batches; a snapshot result is the newest batch.

Every so many batches the state of a keyed result is also written as a whole
beside the log.  Readers start from there and open later batches only, however
long a job has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between two snapshots of a keyed result.
SNAPSHOT_EVERY = 100


def batch_path(path: str, batch_id: int) -> str:
    """The folder of one micro-batch."""
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<batch_id>``.

    With ``keys``, every ``SNAPSHOT_EVERY``-th batch also writes the latest row
    of each key to ``path.snapshots``.
    """
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))
    if keys is not None and (batch_id + 1) % SNAPSHOT_EVERY == 0:
        # A repeated batch must not read the snapshot that it is about to replace.
        state = _latest_rows(_log(df.sparkSession, path, batch_id, batch_id - 1), keys)
        state.write.mode("overwrite").parquet(batch_path(_snapshots(path), batch_id))


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}.snapshots"


def _batches(spark: SparkSession, path: str) -> list[int] | None:
    """Ids of the finished batches under ``path``, from the names of its folders; None if the file system can't be asked."""
    if getattr(spark, "_jvm", None) is None:
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return [int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")
            and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))]


def _log(spark: SparkSession, path: str, last: int | None = None, last_snapshot: int | None = None) -> DataFrame:
    """Rows with their ``batch_id``: the newest snapshot and the batches after it, none later than those named."""
    batches = _batches(spark, path)
    if not batches:
        return spark.read.parquet(path)
    snapshots = [b for b in _batches(spark, _snapshots(path)) if last_snapshot is None or b <= last_snapshot]
    newest = max(snapshots, default=-1)
    later = [batch_path(path, b) for b in sorted(batches) if b > newest and (last is None or b <= last)]
    log = spark.read.option("basePath", path).parquet(*later) if later else None
    if newest < 0:
        return log
    snapshot = spark.read.parquet(batch_path(_snapshots(path), newest))
    return snapshot if log is None else snapshot.unionByName(log)


def _latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key (for no keys: of all), with its ``batch_id``."""
    values = [c for c in log.columns if c not in set(keys)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.where(F.col("_row").isNotNull()).select(*keys, "_row.*")


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], last: int | None = None) -> DataFrame:
    """Per key, the row of the latest batch that wrote it, up to batch ``last`` if one is named."""
    return _latest_rows(_log(spark, path, last, last), keys).drop("batch_id")


def newest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest batch written under ``path``."""
    batches = _batches(spark, path)
    if batches:
        return spark.read.parquet(batch_path(path, max(batches)))
    log = spark.read.parquet(path)
    return log.where(F.col("batch_id") == log.agg(F.max("batch_id")).scalar()).drop("batch_id")
