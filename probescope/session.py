"""Session settings and shared folders.

Jobs read the cluster's checkpoint folder from ``spark.checkpoint.dir``: it is
the shared, fault-tolerant place for streaming checkpoints, lineage cuts and
scratch output.  Only tests and local runs set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "probescope", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue  # fixed once a streaming query has run; set it at build time
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None  # sessions without a SparkContext (Spark Connect) rely on the setting
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and scratch output")
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/probescope/{name}-{uuid.uuid4().hex}"


def stored(df, name: str):
    """Write ``df`` as Parquet in a fresh folder under the checkpoint folder and read it back.

    Cuts the lineage of a result that later steps read several times: they
    read the written files instead of recomputing the plan, and a lost
    executor costs a re-read rather than a recomputation from the source.
    The files go when the application ends.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.parquet(f"{folder}/table")
    _delete_at_end(spark, folder)
    return spark.read.parquet(f"{folder}/table")


def _delete_at_end(spark: SparkSession, folder: str) -> None:
    """Have the file system remove ``folder``, which this run made, when the application ends."""
    if getattr(spark, "_jvm", None) is None:
        return  # a remote session can't reach the file system; the cluster's own cleaning applies
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(path)
