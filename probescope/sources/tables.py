"""Stored input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROBE_MESSAGES = "probe_messages"
CAPTURE_PACKETS = "capture_packets"
CAPTURE_FILES = "capture_files"
OUI_REGISTRY_LINES = "oui_registry_lines"
TELEMETRY_MESSAGES = "telemetry_messages"
DOCUMENTS = "documents"
CAPTURE_BLOBS = "capture_blobs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream; each micro-batch takes all waiting files unless limited.

    ``root/name.parquet`` may be a single file or a folder of part files; new
    files landing in the folder are picked up by later micro-batches.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # The file source watches folders: watch the table's folder for this one name.
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the Hadoop file system the session uses."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
    except Exception:
        import os  # a session without JVM access: local paths only
        return os.path.isfile(path)
