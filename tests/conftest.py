from __future__ import annotations

import os
import tempfile

import pytest

from probescope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("probescope-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def records(spark, lines, topic="probe-lines", partition=0, start_offset=0):
    """Broker records carrying ``lines`` (bytes or text; None is a tombstone)."""
    rows = []
    for i, line in enumerate(lines):
        value = line.encode("utf-8") if isinstance(line, str) else line
        rows.append((topic, partition, start_offset + i, None, None,
                     bytearray(value) if value is not None else None))
    schema = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
              "key binary, value binary")
    return spark.createDataFrame(rows, schema)
