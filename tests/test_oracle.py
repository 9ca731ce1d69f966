"""Each job against its DuckDB statement over the same stored tables.

Runs over sf0.01 and over the odd copy of the tables (nulls, repeated rows,
repeated keys).  Names that are not valid UTF-8 reach Python from Spark with
replacement characters and from DuckDB as null, so for statements that
return names those values are compared as null on both sides.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from probescope.plans import jobs
from probescope.plans.oracle import ORACLE_SQL, TEXT_ORACLE_SQL

TABLES = ("probe_messages", "capture_packets", "capture_files", "oui_registry_lines",
          "telemetry_messages", "documents")
DATASETS = ("sf0.01", "odd")


def norm(v, text=False):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, str) and text and "�" in v:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, text) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, text) for x in v.values())
    return v


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL) + sorted(TEXT_ORACLE_SQL))
def test_job_matches_duckdb(spark, dataset, name):
    root, con = dataset
    text = name in TEXT_ORACLE_SQL
    sql = TEXT_ORACLE_SQL[name] if text else ORACLE_SQL[name]
    got = Counter(tuple(norm(x, text) for x in r) for r in getattr(jobs, f"{name}_job")(spark, root).collect())
    want = Counter(tuple(norm(x, text) for x in r) for r in con.execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
