"""Build small topic tables for tests, with the library's declared schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from keyline.sources.topics import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (missing columns are null) and return the folder."""
    folder = tempfile.mkdtemp(prefix="keyline-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def record(partition: int, offset: int, log_seconds: float, **values) -> dict:
    return {"topic_partition": partition, "log_offset": offset, "log_time": at(log_seconds),
            **values}
