"""Writing results: versioned tables, routed outputs, per-batch appends.

A table written here is a folder of versions: each run writes a new
``version=<time>-<id>`` folder and never touches earlier ones, and
:func:`read_latest` reads the newest. So re-running a job replaces the table's
rows (readers see only the new version) without deleting anything. Routed
outputs are one pass with ``partitionBy`` on the route label. Streaming jobs
append per micro-batch under the batch id, so a re-executed batch rewrites its
own partition instead of adding rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "version"


def new_version() -> str:
    """Sorts by time to the microsecond."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S.%f") + "-" + uuid.uuid4().hex[:12]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the version folder."""
    target = f"{path.rstrip('/')}/{VERSION_COL}={new_version()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by :func:`write_table`, also when it has no rows."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done = hadoop.Path(f"{path.rstrip('/')}/{VERSION_COL}=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    latest = max(f.getPath().getParent().getName() for f in found).partition("=")[2]
    return spark.read.parquet(path).where(F.col(VERSION_COL) == latest).drop(VERSION_COL)


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> str:
    """One pass that writes each route's rows to ``path/<route_col>=<route>``."""
    return write_table(df, path, partition_by=[route_col])


def append_batch(df: DataFrame, path: str, batch_id: int, batch_col: str = "batch_id") -> str:
    """Idempotent append for micro-batches: each batch replaces only its own folder.

    A re-executed micro-batch rewrites ``batch_id=<n>`` instead of adding rows.
    """
    (df.withColumn(batch_col, F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(batch_col).parquet(path))
    return path


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's whole table, also an empty one; a re-executed batch writes it anew."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The table that a micro-batch wrote; before the first one it has no rows."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options: str) -> DataFrame:
    """What all micro-batches wrote, with their ``batch_id``; no rows if none has run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    schema = f"{schema}, batch_id bigint"
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(file_format).options(**options).load(path)
