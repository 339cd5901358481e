"""An id for every row, also where documents come without one or share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import job_dir


def with_own_ids(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Put a differing ``own_id`` before each row: (own_id, row), ``row`` a struct of all columns.

    It is the key (a whole number up to 2**62) where no other row has the same
    one. Of rows that share a key one keeps it; the others, and rows without a
    key, get ids above all keys, so they count as the last documents. Where there
    are such rows, the numbered table is stored in the job folder first, so that a
    rerun task finds the same ids.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("own_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if rows.groupBy("own_id").count().where("own_id is null or count > 1").isEmpty():
        return rows
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "own_ids")
    rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    keepers = stored.where("own_id is not null").groupBy("own_id").agg(F.min("place").alias("place"))
    highest = keepers.agg(F.max("own_id")).first()[0] or 0
    kept = keepers.select("place", F.lit(True).alias("keeps"))
    own = F.when(F.col("keeps"), F.col("own_id")).otherwise(F.col("place") + max(highest, 0) + 1)
    return stored.join(kept, "place", "left").select(own.alias("own_id"), "row")
