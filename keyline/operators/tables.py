"""Changelog tables: latest value per key, and a table's stream of updates.

A changelog holds every version of a keyed value; a null value (a tombstone)
deletes the key. The snapshot keeps, per key, the version that arrived last and
only then drops deleted keys, so a delete hides every earlier version.

``latest_by_key`` is one aggregate (``max_by`` over the arrival position),
which Spark computes with a map-side partial aggregate: a hot key is reduced
inside each input task before the shuffle, so it costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators import scans


def latest_by_key(df: DataFrame, keys: Sequence[str], position: Column,
                  value_cols: Sequence[str], deleted: Column | None = None,
                  keep_deleted: bool = False) -> DataFrame:
    """One row per key with the values of its last version by ``position``."""
    cols = list(value_cols)
    vals = F.struct(*[F.col(c) for c in cols],
                    (deleted if deleted is not None else F.lit(False)).alias("_deleted"))
    snap = df.groupBy(*keys).agg(F.max_by(vals, position).alias("_last"))
    if not keep_deleted:
        snap = snap.where(~F.col("_last._deleted"))
    return snap.select(*keys, *[F.col("_last")[c].alias(c) for c in cols],
                       *([F.col("_last._deleted").alias("deleted")] if keep_deleted else []))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   value: Column, position: Column, segment: Column, out: str) -> DataFrame:
    """The value of the key's previous row in ``order`` (null for its first row).

    Built on the segmented scan so a hot key is not one task: the previous row's
    value is the "last value before this row" where every row carries a value
    (wrapped in a struct, so a null payload is still a row).
    """
    seg = scans.segmented(df, keys, segment)
    wrapped = F.struct(value.alias("v"))
    res = scans.carry_last(seg, keys, order, wrapped, position, "_prev", inclusive=False)
    return res.withColumn(out, F.col("_prev.v")).drop("_prev", scans.SEG)
