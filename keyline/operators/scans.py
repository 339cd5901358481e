"""Ordered per-key scans that stay parallel when one key holds most rows.

A running total, a "last value so far" or the last N rows of a key are usually
written as a window partitioned by the key. That sends every row of a key to
one task, so one hot key (a third of the data) makes one task do a third of the
job. These operators split each key's rows into ordered segments (a time or
offset bucket that is monotone in the scan order), scan every segment in
parallel under ``Window.partitionBy(key, segment)``, and fix up each segment
with a small carry-in computed from per-segment summaries. The summaries hold
one row per (key, segment), so their own per-key window is bounded by the
number of segments, not the number of rows.

The rows move through one hash exchange on (key, segment); the summaries are
partially aggregated before theirs, and the carry-in join reuses the rows'
partitioning. Scan keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_segment"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def segmented(df: DataFrame, keys: Sequence[str], segment: Column) -> DataFrame:
    """Add the segment column.

    No explicit repartition: the per-segment window asks for clustering on
    (keys, segment) and gets exactly that exchange, while the per-segment
    summaries are grouped aggregates that Spark combines map-side before their
    own (small) exchange.
    """
    return df.withColumn(SEG, segment)


def _seg_window(keys, order):
    return Window.partitionBy(*_cols(keys), F.col(SEG)).orderBy(*order)


def _carry_window(keys):
    return Window.partitionBy(*_cols(keys)).orderBy(F.col(SEG))


def _join_carry(df: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Plain equality keeps the join on the (keys, segment) hash partitioning the
    # big side already has; scan keys are never null (callers drop null keys).
    cond = [df[k] == carry[k] for k in keys] + [df[SEG] == carry[SEG]]
    out = df.join(carry, cond, "left")
    for k in list(keys) + [SEG]:
        out = out.drop(carry[k])
    return out


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Sum of ``value`` over the key's rows up to this row in ``order``.

    ``df`` must already be segmented (see :func:`segmented`); the segment must
    be non-decreasing along ``order`` within a key.
    """
    frame_end = 0 if inclusive else -1
    w = _seg_window(keys, order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = df.withColumn("_v", value).withColumn("_local", F.sum("_v").over(w))
    totals = local.groupBy(*keys, SEG).agg(F.sum("_v").alias("_seg_total"))
    carry = totals.select(
        *keys, SEG,
        F.sum("_seg_total").over(_carry_window(keys).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    res = _join_carry(local, carry, keys)
    return res.withColumn(out, F.coalesce(F.col("_local"), F.lit(0)) +
                          F.coalesce(F.col("_carry"), F.lit(0))).drop(
        "_v", "_local", "_carry")


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Greatest non-null ``value`` over the key's rows up to this row (or before it)."""
    frame_end = 0 if inclusive else -1
    w = _seg_window(keys, order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = df.withColumn("_v", value).withColumn("_local", F.max("_v").over(w))
    totals = local.groupBy(*keys, SEG).agg(F.max("_v").alias("_seg_max"))
    carry = totals.select(
        *keys, SEG,
        F.max("_seg_max").over(_carry_window(keys).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    res = _join_carry(local, carry, keys)
    return res.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop(
        "_v", "_local", "_carry")


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               value: Column, position: Column, out: str,
               inclusive: bool = True) -> DataFrame:
    """The last non-null ``value`` among the key's rows up to this row.

    ``position`` is a comparable column (usually a struct) that orders rows
    like ``order``; it picks the last value of each segment for the carry-in.
    """
    return carry_last_many(df, keys, order, {out: value}, position, inclusive)


def carry_last_many(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    values: dict[str, Column], position: Column,
                    inclusive: bool = True) -> DataFrame:
    """:func:`carry_last` for several columns at once: one window, one summary, one join."""
    frame_end = 0 if inclusive else -1
    w = _seg_window(keys, order).rowsBetween(Window.unboundedPreceding, frame_end)
    names = list(values)
    local = df
    for i, name in enumerate(names):
        local = local.withColumn(f"_v{i}", values[name])
    local = local.withColumn("_p", position)
    for i in range(len(names)):
        local = local.withColumn(f"_l{i}", F.last(f"_v{i}", ignorenulls=True).over(w))
    # One summary row per segment, also for segments whose values are all
    # null, so that the carry-in reaches them too.
    lasts = df.withColumn("_p", position)
    for i, name in enumerate(names):
        lasts = lasts.withColumn(f"_v{i}", values[name])
    lasts = lasts.groupBy(*keys, SEG).agg(*[
        F.max_by(f"_v{i}", F.when(F.col(f"_v{i}").isNotNull(), F.col("_p"))).alias(f"_s{i}")
        for i in range(len(names))])
    cw = _carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(*keys, SEG, *[
        F.last(f"_s{i}", ignorenulls=True).over(cw).alias(f"_c{i}") for i in range(len(names))])
    res = _join_carry(local, carry, keys)
    for i, name in enumerate(names):
        res = res.withColumn(name, F.coalesce(F.col(f"_l{i}"), F.col(f"_c{i}")))
    drop = ["_p"] + [f"_{k}{i}" for i in range(len(names)) for k in ("v", "l", "c")]
    return res.drop(*drop)


def stock_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], added: Column, taken: Column,
                 held: str, total: str) -> DataFrame:
    """What a key holds before this row, ``held``, and all that was added before it, ``total``.

    Each row adds or takes away; taking more than is held leaves nothing, never a
    debt. With S the plain running balance, that is S minus its lowest point so
    far (zero included), so segments need only their sum and their lowest point.
    """
    w = _seg_window(keys, order)
    to_here, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    local = df.withColumn("_add", added.cast("bigint")).withColumn("_change", F.col("_add") - taken)
    local = local.withColumn("_level", F.sum("_change").over(to_here))
    sums = local.groupBy(*keys, SEG).agg(F.sum("_change").alias("_sum"), F.sum("_add").alias("_added"), F.min("_level").alias("_lowest"))
    earlier = _carry_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, SEG, "_lowest", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in ("_sum", "_added")])
    carry = sums.select(*keys, SEG, "_sum0", "_added0", F.min(F.col("_sum0") + F.col("_lowest")).over(earlier).alias("_low0"))
    rows = local.withColumn("_low", F.min("_level").over(before)).withColumn("_total", F.coalesce(F.sum("_add").over(before), F.lit(0)))
    rows = _join_carry(rows, carry, keys)
    level = F.col("_sum0") + F.col("_level") - F.col("_change")
    lowest = F.least(F.lit(0), F.col("_low0"), F.col("_sum0") + F.col("_low"))
    return (rows.withColumn(held, level - lowest).withColumn(total, F.col("_added0") + F.col("_total"))
            .drop("_add", "_change", "_level", "_low", "_total", "_sum0", "_added0", "_low0"))


def last_n_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  value: Column, n: int, out: str) -> DataFrame:
    """Array of the key's last ``n`` values up to and including this row, oldest first.

    Each segment collects a sliding frame of ``n`` rows. Its first rows borrow
    a "halo": the last ``n - 1`` values before the segment, gathered from the
    tails (last ``n - 1`` values) of up to ``n - 1`` earlier segments; each
    non-empty segment gives at least one value, so that many always suffice.
    """
    w_seg = _seg_window(keys, order)
    local = (df.withColumn("_v", value)
             .withColumn("_win", F.collect_list("_v").over(w_seg.rowsBetween(-(n - 1), 0))))
    # Each segment's last n - 1 values: a top-(n - 1) per segment, which Spark
    # limits map-side (WindowGroupLimit) before the shuffle.
    newest_first = Window.partitionBy(*_cols(keys), F.col(SEG)).orderBy(
        *[c.desc() for c in order])
    last_rows = (df.withColumn("_v", value)
                 .withColumn("_rk", F.row_number().over(newest_first))
                 .where(F.col("_rk") <= n - 1))
    tails = last_rows.groupBy(*keys, SEG).agg(F.transform(F.array_sort(F.collect_list(
        F.struct((-F.col("_rk")).alias("k"), F.col("_v").alias("v")))), lambda x: x["v"])
        .alias("_tail"))
    halo = tails.select(
        *keys, SEG,
        F.collect_list("_tail").over(_carry_window(keys).rowsBetween(-(n - 1), -1))
        .alias("_prev_tails"))
    flat = F.flatten("_prev_tails")
    halo = halo.select(*keys, SEG, F.slice(
        flat, F.greatest(F.size(flat) - (n - 1) + 1, F.lit(1)), n - 1).alias("_halo"))
    res = _join_carry(local, halo, keys)
    full = F.concat(F.coalesce(F.col("_halo"), F.array().cast(res.schema["_win"].dataType)),
                    F.col("_win"))
    return (res.withColumn(out, F.slice(full, F.greatest(F.size(full) - n + 1, F.lit(1)),
                                        F.lit(n)))
            .drop("_v", "_win", "_halo"))
