"""Event-time windows: tumbling, hopping, session and sliding, plus lateness.

Tumbling and hopping counts are grouped aggregates over ``window()``; Spark
combines them map-side, so hot keys are reduced before the shuffle.

Sessions and sliding counts are per-key ordered computations. Both are split
by an epoch-aligned time bucket so that a hot key is spread over many tasks:
sessions are built per (key, bucket) and only the first and last session of
each bucket are merged across bucket edges; sliding counts copy each row into
the next bucket as a "halo" so a range frame never needs more than its own and
the previous bucket.

Lateness follows the per-partition rule of a stream processor: a record is late
when an earlier record of its source partition already had an event time at or
past its window's end plus grace. The running maximum per partition is a
segmented scan over offset ranges, so a large partition is not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators import scans

MICROS = 1_000_000


def _interval(seconds: float) -> Column:
    return F.expr(f"INTERVAL {int(seconds * MICROS)} MICROSECONDS")


def window_bounds(ts: str | Column, size_seconds: float) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    size = int(size_seconds * MICROS)
    start = F.timestamp_micros(F.floor(F.unix_micros(t) / size) * size)
    return start, start + _interval(size_seconds)


def windowed_counts(df: DataFrame, keys: Sequence[str], ts: str, size_seconds: float,
                    slide_seconds: float | None = None, count_col: str = "count",
                    extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Count per key and window: tumbling, or hopping when ``slide`` is given."""
    if slide_seconds:
        return _hopping_counts(df, keys, ts, size_seconds, slide_seconds, count_col, extra_aggs)
    win = F.window(F.col(ts), f"{int(size_seconds * MICROS)} microseconds")
    out = (df.where(F.col(ts).isNotNull()).groupBy(*keys, win.alias("_w"))
           .agg(F.count(F.lit(1)).alias(count_col), *extra_aggs))
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_w")])


#: Hopping windows whose rows move together.
WINDOWS_PER_BUCKET = 120


def _hopping_counts(df: DataFrame, keys: Sequence[str], ts: str, size_seconds: float, slide_seconds: float,
                    count_col: str, extra_aggs: Sequence[Column]) -> DataFrame:
    """Rows move once per bucket of neighbouring windows; their copies for each window are made after that."""
    size, slide = int(size_seconds * MICROS), int(slide_seconds * MICROS)
    us, first_here = F.unix_micros(ts), F.col("_bucket") * WINDOWS_PER_BUCKET
    placed = (df.where(F.col(ts).isNotNull())
              .withColumn("_first", F.floor((us - size) / slide) + 1).withColumn("_last", F.floor(us / slide))
              .withColumn("_bucket", F.explode(F.expr(
                  f"sequence(floor(_first / {WINDOWS_PER_BUCKET}), floor(_last / {WINDOWS_PER_BUCKET}))")))
              .repartition(*keys, "_bucket"))
    out = (placed.withColumn("_w", F.explode(F.sequence(F.greatest("_first", first_here), F.least("_last", first_here + WINDOWS_PER_BUCKET - 1))))
           .groupBy(*keys, "_bucket", "_w").agg(F.count(F.lit(1)).alias(count_col), *extra_aggs))
    start = F.timestamp_micros(F.col("_w") * slide)
    return out.select(*keys, start.alias("window_start"), (start + _interval(size_seconds)).alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_bucket", "_w")])


def late_flags(df: DataFrame, partition_col: str, offset_col: str, event_time: str,
               size_seconds: float, grace_seconds: float,
               offsets_per_segment: int = 100_000) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``is_late`` to every row.

    A row is late when a row earlier in its partition (by offset) has event
    time >= window_end + grace.
    """
    start, end = window_bounds(event_time, size_seconds)
    d = df.withColumn("window_start", start).withColumn("window_end", end)
    seg = scans.segmented(d, [partition_col],
                          F.floor(F.col(offset_col) / offsets_per_segment))
    scanned = scans.running_max(seg, [partition_col], [F.col(offset_col)],
                                F.col(event_time), "_seen_before", inclusive=False)
    late = F.coalesce(F.col("_seen_before") >= F.col("window_end") + _interval(grace_seconds),
                      F.lit(False))
    return scanned.withColumn("is_late", late).drop("_seen_before", scans.SEG)


def final_windows(counts: DataFrame, max_event_time: Column, grace_seconds: float) -> DataFrame:
    """Keep windows that have closed: ``window_end + grace <= max_event_time``."""
    return counts.where(F.col("window_end") + _interval(grace_seconds) <= max_event_time)


def _runs(rows: DataFrame, parts: Sequence[str], gap: int, end: str, n: Column) -> DataFrame:
    """Rows of a part that start at most ``gap`` after the end of the one before, as one row each.

    The rows are sorted once. A run's end and count are read off where the next
    run starts, so nothing is grouped. ``_outer`` marks a part's first and last run.
    """
    w = Window.partitionBy(*[F.col(p) for p in parts]).orderBy("_start")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, seen = F.lag(end).over(w), F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)) - n
    first = rows.select(*parts, "_start", before.alias("_before"), seen.alias("_seen"), F.max(end).over(whole).alias("_final"),
                        F.sum(n).over(whole).alias("_all")).where(F.col("_before").isNull() | (F.col("_start") - F.col("_before") > gap))
    next_end = F.lead("_before").over(w)
    return first.select(*parts, "_start", F.coalesce(next_end, "_final").alias("_end"),
                        (F.coalesce(F.lead("_seen").over(w), "_all") - F.col("_seen")).alias("_n"),
                        (F.col("_before").isNull() | next_end.isNull()).alias("_outer"))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float,
             bucket_seconds: float = 3600.0) -> DataFrame:
    """Activity sessions per key: a gap greater than ``gap`` starts a new one.

    Returns keys, ``session_start`` (first time), ``session_end`` (last time)
    and ``trade_count``-style ``event_count``.
    """
    gap = int(gap_seconds * MICROS)
    d = df.where(F.col(ts).isNotNull()).select(
        *keys, F.unix_micros(F.col(ts)).alias("_start"))
    seg = scans.segmented(d, keys, F.floor(F.col("_start") / int(bucket_seconds * MICROS)))
    local = _runs(seg, [*keys, scans.SEG], gap, "_start", F.lit(1))
    # Only a bucket's outer sessions can go on in another bucket; the others stay apart by bucket.
    local = local.withColumn(scans.SEG, F.when(~F.col("_outer"), F.col(scans.SEG)))
    return _runs(local, [*keys, scans.SEG], gap, "_end", F.col("_n")).select(
        *keys, F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("_n").cast("bigint").alias("event_count"))


def merge_sessions(sessions: DataFrame, keys: Sequence[str], count_col: str, gap_seconds: float) -> DataFrame:
    """Join a key's sessions that overlap or lie at most ``gap_seconds`` apart; their counts add up."""
    earlier = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    end_so_far = F.max(F.unix_micros("session_end")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - end_so_far > int(gap_seconds * MICROS)
    numbered = sessions.withColumn("_new", F.coalesce(apart.cast("int"), F.lit(1))).withColumn("_n", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_n").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                             F.sum(count_col).alias(count_col)).drop("_n")


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str, span_seconds: float,
                   out: str, bucket_seconds: float | None = None) -> DataFrame:
    """Per row: rows of the same key with time in ``[t - span, t]``, ties included."""
    width = int(max(bucket_seconds or span_seconds, span_seconds) * MICROS)
    span = int(span_seconds * MICROS)
    d = df.where(F.col(ts).isNotNull()).withColumn("_us", F.unix_micros(F.col(ts)))
    d = d.withColumn("_b", F.floor(F.col("_us") / width))
    own = d.withColumn("_own", F.lit(True))
    halo = d.select(*keys, "_us", (F.col("_b") + 1).alias("_b")).withColumn("_own", F.lit(False))
    both = own.unionByName(halo, allowMissingColumns=True)
    seg = both.withColumn(scans.SEG, F.col("_b"))
    w = (Window.partitionBy(*[F.col(k) for k in keys], F.col(scans.SEG))
         .orderBy("_us").rangeBetween(-span, 0))
    return (seg.withColumn(out, F.count(F.lit(1)).over(w)).where("_own")
            .drop("_us", "_b", "_own", scans.SEG))
