"""Hard negatives for training an embedding model, mined by a secondary sort.

For an anchor, rows of its own label with the highest scores are positives. A
good negative has another label and scores close to a positive, but not so close
that it may be mislabelled: between a lower and an upper share of the positive's
score.

Scores are computed in tiles. The first pass finds each anchor's positives, the
second the rows that one task can add to their windows. Each such pair becomes one
binary key (anchor, descending score, positives first, id). Sorting those keys
within partitions brings an anchor's pairs together in score order, so one
streaming iterator opens a window at each positive and emits negatives as they
come by. It holds one anchor's open windows and never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.vector_tiles import best_first, best_places, leave_out_own, places, search_tiles, tile_pairs, usable_vectors, whole_products

#: Sorts as bytes in the order wanted: longs are stored big-endian with their sign bit turned.
_KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)
_MOST = np.iinfo(np.int64).max


def _same_label(k: int):
    """Finds a tile's best rows of the query's own label; the label is each vector's first component."""

    def tile(ids, rows, _):
        labels, vectors = np.ascontiguousarray(rows[:, 0]), rows[:, 1:]

        def search(query_ids, queries, least):
            scores = whole_products(queries[:, 1:], vectors)
            if least is None:
                allowed = queries[:, :1] == labels
                leave_out_own(allowed, query_ids, ids)
                q, r = best_places(scores, allowed, k)
            else:
                q, r = places(scores >= least.astype(scores.dtype)[:, None])
                own = (queries[q, 0] == labels[r]) & (query_ids[q] != ids[r])
                q, r = q[own], r[own]
            return q, r, scores[q, r].astype(np.int64)

        return search

    return tile


def _keys(anchors: np.ndarray, scores: np.ndarray, negative: int, ids: np.ndarray) -> pa.RecordBatch:
    keys = np.empty(len(ids), _KEY)
    keys["anchor"] = anchors.astype(np.int64).view(np.uint64) ^ _SIGN
    keys["score"] = ~(scores.astype(np.int64).view(np.uint64) ^ _SIGN)
    keys["negative"] = negative
    keys["id"] = ids.astype(np.int64).view(np.uint64) ^ _SIGN
    ends = np.arange(len(ids) + 1, dtype=np.int32) * _KEY.itemsize
    return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])], ["key"])


def _longs(part: np.ndarray) -> np.ndarray:
    return (part.astype(np.uint64) ^ _SIGN).view(np.int64)


def _share(scores, percent: int, up: bool):
    """``percent`` % of whole scores, rounded up or down, without leaving the range of a long."""
    whole, rest = scores // 100, scores % 100
    return whole * percent + (-((-rest * percent) // 100) if up else rest * percent // 100)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, scale: int = 256,
                   lowest: int = 30, highest: int = 90, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score).

    Components become floor(``scale`` * x); a score is their inner product as a
    long. An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. For each, the answer holds the first ``negatives`` rows of
    other labels that score from ``lowest`` to ``highest`` percent of it. Ties go to
    the smaller id. ``is_anchor`` is a condition on ``id``. Rows without a label or
    a usable vector take no part. An id that repeats is one anchor (with its
    smallest label and vector), but each of its rows is a candidate. A positive with
    a score below zero has no negatives. No rows give no rows; other columns are
    not read.
    """
    scaled = F.transform(vector, lambda x: _floor(x.cast("double") * scale))
    rows = usable_vectors(vectors.select(F.col(key).alias("id"), F.concat(F.array(F.col(label).cast("double")), scaled).alias("vector")), "id", "vector")
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_tiles(anchors, rows, positives, _same_label(positives), "bigint").where("score >= 0").checkpoint()

    # A long travels as two whole doubles in front of the anchor's vector; -1 stands for a missing positive.
    scores = F.sort_array(F.collect_list("score"), asc=False)
    padded = F.concat(scores, F.array_repeat(F.lit(-1).cast("bigint"), F.lit(positives) - F.size(scores)))
    halves = F.concat(F.transform("s", lambda s: F.shiftright(s, 32).cast("double")), F.transform("s", lambda s: s.bitwiseAND(0xFFFFFFFF).cast("double")))
    opened = (found.groupBy(F.col("query_id").alias("id")).agg(padded.alias("s")).join(anchors, "id")
              .select("id", F.concat(halves, "vector").alias("vector")))

    def opened_windows(queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each place among the positives: all anchors' positive scores, and the lowest and highest score of their windows."""
        tops = (queries[:, :positives].astype(np.int64) << 32) | queries[:, positives : 2 * positives].astype(np.int64)
        return [(top, _share(top, lowest, True), _share(top, highest, False)) for top in tops.T]

    def in_windows(ids, rows, _):
        labels, vectors = np.ascontiguousarray(rows[:, 0]), rows[:, 1:]

        def search(query_ids, queries, bounds):
            products = whole_products(queries[:, 2 * positives + 1 :], vectors)
            windows = opened_windows(queries)
            least = np.array([least for _, least, _ in windows]) if bounds is None else bounds
            tops, most = np.array([top for top, _, _ in windows]), np.array([most for _, _, most in windows])
            lowest_wanted = np.where(tops >= 0, least, _MOST).min(axis=0).astype(products.dtype)[:, None]
            highest_wanted = most.max(axis=0).astype(products.dtype)[:, None]
            a, r = places((products >= lowest_wanted) & (products <= highest_wanted))
            other = queries[a, 2 * positives] != labels[r]
            a, r = a[other], r[other]
            scores, wanted = products[a, r].astype(np.int64), np.zeros(len(a), bool)
            for top, low, high in zip(tops, least, most):
                wanted |= (top[a] >= 0) & (scores >= low[a]) & (scores <= high[a])
            return a[wanted], r[wanted], scores[wanted]

        return search

    def still_wanted(queries, a, ids, scores):
        order = best_first(a, ids, scores)
        a, scores, wanted, bounds = a[order], scores[order], np.zeros(len(order), bool), []
        starts = np.searchsorted(a, a)
        for top, least, most in opened_windows(queries):
            inside = (top[a] >= 0) & (scores >= least[a]) & (scores <= most[a])
            before = np.cumsum(inside) - inside
            place = before - before[starts]
            wanted |= inside & (place < negatives)
            last = inside & (place == negatives - 1)
            least[a[last]] = scores[last]  # a full window only takes better rows
            bounds.append(least)
        return order[wanted], np.array(bounds)

    def keys_of(pairs: DataFrame, negative: int) -> DataFrame:
        return pairs.select("query_id", "score", "vec_id").mapInArrow(
            lambda batches: (_keys(b.column(0).to_numpy(), b.column(1).to_numpy(), negative, b.column(2).to_numpy()) for b in batches), "key binary")

    near = keys_of(tile_pairs(opened, rows, in_windows, still_wanted, "bigint"), 1)
    own = keys_of(found, 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_windows = None, []
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), _KEY)
            out = []
            for a, score, negative, i in zip(_longs(keys["anchor"]).tolist(), _longs(~keys["score"]).tolist(), keys["negative"].tolist(),
                                             _longs(keys["id"]).tolist(), strict=True):
                if a != anchor:
                    anchor, open_windows = a, []
                if not negative:
                    open_windows.append([i, score, _share(score, lowest, True), _share(score, highest, False), 0])
                    continue
                for window in open_windows:
                    positive, top, least, most, rank = window
                    if rank < negatives and least <= score <= most:
                        window[4] = rank + 1
                        out.append((a, positive, rank + 1, i, top, score))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == 2 else pa.int64()) for n, c in enumerate(columns)],
                                             ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return (own.union(near).repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")
            .mapInArrow(emit, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"))


def _floor(x):
    """Floor as a double, also beyond the range of a long."""
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


#: What ``hard_negatives`` returns, over a view ``vectors`` (vec_id, embedding, label) of usable rows, for anchors divisible by 100.
HARD_NEGATIVES_SQL = """
WITH whole AS (
  SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM vectors
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)),
scored AS (
  SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, list_inner_product(a.v, b.v)::BIGINT AS score
  FROM whole a JOIN whole b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
  SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id, row_number() OVER w AS rank, vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same AND 30 * positive_score <= 100 * score AND 100 * score <= 90 * positive_score
WINDOW w AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""
