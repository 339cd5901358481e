"""Vector search in tiles: blocks of queries against tiles of all vectors.

Vectors are packed into tiles of a few thousand rows, queries into blocks. Both
are dealt out once, and one task takes a share of the tiles and a share of the
blocks. Tiles stream through it while it keeps each of its queries' best rows, so
a task holds a bounded share of the queries and never all vectors or all scores.
What a query has found so far bounds what it still wants from the next tile, so
few scores are looked at one by one. The short lists then merge in one exchange
by query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
QUERY_ROWS = 8192
SLICE_ROWS = 1024  # queries of a block that are searched at once

_LONG = np.iinfo(np.int64)

#: (query ids, query vectors, bounds) -> query rows, tile rows and scores. The bounds are those of ``Keep``, none at first.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: Opens a tile for searches: (ids in ascending order, vectors, the tile's index).
Tile = Callable[[np.ndarray, np.ndarray, bytes], Search]
#: (query vectors, query rows, ids, scores) -> places of the pairs to keep after each tile, and bounds of what is still wanted.
Keep = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

QUERY_BYTES = 32_000_000  # query vectors that one task holds
SHARES = 4  # tasks for each core


def usable_vectors(vectors: DataFrame, key: str, vector: str, zero: bool = True) -> DataFrame:
    """(id bigint, vector array<double>) of rows that can take part in a search.

    Left out are null ids, null or empty vectors, vectors with null or
    non-finite components, those whose length is not the table's usual one and,
    with ``zero=False``, those of length zero.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    usual = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(usual))
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def _pack(rows: DataFrame, size: int, index: Callable[[np.ndarray], bytes] | None = None) -> DataFrame:
    """Pack (id, vector) rows into tiles of up to ``size``: (ids, kind, vectors, index), ids ascending.

    Vectors are stored as floats of the smallest ``kind`` that holds them exactly.
    """

    def tile(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        with np.errstate(over="ignore"):
            short = vectors.astype(np.float32)
        stored = short if np.array_equal(short, vectors) else vectors
        parts = [ids.tobytes(), stored.dtype.str, stored.tobytes(), index(vectors) if index else b""]
        return pa.RecordBatch.from_arrays([pa.array([p]) for p in parts], ["ids", "kind", "vectors", "index"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            vectors = new if vectors is None else np.concatenate([vectors, new])
            while len(ids) >= size:
                yield tile(ids[:size], vectors[:size])
                ids, vectors = ids[size:], vectors[size:]
        if len(ids):
            yield tile(ids, vectors)

    return rows.mapInArrow(tiles, "ids binary, kind string, vectors binary, index binary")


def tile_pairs(queries: DataFrame, rows: DataFrame, tile: Tile, keep: Keep, score_type: str,
               index: Callable[[np.ndarray], bytes] | None = None) -> DataFrame:
    """Pairs that searches of a ``tile`` find and ``keep`` retains in some task: (query_id, vec_id, score).

    Query ids must differ. Every block of queries meets every tile once. Tiles and
    blocks are each written once and read by all tasks that need them, and neither
    side is ever gathered on the driver.
    """
    count, width = queries.agg(F.count("id"), F.max(F.size("vector"))).first()
    block_shares = max(1, ceil(count * (width or 0) * 8 / QUERY_BYTES))
    tile_shares = ceil(SHARES * rows.sparkSession.sparkContext.defaultParallelism / block_shares)
    blocks = _pack(queries, QUERY_ROWS).select(F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"), F.col("vectors").alias("query_vectors"))
    met = _pack(rows, TILE_ROWS, index).repartition(tile_shares).crossJoin(blocks.repartition(block_shares).hint("shuffle_replicate_nl"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {}  # of each slice of a block, by its first query's id
        for batch in batches:
            for row in range(batch.num_rows):
                ids, kind, data, extra, query_ids, query_kind, query_data = (column[row].as_py() for column in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                query_vectors = np.frombuffer(query_data, query_kind).reshape(len(query_ids), -1)
                search = tile(ids, np.frombuffer(data, kind).reshape(len(ids), -1).astype(np.float64), extra)
                for at in range(0, len(query_ids), SLICE_ROWS):
                    some, vectors = query_ids[at : at + SLICE_ROWS], query_vectors[at : at + SLICE_ROWS].astype(np.float64)
                    _, before, bounds = kept.get(some[0], (None, None, None))
                    q, r, scores = search(some, vectors, bounds)
                    if before and not len(q):
                        continue
                    found = q, ids[r], scores
                    if before:
                        found = tuple(np.concatenate(part) for part in zip(before, found, strict=True))
                    stay, bounds = keep(vectors, *found)
                    kept[some[0]] = some, tuple(part[stay] for part in found), bounds
        for query_ids, (q, ids, scores), _ in kept.values():
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return met.mapInArrow(best, f"query_id bigint, vec_id bigint, score {score_type}")


def whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers; those beyond a long become its nearest value.

    No partial sum exceeds the product of two vectors' lengths. Below 2**24 short
    floats lose nothing, and below 2**53 doubles; the result has the type used.
    """
    lengths = [np.sqrt((side * side).sum(axis=1).max(initial=0)) for side in (left, right)]
    if lengths[0] * lengths[1] < 2**23:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if lengths[0] * lengths[1] < 2**52:
        return left @ right.T
    left, right = (np.frompyfunc(int, 1, 1)(side) for side in (left, right))
    return np.clip(left @ right.T, _LONG.min, _LONG.max).astype(np.int64)


def leave_out_own(allowed: np.ndarray, query_ids: np.ndarray, ids: np.ndarray) -> None:
    """Clear the places where a query meets rows of its own id; ``ids`` ascend."""
    first, end = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    for q in np.flatnonzero(end > first):
        allowed[q, first[q] : end[q]] = False


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each line's ``k`` highest allowed scores; ties go to the earlier column."""
    wide = np.flatnonzero(np.count_nonzero(allowed, axis=1) > k)
    if len(wide):
        least = _LONG.min if scores.dtype.kind == "i" else -np.inf
        some = np.where(allowed[wide], scores[wide], least)
        last = np.partition(some, some.shape[1] - k, axis=1)[:, -k][:, None]
        above, level = allowed[wide] & (some > last), allowed[wide] & (some == last)
        room = k - np.count_nonzero(above, axis=1)[:, None]
        allowed = allowed.copy()
        allowed[wide] = above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= room))
    return places(allowed)


def places(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines and columns of the true elements, in order; fast where they are few, as eight are looked at together."""
    flat = np.ascontiguousarray(chosen).reshape(-1)
    whole = len(flat) // 8 * 8
    near = (np.flatnonzero(flat[:whole].view(np.uint64))[:, None] * 8 + np.arange(8)).reshape(-1)
    found = np.concatenate([near[flat[near]], whole + np.flatnonzero(flat[whole:])])
    return np.divmod(found, chosen.shape[1])


def best_first(q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The order by query, then from the highest score, ties by id."""
    down = ~scores if scores.dtype.kind == "i" else -scores  # the least long has no negative
    return np.lexsort((ids, down, q))


def places_in_group(groups: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, among the equal ones of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def search_tiles(queries: DataFrame, rows: DataFrame, k: int, tile: Tile, score_type: str,
                 index: Callable[[np.ndarray], bytes] | None = None) -> DataFrame:
    """Each query's ``k`` best rows: (query_id, rank from 1, vec_id, score), ties to the smaller id.

    The bounds that a search gets are each query's ``k``-th best score so far, the
    least value while it has fewer. A query id that repeats is answered once, with
    its smallest vector; rows that repeat are separate candidates.
    """

    def top(vectors: np.ndarray, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = best_first(q, ids, scores)
        place = places_in_group(q[order])
        last = order[place == k - 1]
        bounds = np.full(len(vectors), _LONG.min if scores.dtype.kind == "i" else -np.inf, scores.dtype)
        bounds[q[last]] = scores[last]
        return order[place < k], bounds

    single = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    found = tile_pairs(single, rows, tile, top, score_type, index)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
