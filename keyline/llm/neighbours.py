"""Approximate nearest neighbours by collision-counting hashing.

Every hash function is one random projection, kept as a sorted array that is cut
into blocks of equally many rows. A query opens a window of blocks around its own
projection in each array; rows inside many windows are likely near. Virtual
rehashing widens all windows step by step until enough rows collide often, and
only those are verified on the original vectors. A row lies in one block of each
array, so one matrix product counts the collisions of many queries and rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.vector_tiles import leave_out_own, places, search_tiles, usable_vectors

HASHES = 128  # sorted arrays in each tile
BLOCKS = 8  # blocks of each array
THRESHOLD = 0.6  # share of the arrays in which a candidate must collide
VERIFIED = 0.08  # share of a tile that must pass the threshold before widening ends
FIRST_WINDOW, WIDENING = 0.78, 1.15  # half width at first, in units of the longest vector, and its growth


def _projections(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Projections of vectors scaled by the longest one's length.

    A further component lifts all rows to equal length, which turns the largest
    inner product into the smallest distance. Queries get length one and zero there.
    """
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, HASHES))
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    if query:
        return (vectors / lengths) @ lines[:-1]
    scaled = vectors / longest
    lift = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
    return scaled @ lines[:-1] + lift * lines[-1]


def sorted_arrays(longest: float):
    """Builds a tile's index: the first value of each array's blocks, and every row's block in each array."""

    def build(vectors: np.ndarray) -> bytes:
        values = _projections(vectors, longest, query=False)
        order = np.argsort(values, axis=0, kind="stable")
        first = np.arange(BLOCKS) * len(vectors) // BLOCKS
        block = (np.searchsorted(first, np.arange(len(vectors)), "right") - 1).astype(np.uint8)
        blocks = np.empty(order.shape, np.uint8)
        np.put_along_axis(blocks, order, block[:, None], axis=0)
        return np.take_along_axis(values, order[first], axis=0).T.tobytes() + blocks.tobytes()

    return build


def _window_counts(blocks: np.ndarray):
    """Counts the arrays in which a tile's rows lie inside queries' windows, given every row's block in each array.

    Three rows share one column of the matrix product: a short float holds three
    counts of up to 255 in its 24 bits, so each count is one byte of the result.
    """
    third = -(-len(blocks) // 3)
    lies_in = np.zeros((third, HASHES, BLOCKS), np.float32)
    for part in range(3):
        some = blocks[part * third : (part + 1) * third]
        lies_in[: len(some)] += (some[:, :, None] == np.arange(BLOCKS, dtype=np.uint8)) * np.float32(256**part)
    lies_in = lies_in.reshape(third, -1).T

    def at_least(windows: np.ndarray, least: int) -> np.ndarray:
        counts = (windows.reshape(len(windows), -1).astype(np.float32) @ lies_in).astype("<i4").view(np.uint8)
        often = (counts >= np.uint8(least)).reshape(len(windows), third, 4)
        return np.concatenate([often[:, :, part] for part in range(3)], axis=1)[:, : len(blocks)]

    return at_least


def _products(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of pairs, each summed in the same order, so that equal vectors score the same."""
    parts = [np.einsum("ij,ij->i", queries[q[at : at + 50_000]], rows[r[at : at + 50_000]]) for at in range(0, len(q), 50_000)]
    return np.concatenate(parts) if parts else np.zeros(0)


def collision_search(k: int, longest: float):
    """Verifies the rows of a tile that collide with a query often enough.

    Candidates that cannot be among the ``k`` best are sorted out by products in
    short floats, with room for their rounding; the others are scored in full.
    """

    def tile(ids, rows, index):
        starts = np.frombuffer(index, np.float64, HASHES * BLOCKS).reshape(HASHES, BLOCKS).copy()
        collide = _window_counts(np.frombuffer(index, np.uint8, offset=starts.nbytes).reshape(len(ids), HASHES))
        ends = np.concatenate([starts[:, 1:], np.full((HASHES, 1), np.inf)], axis=1)
        starts[:, 0] = -np.inf  # the outer blocks also serve queries beyond all rows
        wanted, often = min(len(ids), k + int(VERIFIED * len(ids))), int(np.ceil(THRESHOLD * HASHES))
        short, rounding = (rows / longest).astype(np.float32).T, (rows.shape[1] + 4) * 2.0**-23

        def search(query_ids, queries, least):
            centres = _projections(queries, longest, query=True)[:, :, None]
            candidates = np.zeros((len(query_ids), len(ids)), bool)
            open_, half = np.arange(len(query_ids)), FIRST_WINDOW
            while len(open_):
                collides = collide((starts <= centres[open_] + half) & (ends >= centres[open_] - half), often)
                enough = np.count_nonzero(collides, axis=1) >= wanted
                candidates[open_[enough]] = collides[enough]
                open_, half = open_[~enough], half * WIDENING
            leave_out_own(candidates, query_ids, ids)

            lengths = np.linalg.norm(queries, axis=1)
            about = (queries / lengths[:, None]).astype(np.float32) @ short
            if least is not None:
                floor = least / (lengths * longest) - rounding
            elif len(ids) > k:
                floor = np.partition(np.where(candidates, about, -np.inf), len(ids) - k, axis=1)[:, len(ids) - k] - 2 * rounding
            else:
                floor = np.full(len(queries), -np.inf)
            q, r = places(candidates & (about >= floor.astype(np.float32)[:, None]))
            return q, r, _products(queries, rows, q, r)

        return search

    return tile


def nearest(vectors: DataFrame, is_query: str, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest rows found: (query_id, rank, vec_id, score).

    Nearness is the inner product in double precision, and the score is exactly
    that. ``is_query`` is a condition on ``id``. A query never finds rows of its
    own id; ties go to the smaller id. Zero and unusable vectors take no part
    (see ``usable_vectors``). A table of few rows is searched in full. Other
    columns are not read.
    """
    rows = usable_vectors(vectors, key, vector, zero=False)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0] or 1.0
    return search_tiles(rows.where(is_query), rows, k, collision_search(k, longest), "double", sorted_arrays(longest))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all others."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), "id % 20 = 0")
