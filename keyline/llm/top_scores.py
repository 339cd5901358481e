"""Exact top-k search by integer inner product."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.vector_tiles import best_places, leave_out_own, search_tiles, usable_vectors, whole_products

def tile_top(k: int):
    """Scores a tile by one matrix product and selects each query's ``k`` best rows."""

    def tile(ids, rows, _):
        def search(query_ids, queries, least):
            scores = whole_products(queries, rows)
            allowed = np.ones(scores.shape, bool) if least is None else scores >= least.astype(scores.dtype)[:, None]
            leave_out_own(allowed, query_ids, ids)
            q, r = best_places(scores, allowed, k)
            return q, r, scores[q, r].astype(np.int64)

        return search

    return tile


def top_scores(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest-scoring rows: (query_id, rank, vec_id, score).

    Components become floor(``scale`` * x); the score is their inner product as
    a long. ``is_query`` is a condition on ``id``. A query never finds rows of
    its own id. Ties go to the smaller id. Unusable vectors take no part (see
    ``usable_vectors``); no usable vectors give no rows. Other columns are not read.
    """
    rows = usable_vectors(vectors, key, vector)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: _floor(x * scale)))
    return search_tiles(rows.where(is_query), rows, k, tile_top(k), "bigint")


def _floor(x):
    """Floor as a double, also beyond the range of a long."""
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


def embedding_top_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest integer scores of every 100th embedding against all others."""
    return top_scores(spark.read.parquet(f"{tables}/embeddings.parquet"), "id % 100 = 0")
