"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each of ``nodes`` nodes reaches over edges a-b."""
    label = np.arange(nodes)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def components(edges: DataFrame) -> DataFrame:
    """Every node that is not the smallest of its component, with that smallest node: (node, component).

    ``edges`` has two bigint columns, a and b; repeated edges and loops do no harm.
    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    number of steps grows with the logarithm of the component size. Steps are
    checkpointed, so a lost executor repeats one step only.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))

    def step(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = smallest(larger)
        tied = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return tied.union(least).where("a > b").distinct().checkpoint()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    now, before = state(edges), None
    while now != before:
        edges = step(edges)
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
